"""Drift between deliveries stays close to the exact difference of their distributions."""

import os

import duckdb
import numpy as np

from tidemark.plans import feed_quality as fq


def exact(values, earlier):
    points = np.union1d(values, earlier)
    return max(abs(np.searchsorted(np.sort(values), points, "right") / len(values)
                   - np.searchsorted(np.sort(earlier), points, "right") / len(earlier)))


def test_drift_matches_exact_distributions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.batch_id, r.column_name): r for r in fq.delivery_value_drift(spark, folder).collect()}
    con = duckdb.connect()
    order = con.sql(f"SELECT batch_id FROM '{folder}/load_batches.parquet' WHERE batch_id IN "
                    f"(SELECT batch_id FROM '{folder}/taxi_trips.parquet') ORDER BY delivered_ts, batch_id").fetchall()
    assert len(got) == 2 * len(order)
    for column in fq.DRIFT_COLUMNS:
        earlier = np.zeros(0)
        for (batch_id,) in order:
            values = con.sql(f"SELECT {column} FROM '{folder}/taxi_trips.parquet' WHERE batch_id = {batch_id}").fetchnumpy()[column]
            values, row = np.asarray(values[~np.isnan(values)]), got[batch_id, column]
            assert (row.records, row.earlier_records) == (len(values), len(earlier))
            assert row.drift is None if not len(earlier) else abs(row.drift - exact(values, earlier)) <= 0.02
            earlier = np.concatenate([earlier, values])
