"""Totals that disagree with their charges, on trips made up for the tests."""

import math

from tidemark.plans import feed_quality as fq

NAN = float("nan")
#: trip, delivery, total, fare, congestion surcharge, last charge; all other charges are 1.  Delivery 5 comes after 7, 6 is not recorded.
VERSIONS = [
    (1, 7, 99.0, 5.0, 1.0, None), (1, 5, 12.0, 5.0, 1.0, None),
    (2, 7, 12.0, 5.0, 1.0, None), (2, 5, 13.0, 5.0, 1.0, None), (2, 5, 13.0, 5.0, 1.0, None),
    (3, 7, 99.0, 5.0, 1.0, None), (3, 5, 99.0, 5.0, None, None),
    (4, 7, 12.0, NAN, 1.0, 0.0), (5, 6, 12.0, 5.0, 1.0, 1.0), (6, 6, 99.0, 5.0, 1.0, 0.0), (6, 7, 12.0, 5.0, 1.0, 0.0),
    (7, 7, None, 5.0, 1.0, 0.0), (None, 7, 11.0, 5.0, 1.0, 0.0)]


def _versions(spark):
    rows = spark.createDataFrame(VERSIONS, "trip_id long, batch_id long, total_amount double, fare_amount double, "
                                           "congestion_surcharge double, cbd_congestion_fee double")
    return rows.selectExpr("*", *[f"1D AS {c}" for c in fq.CHARGES if c not in rows.columns])


def _deliveries(spark):
    return spark.range(2).selectExpr("7 - 2 * id AS batch_id", "timestamp_seconds(id) AS delivered_ts")


def test_only_the_latest_version_of_a_trip_is_judged(spark):
    got = {r.trip_id: tuple(r)[1:] for r in fq.total_mismatches(_versions(spark), _deliveries(spark)).collect()}
    assert math.isnan(got[4][3]) and got.pop(4)[:2] == (7, 12.0)
    assert got == {2: (5, 13.0, 12.0, 1.0), 5: (6, 12.0, 13.0, -1.0), None: (7, 11.0, 12.0, -1.0)}


def test_without_deliveries_every_row_is_judged(spark):
    got = fq.total_mismatches(_versions(spark)).collect()
    assert sorted((r.trip_id or 0, r.batch_id) for r in got) == [(0, 7), (1, 7), (2, 5), (2, 5), (3, 7), (4, 7), (5, 6), (6, 6)]


def test_single_charges_are_not_shuffled(spark, tmp_path):
    _versions(spark).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    _deliveries(spark).write.parquet(f"{tmp_path}/load_batches.parquet")
    plan = fq.billing_total_mismatches(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    versions = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "max_by" in versions and "fare_amount" not in versions
