"""Row versions: exact duplicates and the latest delivered version of a key.

Both are ordinary aggregates.  Choosing the latest version with ``max_by``
over the delivery order is combined map-side, so a key delivered many
times (or a row copied many times) costs one partial row per task instead
of a sorted window over all its copies.  Because "latest" is a maximum, the
merge is associative: deliveries can be merged one at a time or many at
once, in any grouping, with the same result, and re-merging a delivery
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_distinct(rows: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equals NULL, NaN equals NaN)."""
    return rows.distinct()


def latest_versions(rows: DataFrame, deliveries: DataFrame, key: str = "trip_id",
                    batch_col: str = "batch_id", ts_col: str = "delivered_ts") -> DataFrame:
    """For each key, its row from the latest delivery (greatest time, then greatest id).

    ``deliveries`` is the small delivery table; rows meet it through an
    equi-join on the batch id, which Spark broadcasts when its measured size
    allows, before the single aggregate by key.  Rows of an unrecorded delivery
    count as the oldest.  Pass only the columns that are needed afterwards: all
    of them travel through the aggregate.
    """
    columns = rows.columns
    tagged = rows.join(deliveries.select(batch_col, F.col(ts_col).alias("_delivered")), batch_col, "left")
    return (tagged.groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.struct("_delivered", batch_col)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in columns]))


def latest_by(rows: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """For each key, ``value_cols`` of the row greatest in ``order_cols``."""
    order = F.struct(*[F.col(c) for c in order_cols])
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))
