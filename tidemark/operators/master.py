"""Location master records and their incremental maintenance.

A master record is a key with a confidence score, a lifecycle state and the
time it became effective.  ``build_master`` derives the full master from
validated rows as one distinct aggregate; ``first_seen_master`` keeps each
key's first effective time across many deliveries as one min-by aggregate,
so deliveries can be merged in any grouping and a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import instant

MASTER_COLUMNS = ("location_id", "confidence_score", "lifecycle_state", "effective_start_ts")


def build_master(rows: DataFrame, key: str, name: str = "location_id", confidence: float = 0.95,
                 state: str = "ACTIVE", as_of=None, drop_null: bool = False) -> DataFrame:
    """One row per distinct ``key`` value, with constant confidence, state and start time.

    NULL forms its own master row unless ``drop_null`` is set.  ``as_of``
    defaults to the query's start time.
    """
    keys = rows.select(F.col(key).alias(name))
    if drop_null:
        keys = keys.where(F.col(name).isNotNull())
    start = F.current_timestamp() if as_of is None else instant(as_of)
    return keys.distinct().select(
        name,
        F.lit(float(confidence)).alias("confidence_score"),
        F.lit(state).alias("lifecycle_state"),
        start.alias("effective_start_ts"),
    )


def first_seen_master(rows: DataFrame, key: str, seen_ts: str, tie_breaker: str,
                      name: str = "location_id", confidence: float = 0.95,
                      state: str = "ACTIVE") -> DataFrame:
    """One row per distinct key with the time of the first row that carried it.

    Order is (``seen_ts``, ``tie_breaker``), smallest first.  ``min`` of a
    struct is an ordinary aggregate, so hot keys are combined map-side.
    """
    first = F.min(F.struct(F.col(seen_ts).alias("ts"), F.col(tie_breaker).alias("tb")))
    return (
        rows.groupBy(F.col(key).alias(name))
        .agg(first.alias("_first"))
        .select(
            name,
            F.lit(float(confidence)).alias("confidence_score"),
            F.lit(state).alias("lifecycle_state"),
            F.col("_first.ts").alias("effective_start_ts"),
        )
    )


def new_master_rows(candidates: DataFrame, existing: DataFrame, name: str = "location_id") -> DataFrame:
    """Candidate rows whose key is not yet in ``existing`` (NULL matches NULL).

    Existing rows are never changed; this is the insert half of an upsert.
    """
    return candidates.join(existing.select(name).distinct(),
                           candidates[name].eqNullSafe(existing[name]), "left_anti")
