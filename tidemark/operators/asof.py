"""Join facts to the period that holds at their time, without multiplying rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Facts and periods meet per key and slice of this many seconds.
SLICE_SECONDS = 7 * 86_400


def join_as_of(facts: DataFrame, periods: DataFrame, key: str, at: Column, period_key: str, start: str, end: str,
               slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every fact with the columns of its key's period: ``start`` <= ``at`` < ``end``, NULL if none holds.

    Periods of one key must not overlap; an ``end`` of NULL means for ever.  A
    range alone would pair every fact with all periods of its key.  Here each
    period is listed once per slice of time it touches, so the join is on key and
    slice, and a key with a third of all facts is spread over its slices.  Times
    after the last start share one slice, since no period begins there.
    """
    def slice_of(value: Column) -> Column:
        return F.floor(F.unix_micros(value) / F.lit(slice_seconds * 1_000_000))

    last = periods.agg(F.max(slice_of(F.col(start)))).first()[0] or 0
    names = periods.columns
    slices = F.sequence(slice_of(F.col(start)), F.least(F.coalesce(slice_of(F.col(end)), F.lit(last)), F.lit(last)))
    listed = periods.select(F.struct("*").alias("_period"), F.explode(slices).alias("_slice"))
    period = F.col("_period")
    holds = (F.col(key) == period[period_key]) & (F.col("_at_slice") == F.col("_slice")) & (
        F.col("_at") >= period[start]) & (period[end].isNull() | (F.col("_at") < period[end]))
    return (facts.withColumn("_at", at).withColumn("_at_slice", F.least(slice_of(F.col("_at")), F.lit(last)))
            .join(listed, holds, "left").select(*[facts[c] for c in facts.columns], *[period[c].alias(c) for c in names]))
