"""Daily quality metrics: completeness, accuracy, timeliness, consistency.

Every metric groups rows by the calendar date of an event-time column and
ends with a constant ``dimension`` label.  Each is one hash aggregate with
conditional counts, so Spark combines partial counts map-side and only one
small row per (task, date) is shuffled, however skewed the dates are.

Consistency needs a lookup of keys in a master.  Facts are first reduced to
one row per (date, key), and only that pre-aggregate meets the master, so
the join moves thousands of rows instead of the fact table.  Adaptive
execution broadcasts the master at run time once its measured size is below
the broadcast threshold; otherwise the join stays a shuffle join with skew
splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import as_column, epoch_seconds, instant, pct, wall_date
from tidemark.functions.rules import FAIL, PASS, STATUS_COL

DATE = "date"
COMPLETENESS = "COMPLETENESS"
ACCURACY = "ACCURACY"
TIMELINESS = "TIMELINESS"
CONSISTENCY = "CONSISTENCY"


def _date(time_col) -> "F.Column":
    return wall_date(as_column(time_col)).alias(DATE)


def daily_completeness(passed_rows: DataFrame, time_col, required: list[str]) -> DataFrame:
    """Share of rows per date whose ``required`` columns are all non-NULL."""
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return (
        passed_rows.groupBy(_date(time_col))
        .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(complete).alias("complete_records"))
        .select(
            DATE, "total_records", "complete_records",
            pct(F.col("complete_records"), F.col("total_records")).alias("completeness_pct"),
            F.lit(COMPLETENESS).alias("dimension"),
        )
    )


def daily_accuracy(validated: DataFrame, time_col, status_col: str = STATUS_COL,
                   all_dates: bool = False) -> DataFrame:
    """PASS against FAIL rows per date, from one conditional aggregate.

    By default only dates with a PASS row appear, which also drops FAIL rows
    without a date.  With ``all_dates`` every date appears, including a NULL
    date and dates where every row failed (0.0 percent).
    """
    status = F.col(status_col)
    out = validated.groupBy(_date(time_col)).agg(
        F.count_if(status == F.lit(PASS)).alias("accurate_records"),
        F.count_if(status == F.lit(FAIL)).alias("inaccurate_records"),
    )
    if not all_dates:
        out = out.where(F.col("accurate_records") > 0)
    return out.select(
        DATE, "accurate_records", "inaccurate_records",
        pct(F.col("accurate_records"),
            F.col("accurate_records") + F.col("inaccurate_records")).alias("accuracy_pct"),
        F.lit(ACCURACY).alias("dimension"),
    )


def daily_timeliness(passed_rows: DataFrame, time_col, as_of, reference_col=None,
                     out_col: str = "avg_delay_hours") -> DataFrame:
    """Mean hours from the event time to ``as_of`` (or to ``reference_col``) per date.

    Both times are cut to whole epoch seconds before subtracting.  The sum of
    whole seconds is exact, so the mean is ``sum / count / 3600``.
    """
    event = as_column(time_col)
    until = as_column(reference_col) if reference_col is not None else instant(as_of)
    delay = epoch_seconds(until) - epoch_seconds(event)
    return (
        passed_rows.groupBy(_date(time_col))
        .agg(F.sum(delay).alias("_delay"), F.count(delay).alias("_n"))
        .select(
            DATE,
            (F.try_divide(F.col("_delay").cast("double"), F.col("_n").cast("double"))
             / F.lit(3600.0)).alias(out_col),
            F.lit(TIMELINESS).alias("dimension"),
        )
    )


def master_keys(master: DataFrame, master_key: str) -> DataFrame:
    """Distinct non-NULL keys of a master, so repeated master rows never inflate counts."""
    return (
        master.select(F.col(master_key).alias("_mkey"))
        .where(F.col("_mkey").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )


def daily_consistency(facts: DataFrame, time_col, key_col, master: DataFrame,
                      master_key: str) -> DataFrame:
    """Share of rows per date whose key exists in ``master``; NULL never matches.

    For masters with many keys: rows meet the master first and are counted per
    date after that, as counts per (date, key) would hardly be fewer.
    """
    rows = facts.where(as_column(time_col).isNotNull()).select(
        _date(time_col), as_column(key_col).alias("_key"), F.lit(1).alias("_n"))
    return consistency_of_counts(rows, master_keys(master, master_key))


def daily_consistency_own_keys(facts: DataFrame, time_col, key_col) -> DataFrame:
    """Consistency against the master that the same rows define (their distinct keys).

    Every non-NULL key of these rows is, by construction, a key of that
    master, and NULL never matches; so a row is consistent exactly when its
    key is not NULL.  That makes this one aggregate with no join and a
    single scan, with the same result as building the master and joining it.
    """
    key = as_column(key_col)
    return (
        facts.where(as_column(time_col).isNotNull())
        .groupBy(_date(time_col))
        .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(key.isNotNull()).alias("consistent_records"))
        .select(
            DATE, "total_records", "consistent_records",
            pct(F.col("consistent_records"), F.col("total_records")).alias("consistency_pct"),
            F.lit(CONSISTENCY).alias("dimension"),
        )
    )


def consistency_of_counts(per_key: DataFrame, keys: DataFrame) -> DataFrame:
    """Roll (date, key) counts up to daily consistency against a key set."""
    joined = per_key.join(keys, F.col("_key") == F.col("_mkey"), "left")
    return (
        joined.groupBy(DATE)
        .agg(F.sum("_n").alias("total_records"),
             F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(F.lit(0))).alias("consistent_records"))
        .select(
            DATE,
            F.col("total_records").cast("bigint").alias("total_records"),
            F.col("consistent_records").cast("bigint").alias("consistent_records"),
            pct(F.col("consistent_records"), F.col("total_records")).alias("consistency_pct"),
            F.lit(CONSISTENCY).alias("dimension"),
        )
    )


def daily_key_profile(validated: DataFrame, time_col, key_col, required: list[str], as_of,
                      status_col: str = STATUS_COL) -> DataFrame:
    """Every count the four daily metrics need, per (date, key), from one scan.

    Columns: date, _key, pass_n, fail_n, complete_n (PASS rows with all
    ``required`` columns), delay_s (summed seconds from the event time to
    ``as_of`` over PASS rows).  Rows without a date are left out.  The result
    is small (dates times keys), so the metrics derived from it are cheap.
    """
    is_pass = F.col(status_col) == F.lit(PASS)
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    delay = epoch_seconds(instant(as_of)) - epoch_seconds(as_column(time_col))
    return (
        validated.where(as_column(time_col).isNotNull())
        .groupBy(_date(time_col), as_column(key_col).alias("_key"))
        .agg(
            F.count_if(is_pass).alias("pass_n"),
            F.count_if(~is_pass).alias("fail_n"),
            F.count_if(is_pass & complete).alias("complete_n"),
            F.sum(F.when(is_pass, delay)).alias("delay_s"),
        )
    )


def _daily_totals(profile: DataFrame) -> DataFrame:
    return (profile.groupBy(DATE)
            .agg(F.sum("pass_n").alias("pass_n"), F.sum("fail_n").alias("fail_n"),
                 F.sum("complete_n").alias("complete_n"), F.sum("delay_s").alias("delay_s"))
            .where(F.col("pass_n") > 0))


def completeness_of_profile(profile: DataFrame) -> DataFrame:
    t = _daily_totals(profile)
    return t.select(DATE, F.col("pass_n").cast("bigint").alias("total_records"),
                    F.col("complete_n").cast("bigint").alias("complete_records"),
                    pct(F.col("complete_n"), F.col("pass_n")).alias("completeness_pct"),
                    F.lit(COMPLETENESS).alias("dimension"))


def accuracy_of_profile(profile: DataFrame) -> DataFrame:
    t = _daily_totals(profile)
    return t.select(DATE, F.col("pass_n").cast("bigint").alias("accurate_records"),
                    F.col("fail_n").cast("bigint").alias("inaccurate_records"),
                    pct(F.col("pass_n"), F.col("pass_n") + F.col("fail_n")).alias("accuracy_pct"),
                    F.lit(ACCURACY).alias("dimension"))


def timeliness_of_profile(profile: DataFrame) -> DataFrame:
    t = _daily_totals(profile)
    return t.select(DATE, (F.col("delay_s").cast("double") / F.col("pass_n").cast("double")
                           / F.lit(3600.0)).alias("avg_delay_hours"),
                    F.lit(TIMELINESS).alias("dimension"))


def consistency_of_profile(profile: DataFrame, master: DataFrame, master_key: str) -> DataFrame:
    per_key = profile.where(F.col("pass_n") > 0).select(DATE, "_key", F.col("pass_n").alias("_n"))
    return consistency_of_counts(per_key, master_keys(master, master_key))
