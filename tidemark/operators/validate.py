"""Validation and quarantine.

``validate`` adds the reasons array and the status to every row as one
projection; ``split`` separates PASS and FAIL rows.  No row is repaired,
dropped or deduplicated, so the two halves partition the input.  The split
filters on the non-NULL status, never on a negated predicate, because a
negated OR loses the rows whose tests are all NULL (and those must pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rules import FAIL, PASS, REASONS_COL, STATUS_COL, Rule, any_fired, reasons


def validate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``dq_failure_reasons`` (codes in rule order) and ``dq_status``.

    The status comes from the OR of the predicates rather than from the
    array's size, so consumers that only need the status let Catalyst prune
    the array away.
    """
    return df.select(
        "*",
        reasons(rules).alias(REASONS_COL),
        F.when(any_fired(rules), F.lit(FAIL)).otherwise(F.lit(PASS)).alias(STATUS_COL),
    )


def with_status(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add only ``dq_status``; cheaper when reasons are not needed."""
    return df.withColumn(
        STATUS_COL, F.when(any_fired(rules), F.lit(FAIL)).otherwise(F.lit(PASS))
    )


def passed(validated: DataFrame) -> DataFrame:
    """PASS rows of a validated DataFrame, all columns kept."""
    return validated.where(F.col(STATUS_COL) == F.lit(PASS))


def failed(validated: DataFrame) -> DataFrame:
    """FAIL rows of a validated DataFrame, with their reasons."""
    return validated.where(F.col(STATUS_COL) == F.lit(FAIL))


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(PASS rows, FAIL rows) of a validated DataFrame."""
    return passed(validated), failed(validated)


def rule_hits(df: DataFrame, rule: Rule, keep: list[str]) -> DataFrame:
    """One row per input row that breaks ``rule``: the ``keep`` columns and the code.

    The predicate goes straight into the scan's filter, so Parquet row-group
    statistics can skip data for simple tests such as ``x IS NULL``.
    """
    return df.where(rule.violated).select(*keep, F.lit(rule.code).alias("reason"))


def reason_counts(failed_rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count FAIL rows per group and reason; a row with k reasons counts k times.

    ``explode`` runs before the shuffle and the count is combined map-side,
    so only one partial row per (group, reason) and task crosses the network.
    """
    return (
        failed_rows.select(*group_cols, F.explode(F.col(REASONS_COL)).alias("reason"))
        .groupBy(*group_cols, "reason")
        .agg(F.count(F.lit(1)).alias("failed_records"))
    )
