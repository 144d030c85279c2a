"""Steward action log: normalisation, latest decision per record, workload.

The log is append-only and a retried write repeats a whole row, so every
count here is a count of distinct ``action_id``.  Distinct counts run as a
two-level aggregate (first by group and id, then by group), so a record or
actor holding a large share of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import canonical_code, strip_space, utc_date

# The documented steward action vocabulary.
KNOWN_ACTIONS = ("APPROVE", "REJECT", "AUTO_MERGE", "FIXED", "AUTO_CREATE")
# Those of them that decide about a record; creations and unknown actions do not.
DECISIONS = ("APPROVE", "REJECT", "AUTO_MERGE", "FIXED")


def canonical_action(action="action") -> "F.Column":
    return canonical_code(F.col(action) if isinstance(action, str) else action)


def normalize_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct action_id with its canonical action and whether it is known.

    Repeated rows are identical, so ``dropDuplicates`` on the id keeps exactly
    one of them; it is a hash aggregate, combined map-side.
    """
    code = canonical_action()
    return actions.dropDuplicates(["action_id"]).select(
        "action_id", "entity_name", "record_id",
        code.alias("canonical_action"),
        code.isin(*KNOWN_ACTIONS).alias("known"),
    )


def latest_actions(actions: DataFrame) -> DataFrame:
    """Latest action per (entity_name, trimmed record_id), ties by greater action_id."""
    order = F.struct(F.col("action_ts"), F.col("action_id"))
    last = F.max_by(F.struct(canonical_action().alias("a"), F.col("performed_by").alias("by"),
                             F.col("action_ts").alias("ts")), order)
    return (
        actions.groupBy(F.col("entity_name"), strip_space(F.col("record_id")).alias("record_key"))
        .agg(last.alias("_last"), F.count_distinct("action_id").alias("actions"))
        .select("entity_name", "record_key", F.col("_last.a").alias("last_action"),
                F.col("_last.by").alias("last_action_by"), F.col("_last.ts").alias("last_action_ts"),
                "actions")
    )


def latest_decisions(actions: DataFrame) -> DataFrame:
    """``latest_actions`` of decisions only, so a later creation or unknown action cancels none."""
    return latest_actions(actions.where(canonical_action().isin(*DECISIONS)))


def daily_activity(actions: DataFrame) -> DataFrame:
    """Distinct actions per UTC day, actor (trimmed, lower case) and canonical action."""
    return actions.groupBy(
        utc_date(F.col("action_ts")).alias("day"),
        F.lower(strip_space(F.col("performed_by"))).alias("actor"),
        canonical_action().alias("canonical_action"),
    ).agg(F.count_distinct("action_id").alias("actions"))
