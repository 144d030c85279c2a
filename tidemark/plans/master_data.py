"""Location master, steward audit log, and zone lookup jobs.

The master is derived from PASS trips as one distinct aggregate.  Its
creation events are built from the stored master as a DataFrame and
appended in one distributed write, so no key ever travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import canonical_code, key_text, strip_space
from tidemark.operators import steward, zones
from tidemark.operators.audit import auto_create_events, recorded_actions
from tidemark.operators.master import build_master
from tidemark.operators.validate import passed
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage


def pass_trip_master(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF,
                     drop_null: bool = False) -> DataFrame:
    """Distinct pickup zones of PASS trips as master rows."""
    return build_master(passed(tp.status_trips(spark, folder)), tp.PU, as_of=as_of, drop_null=drop_null)


def build_location_master(master: DataFrame, master_path: str, log_path: str, as_of,
                          fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """Replace the stored master, then log one AUTO_CREATE event per stored row.

    Events are built from the master as written, so the log matches the
    table and the master is not recomputed.
    """
    storage.overwrite(master, master_path, fmt)
    stored = storage.read(master.sparkSession, master_path, fmt)
    storage.append(auto_create_events(stored, as_of=as_of), log_path, fmt)
    return stored


def master_build(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Location master from PASS trips with NULL keys dropped."""
    return pass_trip_master(spark, folder, as_of, drop_null=True)


def location_master_build(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Stored location master (NULL key kept) with its creation events logged."""
    root = fresh_folder(spark, "master")
    return build_location_master(pass_trip_master(spark, folder, as_of),
                                 f"{root}/location_master", f"{root}/steward_activity_log", as_of)


def audit_auto_create(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """AUTO_CREATE events for every key of a freshly built master, as appended to the log."""
    log_path = f"{fresh_folder(spark, 'audit')}/steward_activity_log"
    storage.append(auto_create_events(pass_trip_master(spark, folder, as_of), as_of=as_of), log_path)
    return storage.read(spark, log_path)


def steward_activity_log(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Steward actions appended to an empty audit log, copied exactly, stamped at ``as_of``."""
    log_path = f"{fresh_folder(spark, 'audit')}/steward_activity_log"
    storage.append(recorded_actions(tp.load(spark, folder, tp.ACTIONS), as_of), log_path)
    return storage.read(spark, log_path)


def master_audit_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Master keys from trips against AUTO_CREATE events already in the steward log."""
    keys = (passed(tp.status_trips(spark, folder)).select(key_text(F.col(tp.PU)).alias("record_id"))
            .distinct().withColumn("in_master", F.lit(True)))
    actions = tp.load(spark, folder, tp.ACTIONS)
    creates = (
        actions.where((F.col("entity_name") == F.lit("location_master"))
                      & (F.upper(strip_space(F.col("action"))) == F.lit("AUTO_CREATE")))
        .groupBy(strip_space(F.col("record_id")).alias("record_id"))
        .agg(F.count_distinct("action_id").alias("create_events"))
    )
    joined = keys.join(creates, "record_id", "full_outer")
    return joined.select(
        "record_id",
        F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        F.coalesce(F.col("create_events"), F.lit(0)).cast("bigint").alias("create_events"),
    )


def steward_action_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical steward actions; unknown ones are also written to a quarantine table."""
    normalized = steward.normalize_actions(tp.load(spark, folder, tp.ACTIONS))
    quarantine = f"{fresh_folder(spark, 'steward')}/unknown_actions"
    storage.overwrite(normalized.where(~F.col("known")), quarantine)
    return normalized


def steward_latest_action(spark: SparkSession, folder: str) -> DataFrame:
    """Latest steward decision per (entity, trimmed record key)."""
    return steward.latest_actions(tp.load(spark, folder, tp.ACTIONS))


def steward_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct steward actions per UTC day, actor and canonical action."""
    return steward.daily_activity(tp.load(spark, folder, tp.ACTIONS))


def zone_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose normalised names collide, with the merge survivor."""
    return zones.duplicate_names(tp.load(spark, folder, tp.ZONES))


def zone_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Merge groups of zones that denote the same place, respecting steward merges and rejections."""
    latest = steward.latest_decisions(tp.load(spark, folder, tp.ACTIONS)).where(
        F.col("entity_name") == F.lit("location_master"))
    return zones.resolve(tp.load(spark, folder, tp.ZONES), latest)


# Lifecycle state and confidence that each steward decision sets on a master row.
LIFECYCLE_EFFECTS = {
    "APPROVE": ("ACTIVE", 1.0),
    "FIXED": ("ACTIVE", 0.99),
    "AUTO_MERGE": ("MERGED", 0.95),
    "REJECT": ("REJECTED", 0.0),
}


def master_lifecycle_from_actions(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Master rows after applying each record's latest steward decision.

    The master is built from PASS trips; each key takes the latest decision on
    its record, which sets state and confidence as in ``LIFECYCLE_EFFECTS``.
    AUTO_CREATE and unknown actions are no decisions, and keys without one keep
    the built values.  The decision also dates the row when it is newer.
    """
    master = pass_trip_master(spark, folder, as_of)
    latest = steward.latest_decisions(tp.load(spark, folder, tp.ACTIONS)).where(
        F.col("entity_name") == F.lit("location_master"))
    joined = master.join(latest, key_text(master["location_id"]) == latest["record_key"], "left")
    state = F.col("lifecycle_state")
    confidence = F.col("confidence_score")
    for action, (new_state, new_conf) in LIFECYCLE_EFFECTS.items():
        hit = F.col("last_action") == F.lit(action)
        state = F.when(hit, F.lit(new_state)).otherwise(state)
        confidence = F.when(hit, F.lit(new_conf)).otherwise(confidence)
    applied = F.col("last_action").isin(*LIFECYCLE_EFFECTS)
    return joined.select(
        "location_id",
        confidence.alias("confidence_score"),
        state.alias("lifecycle_state"),
        F.when(applied & (F.col("last_action_ts") > F.col("effective_start_ts")), F.col("last_action_ts"))
        .otherwise(F.col("effective_start_ts")).alias("effective_start_ts"),
        F.col("last_action"),
        F.col("last_action_ts"),
    )


# Reference SQL (DuckDB) for the jobs above.
_V = f"WITH v AS ({tp.VALIDATED_TRIPS_SQL})"
_AS_OF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

MASTER_BUILD_SQL = _V + f"""
SELECT DISTINCT PULocationID AS location_id, CAST(0.95 AS DOUBLE) AS confidence_score,
       'ACTIVE' AS lifecycle_state, {_AS_OF} AS effective_start_ts
FROM v WHERE dq_status = 'PASS' AND PULocationID IS NOT NULL
"""

LOCATION_MASTER_SQL = _V + f"""
SELECT DISTINCT PULocationID AS location_id, CAST(0.95 AS DOUBLE) AS confidence_score,
       'ACTIVE' AS lifecycle_state, {_AS_OF} AS effective_start_ts
FROM v WHERE dq_status = 'PASS'
"""

AUTO_CREATE_EVENTS_SQL = _V + f"""
SELECT DISTINCT 'location_master' AS entity_name, coalesce(CAST(PULocationID AS VARCHAR), 'None') AS record_id,
       'AUTO_CREATE' AS action, 'SYSTEM' AS performed_by,
       'Auto-created from Silver PASS taxi data' AS comments, {_AS_OF} AS action_ts
FROM v WHERE dq_status = 'PASS'
"""

RECORDED_ACTIONS_SQL = f"""
SELECT entity_name, record_id, action, performed_by, comments, {_AS_OF} AS action_ts FROM steward_actions
"""

MASTER_AUDIT_RECONCILE_SQL = _V + """,
k AS (SELECT DISTINCT coalesce(CAST(PULocationID AS VARCHAR), 'None') AS record_id FROM v WHERE dq_status = 'PASS'),
c AS (SELECT regexp_replace(record_id, '^\\s+|\\s+$', '', 'g') AS record_id,
             count(DISTINCT action_id) AS create_events
      FROM steward_actions
      WHERE entity_name = 'location_master'
        AND upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'AUTO_CREATE'
      GROUP BY 1)
SELECT coalesce(k.record_id, c.record_id) AS record_id, k.record_id IS NOT NULL AS in_master,
       coalesce(c.create_events, 0) AS create_events
FROM k FULL OUTER JOIN c ON k.record_id = c.record_id
"""

_CANON = ("regexp_replace(upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')), '\\s+', '_', 'g')")

STEWARD_ACTION_NORMALIZE_SQL = f"""
SELECT DISTINCT action_id, entity_name, record_id, {_CANON} AS canonical_action,
       {_CANON} IN ('APPROVE', 'REJECT', 'AUTO_MERGE', 'FIXED', 'AUTO_CREATE') AS known
FROM steward_actions
"""

STEWARD_LATEST_ACTION_SQL = f"""
WITH a AS (SELECT DISTINCT *, regexp_replace(record_id, '^\\s+|\\s+$', '', 'g') AS record_key,
                  {_CANON} AS canonical_action FROM steward_actions),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_name, record_key ORDER BY action_ts DESC, action_id DESC) AS rn,
             count(*) OVER (PARTITION BY entity_name, record_key) AS actions FROM a)
SELECT entity_name, record_key, canonical_action AS last_action, performed_by AS last_action_by,
       action_ts AS last_action_ts, actions
FROM r WHERE rn = 1
"""

STEWARD_ACTIVITY_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', action_ts) AS DATE) AS day,
       lower(regexp_replace(performed_by, '^\\s+|\\s+$', '', 'g')) AS actor,
       {_CANON} AS canonical_action, count(DISTINCT action_id) AS actions
FROM steward_actions GROUP BY 1, 2, 3
"""

ZONE_NAME_DUPLICATES_SQL = """
WITH k AS (SELECT LocationID, lower(regexp_replace(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
                  AS name_key FROM taxi_zones),
g AS (SELECT name_key, count(*) AS group_size, min(LocationID) AS survivor_id FROM k
      WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1)
SELECT k.LocationID, k.name_key, g.group_size, g.survivor_id FROM k JOIN g USING (name_key)
WHERE g.group_size > 1
"""
