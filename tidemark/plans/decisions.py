"""Apply steward decisions: release quarantined trips, and keep the dated history of the location master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import key_text, strip_space
from tidemark.functions.rules import PASS, STATUS_COL
from tidemark.operators.asof import join_as_of
from tidemark.operators.master import first_seen_master
from tidemark.operators.steward import canonical_action
from tidemark.operators.validate import failed, passed
from tidemark.operators.versions import latest_by
from tidemark.plans import deliveries as dl
from tidemark.plans import trips as tp
from tidemark.plans.master_data import LIFECYCLE_EFFECTS
from tidemark.session import fresh_folder
from tidemark.sources import storage
from tidemark.sources.storage import stored

#: What a steward's decision makes of a quarantined trip; without one it stays open.
RESOLUTIONS = {"APPROVE": "RELEASED", "FIXED": "RELEASED", "REJECT": "REJECTED"}
OPEN = "OPEN"


def _decisions(actions: DataFrame, entity: str, known) -> DataFrame:
    """(record_key, decision, action_ts, action_id) of the actions on ``entity`` that are among ``known``."""
    return (actions.where(F.col("entity_name") == F.lit(entity))
            .select(strip_space(F.col("record_id")).alias("record_key"), canonical_action().alias("decision"),
                    "action_ts", "action_id")
            .where(F.col("decision").isin(*known)))


def resolve_quarantine(quarantined: DataFrame, actions: DataFrame) -> DataFrame:
    """``quarantined`` rows with ``resolution`` and ``decided_ts`` from the latest decision on their trip."""
    latest = latest_by(_decisions(actions, tp.TRIPS, RESOLUTIONS), "record_key", ["action_ts", "action_id"],
                       ["decision", "action_ts"])
    resolution = F.lit(OPEN)
    for decision, outcome in RESOLUTIONS.items():
        resolution = F.when(F.col("decision") == decision, outcome).otherwise(resolution)
    return (quarantined.join(latest, F.col(tp.TRIP_ID).cast("string") == F.col("record_key"), "left")
            .select(*quarantined.columns, resolution.alias("resolution"), F.col("action_ts").alias("decided_ts")))


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips after stewards' decisions: released rows join the stored valid trips, all others stay apart."""
    root = fresh_folder(spark, "resolution")
    validated = tp.validated_trips(spark, folder)
    resolved = f"{root}/resolved"
    storage.overwrite(resolve_quarantine(failed(validated), tp.load(spark, folder, tp.ACTIONS)), resolved)
    rows, released = storage.read(spark, resolved), F.col("resolution") == "RELEASED"
    storage.overwrite(rows.where(~released), f"{root}/quarantined_trips")
    storage.overwrite(passed(validated), f"{root}/valid_trips")
    storage.append(rows.where(released), f"{root}/valid_trips")
    valid = storage.read(spark, f"{root}/valid_trips", schema=rows.schema).where(released)
    return valid.unionByName(storage.read(spark, f"{root}/quarantined_trips")).select(
        tp.TRIP_ID, tp.BATCH_ID, "resolution", "decided_ts")


def location_decisions(actions: DataFrame) -> DataFrame:
    """(action_id, record_key, action_ts, lifecycle_state, confidence_score): what each steward decision on a location sets."""
    state, confidence = F.lit(None).cast("string"), F.lit(None).cast("double")
    for decision, (new_state, new_confidence) in LIFECYCLE_EFFECTS.items():
        hit = F.col("decision") == decision
        state, confidence = F.when(hit, new_state).otherwise(state), F.when(hit, new_confidence).otherwise(confidence)
    return _decisions(actions, "location_master", LIFECYCLE_EFFECTS).select(
        "action_id", "record_key", "action_ts", state.alias("lifecycle_state"), confidence.alias("confidence_score"))


def master_history(master: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per master key and period in which its state and confidence were the same.

    Each decision after a key's start sets both (``LIFECYCLE_EFFECTS``); of
    several at one time the one with the greatest id counts.  Retried actions
    and decisions that change nothing start no period.
    """
    at_once = latest_by(_decisions(actions, "location_master", LIFECYCLE_EFFECTS).withColumn(
        "at", F.struct("record_key", "action_ts")), "at", ["action_id"], ["decision"])
    state, confidence = F.lit(None).cast("string"), F.lit(None).cast("double")
    for decision, (new_state, new_confidence) in LIFECYCLE_EFFECTS.items():
        hit = F.col("decision") == decision
        state, confidence = F.when(hit, new_state).otherwise(state), F.when(hit, new_confidence).otherwise(confidence)
    later = (master.select("location_id", F.col("effective_start_ts").alias("created"))
             .join(at_once, key_text(F.col("location_id")) == F.col("at.record_key"))
             .where(F.col("at.action_ts") > F.col("created"))
             .select("location_id", state.alias("lifecycle_state"), confidence.alias("confidence_score"),
                     F.col("at.action_ts").alias("effective_start_ts")))
    by_key = Window.partitionBy("location_id").orderBy("effective_start_ts")
    values = F.struct("lifecycle_state", "confidence_score")
    return (master.select(later.columns).unionByName(later)
            .withColumn("before", F.lag(values).over(by_key)).where(~F.col("before").eqNullSafe(values)).drop("before")
            .withColumn("effective_end_ts", F.lead("effective_start_ts").over(by_key)))


def location_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lifecycle states of every pickup location seen on a valid trip, from its first delivery on."""
    trips = tp.status_trips(spark, folder).where(F.col(STATUS_COL) == F.lit(PASS)).select(tp.PU, tp.BATCH_ID)
    seen = trips.join(tp.load(spark, folder, tp.BATCHES).select(tp.BATCH_ID, "delivered_ts"), tp.BATCH_ID)
    return master_history(first_seen_master(seen, tp.PU, "delivered_ts", tp.BATCH_ID), tp.load(spark, folder, tp.ACTIONS))


def trip_location_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trip with the lifecycle state its pickup location had at pickup time (read as UTC)."""
    valid = tp.status_trips(spark, folder).where(F.col(STATUS_COL) == F.lit(PASS)).select(tp.TRIP_ID, tp.BATCH_ID, tp.PU, tp.PICKUP)
    at = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(tp.PICKUP)).cast("timestamp")
    history = stored(location_master_history(spark, folder), "location-history")
    return join_as_of(valid, history, tp.PU, at, "location_id", "effective_start_ts", "effective_end_ts").select(
        *valid.columns, "lifecycle_state", "confidence_score")


# Reference SQL (DuckDB) for the jobs above.
_DECIDED = r"""
SELECT DISTINCT entity_name, regexp_replace(record_id, '^\s+|\s+$', '', 'g') AS record_key, action_ts, action_id,
       regexp_replace(upper(regexp_replace(action, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS decision
FROM steward_actions
"""

QUARANTINE_RESOLUTION_SQL = f"""
WITH v AS ({tp.VALIDATED_TRIPS_SQL}), a AS ({_DECIDED}),
d AS (SELECT * FROM a WHERE entity_name = 'taxi_trips' AND decision IN ('APPROVE', 'FIXED', 'REJECT')
      QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY action_ts DESC, action_id DESC) = 1)
SELECT v.trip_id, v.batch_id,
       CASE WHEN d.decision = 'REJECT' THEN 'REJECTED' WHEN d.decision IS NULL THEN 'OPEN' ELSE 'RELEASED' END AS resolution,
       d.action_ts AS decided_ts
FROM v LEFT JOIN d ON CAST(v.trip_id AS VARCHAR) = d.record_key WHERE v.dq_status = 'FAIL'
"""

MASTER_DECISIONS_SQL = f"""
SELECT a.action_id, a.record_key, a.action_ts, e.lifecycle_state, e.confidence_score
FROM ({_DECIDED}) a JOIN (VALUES ('APPROVE', 'ACTIVE', 1.0::DOUBLE), ('FIXED', 'ACTIVE', 0.99), ('AUTO_MERGE', 'MERGED', 0.95),
                                 ('REJECT', 'REJECTED', 0.0)) e(decision, lifecycle_state, confidence_score) USING (decision)
WHERE a.entity_name = 'location_master'
"""

MASTER_HISTORY_SQL = f"""
WITH m AS ({dl.INCREMENTAL_MASTER_SQL}), a AS ({_DECIDED}),
e(decision, lifecycle_state, confidence_score) AS (
  VALUES ('APPROVE', 'ACTIVE', 1.0::DOUBLE), ('FIXED', 'ACTIVE', 0.99), ('AUTO_MERGE', 'MERGED', 0.95), ('REJECT', 'REJECTED', 0.0)),
d AS (SELECT record_key, action_ts, lifecycle_state, confidence_score FROM a JOIN e USING (decision)
      WHERE entity_name = 'location_master'
      QUALIFY row_number() OVER (PARTITION BY record_key, action_ts ORDER BY action_id DESC) = 1),
p AS (SELECT location_id, lifecycle_state, confidence_score, effective_start_ts FROM m
      UNION ALL
      SELECT m.location_id, d.lifecycle_state, d.confidence_score, d.action_ts
      FROM m JOIN d ON coalesce(CAST(m.location_id AS VARCHAR), 'None') = d.record_key AND d.action_ts > m.effective_start_ts),
c AS (SELECT * FROM p
      QUALIFY (lifecycle_state, confidence_score) IS DISTINCT FROM lag((lifecycle_state, confidence_score)) OVER (
        PARTITION BY location_id ORDER BY effective_start_ts))
SELECT *, lead(effective_start_ts) OVER (PARTITION BY location_id ORDER BY effective_start_ts) AS effective_end_ts FROM c
"""

TRIP_LOCATION_STATE_SQL = f"""
WITH v AS ({tp.VALIDATED_TRIPS_SQL}), h AS ({MASTER_HISTORY_SQL})
SELECT v.trip_id, v.batch_id, v.PULocationID, v.tpep_pickup_datetime, h.lifecycle_state, h.confidence_score
FROM v LEFT JOIN h ON h.location_id = v.PULocationID AND h.effective_start_ts <= timezone('UTC', v.tpep_pickup_datetime)
  AND (h.effective_end_ts IS NULL OR h.effective_end_ts > timezone('UTC', v.tpep_pickup_datetime))
WHERE v.dq_status = 'PASS'
"""
