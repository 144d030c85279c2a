"""Changes of locations' lifecycle state, published as steward decisions reach the log.

Decisions may be logged late.  Each location keeps the latest decision it has seen as
its state, so an older one that arrives afterwards changes nothing, nor does a
retried write.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.plans.decisions import MASTER_DECISIONS_SQL, location_decisions
from tidemark.streaming.trip_streams import start_query

#: What a location has before any decision.
START = ("ACTIVE", 0.95)
_TIMES = ("written", "decided")


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a location's new decisions, upload by upload, and return the uploads that changed it."""
    latest, current = (state.get[:2], state.get[2:]) if state.exists else ((-1, -1), START)
    rows, changes = pd.concat(list(batches)), []
    for (written, upload), decisions in rows.groupby(["written", "log_batch_id"], sort=True):
        decided, action, *values = max(decisions[["decided", "action_id", "lifecycle_state", "confidence_score"]].itertuples(index=False, name=None))
        if (decided, action) > latest:
            latest = (int(decided), int(action))
            if tuple(values) != current:
                current = tuple(values)
                changes.append((key[0], upload, written, *current, decided))
    state.update((*latest, *current))
    yield pd.DataFrame(changes, columns=["record_id", "log_batch_id", "written", "lifecycle_state", "confidence_score", "decided"])


def publish_state_changes(writes: DataFrame, actions: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append (record_id, log_batch_id, written_ts, lifecycle_state, confidence_score, decided_ts) for each upload that changed a location.

    ``writes`` is a stream of log writes whose uploads arrive in order, each as a
    whole; writes of unknown actions count for nothing.
    """
    decided = location_decisions(actions).select("action_id", F.col("record_key").alias("record_id"), "lifecycle_state", "confidence_score",
                                                 F.unix_micros("action_ts").alias("decided")).dropDuplicates(["action_id"])
    changes = (writes.select("action_id", "log_batch_id", F.unix_micros("written_ts").alias("written")).join(decided, "action_id")
               .groupBy("record_id").applyInPandasWithState(
                   _follow, "record_id string, log_batch_id long, written long, lifecycle_state string, confidence_score double, decided long",
                   "decided long, action_id long, lifecycle_state string, confidence_score double", "append", GroupStateTimeout.NoTimeout))
    written, decided_at = (F.timestamp_micros(c).alias(f"{c}_ts") for c in _TIMES)
    rows = changes.select("record_id", "log_batch_id", written, "lifecycle_state", "confidence_score", decided_at)
    return start_query(rows.writeStream.format("parquet").outputMode("append").option("path", path), checkpoint)


# Reference SQL (DuckDB) for the stream after all uploads.
STATE_CHANGES_SQL = f"""
WITH d AS ({MASTER_DECISIONS_SQL}),
u AS (SELECT d.record_key AS record_id, w.log_batch_id, w.written_ts,
             max((d.action_ts, d.action_id, d.lifecycle_state, d.confidence_score)) AS best
      FROM steward_log_writes w JOIN d USING (action_id) GROUP BY ALL),
r AS (SELECT record_id, log_batch_id, written_ts,
             max(best) OVER (PARTITION BY record_id ORDER BY written_ts, log_batch_id) AS now FROM u),
s AS (SELECT record_id, log_batch_id, written_ts, now[3] AS lifecycle_state, now[4] AS confidence_score, now[1] AS decided_ts,
             lag(now[3], 1, '{START[0]}') OVER o AS old_state, lag(now[4], 1, {START[1]}::DOUBLE) OVER o AS old_score
      FROM r WINDOW o AS (PARTITION BY record_id ORDER BY written_ts, log_batch_id))
SELECT * EXCLUDE (old_state, old_score) FROM s WHERE lifecycle_state <> old_state OR confidence_score <> old_score
"""
