"""Steward audit events with a fixed schema.

Events are built as a DataFrame from any rows, with every field a literal
or a column, so a whole master's creation events are one distributed
append rather than one job per key.  The schema is explicit, so a batch in
which every comment is NULL still has a STRING comment column.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import as_column, instant, key_text
from tidemark.sources import storage

AUDIT_COLUMNS = ("entity_name", "record_id", "action", "performed_by", "comments", "action_ts")


def _text(value):
    """A literal string, NULL, or a Column, as a STRING column."""
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, str):
        return F.lit(value)
    return value.cast("string")


def audit_events(rows: DataFrame, entity, record_id, action, performed_by, comments=None,
                 as_of=None) -> DataFrame:
    """One audit event per row of ``rows``.

    ``entity``, ``action``, ``performed_by`` and ``comments`` are literal
    strings or Columns; ``record_id`` is a Column.  ``action_ts`` is
    ``as_of`` (the time of recording), defaulting to the query start time.
    """
    stamp = F.current_timestamp() if as_of is None else instant(as_of)
    return rows.select(
        _text(entity).alias("entity_name"),
        as_column(record_id).cast("string").alias("record_id"),
        _text(action).alias("action"),
        _text(performed_by).alias("performed_by"),
        _text(comments).alias("comments"),
        stamp.alias("action_ts"),
    )


def recorded_actions(actions: DataFrame, as_of=None) -> DataFrame:
    """Steward actions as log rows: fields copied exactly, stamped when recorded."""
    return audit_events(actions, F.col("entity_name"), F.col("record_id"), F.col("action"),
                        F.col("performed_by"), F.col("comments"), as_of)


class StewardAction(NamedTuple):
    """One action as plain values; ``action`` is free text."""

    entity_name: str
    record_id: str
    action: str
    performed_by: str
    comments: str | None = None


def log_actions(spark: SparkSession, actions: Iterable[StewardAction], path: str, as_of=None) -> None:
    """Append actions given as plain values to the steward log in one write; no actions, no write."""
    rows = [tuple(action) for action in actions]
    if rows:
        schema = ", ".join(f"{name} string" for name in StewardAction._fields)
        storage.append(recorded_actions(spark.createDataFrame(rows, schema), as_of), path)


def auto_create_events(master: DataFrame, key: str = "location_id", entity: str = "location_master",
                       comments: str = "Auto-created from Silver PASS taxi data",
                       as_of=None) -> DataFrame:
    """One system ``AUTO_CREATE`` event per master row; NULL keys are logged as ``'None'``."""
    return audit_events(master, entity, key_text(F.col(key)), "AUTO_CREATE", "SYSTEM",
                        comments, as_of)
