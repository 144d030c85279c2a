"""The taxi-trip profile: table and column names, rules, and loaders.

Plans take a data folder that holds one Parquet file per table
(``<folder>/<table>.parquet``) and build their DataFrames from these
loaders, so every scan prunes columns and receives pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import trip_rules
from tidemark.operators.validate import validate, with_status
from tidemark.session import table_path

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
BATCHES = "load_batches"
ACTIONS = "steward_actions"
REVIEWS = "trip_reviews"

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PU = "PULocationID"
DO = "DOLocationID"
TRIP_ID = "trip_id"
BATCH_ID = "batch_id"

# Run time used when a job is not given one: 2026-06-01 00:00:00 UTC.
DEFAULT_AS_OF = "2026-06-01T00:00:00+00:00"



def rules():
    """The seven trip rules (built on demand: Columns need an active session)."""
    return trip_rules()


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TRIPS)


def validated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips with ``dq_failure_reasons`` and ``dq_status``."""
    return validate(trips(spark, folder), rules())


def status_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips with ``dq_status`` only (no reasons array)."""
    return with_status(trips(spark, folder), rules())


def validated_trips_sql(source: str = "taxi_trips") -> str:
    """DuckDB statement of the seven trip rules: every row of ``source`` with
    its ordered reasons and its status.  Reports' reference SQL builds on it."""
    return f"""
SELECT *,
  list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'MISSING_PICKUP_TIME' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'MISSING_DROPOFF_TIME' END,
    CASE WHEN passenger_count <= 0 THEN 'INVALID_PASSENGER_COUNT' END,
    CASE WHEN trip_distance <= 0 THEN 'INVALID_DISTANCE' END,
    CASE WHEN fare_amount < 0 THEN 'NEGATIVE_FARE' END,
    CASE WHEN total_amount < 0 THEN 'NEGATIVE_TOTAL' END,
    CASE WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'PICKUP_AFTER_DROPOFF' END
  ], lambda x: x IS NOT NULL) AS dq_failure_reasons,
  CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
         OR coalesce(passenger_count <= 0, false) OR coalesce(trip_distance <= 0, false)
         OR coalesce(fare_amount < 0, false) OR coalesce(total_amount < 0, false)
         OR coalesce(tpep_pickup_datetime >= tpep_dropoff_datetime, false)
       THEN 'FAIL' ELSE 'PASS' END AS dq_status
FROM {source}
"""


VALIDATED_TRIPS_SQL = validated_trips_sql()
