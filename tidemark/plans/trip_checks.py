"""Row-level trip checks: rule flags, reasons, status, and the silver split.

All of these are narrow projections and filters over the raw trips, with
no shuffle: every output row comes from exactly one input row, so repeats
stay repeats and the work scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import rules as R
from tidemark.operators.validate import failed, passed, rule_hits, validate
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage

KEYS = [tp.TRIP_ID, tp.BATCH_ID]


def _hits(spark: SparkSession, folder: str, code: str) -> DataFrame:
    return rule_hits(tp.trips(spark, folder), R.rule_by_code(tp.rules(), code), KEYS)


def missing_pickup_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips without a pickup time."""
    return _hits(spark, folder, R.MISSING_PICKUP_TIME)


def missing_dropoff_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips without a drop-off time."""
    return _hits(spark, folder, R.MISSING_DROPOFF_TIME)


def passenger_count_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with zero or fewer passengers (NULL passes)."""
    return _hits(spark, folder, R.INVALID_PASSENGER_COUNT)


def distance_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a distance of zero or less (NULL and NaN pass)."""
    return _hits(spark, folder, R.INVALID_DISTANCE)


def negative_fare_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a negative fare (zero passes)."""
    return _hits(spark, folder, R.NEGATIVE_FARE)


def negative_total_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a negative total (zero passes)."""
    return _hits(spark, folder, R.NEGATIVE_TOTAL)


def time_order_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup is at or after the drop-off (to the microsecond)."""
    return _hits(spark, folder, R.PICKUP_AFTER_DROPOFF)


def trip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip row with the ordered codes of all rules it breaks."""
    return tp.validated_trips(spark, folder).select(*KEYS, R.REASONS_COL)


def trip_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip row marked PASS or FAIL."""
    return tp.status_trips(spark, folder).select(*KEYS, R.STATUS_COL)


def pass_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows that break no rule, all columns, with an empty reason list."""
    return passed(tp.validated_trips(spark, folder))


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows that break at least one rule, all columns, with their reasons."""
    return failed(tp.validated_trips(spark, folder))


def split_to_tables(bronze: DataFrame, pass_path: str, fail_path: str,
                    fmt: str = storage.DEFAULT_FORMAT) -> None:
    """Validate bronze rows and replace the PASS and FAIL tables (even when empty).

    Each write scans bronze once with the rules as a narrow projection; two
    columnar scans cost less than caching or shuffling the validated rows.
    """
    validated = validate(bronze, tp.rules())
    storage.overwrite(passed(validated), pass_path, fmt)
    storage.overwrite(failed(validated), fail_path, fmt)


def validate_split(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Stamp the raw trips as bronze, split them into stored PASS and FAIL tables.

    Returns both tables read back, which together are exactly the bronze rows.
    """
    root = fresh_folder(spark, "silver")
    bronze = storage.stamp(tp.trips(spark, folder), as_of)
    split_to_tables(bronze, f"{root}/silver_yellow_taxi_pass", f"{root}/silver_yellow_taxi_fail")
    return storage.read(spark, f"{root}/silver_yellow_taxi_pass").unionByName(
        storage.read(spark, f"{root}/silver_yellow_taxi_fail"))


def _flags_sql(code: str, predicate: str) -> str:
    return (f"SELECT trip_id, batch_id, '{code}' AS reason FROM taxi_trips WHERE {predicate}\n")


# Reference SQL (DuckDB) for the row-level checks.
MISSING_PICKUP_FLAGS_SQL = _flags_sql(R.MISSING_PICKUP_TIME, "tpep_pickup_datetime IS NULL")
MISSING_DROPOFF_FLAGS_SQL = _flags_sql(R.MISSING_DROPOFF_TIME, "tpep_dropoff_datetime IS NULL")
PASSENGER_COUNT_FLAGS_SQL = _flags_sql(R.INVALID_PASSENGER_COUNT, "passenger_count <= 0")
DISTANCE_FLAGS_SQL = _flags_sql(R.INVALID_DISTANCE, "trip_distance <= 0")
NEGATIVE_FARE_FLAGS_SQL = _flags_sql(R.NEGATIVE_FARE, "fare_amount < 0")
NEGATIVE_TOTAL_FLAGS_SQL = _flags_sql(R.NEGATIVE_TOTAL, "total_amount < 0")
TIME_ORDER_FLAGS_SQL = _flags_sql(R.PICKUP_AFTER_DROPOFF, "tpep_pickup_datetime >= tpep_dropoff_datetime")

_V = f"WITH v AS ({tp.VALIDATED_TRIPS_SQL})"
TRIP_REASONS_SQL = _V + "SELECT trip_id, batch_id, dq_failure_reasons FROM v\n"
TRIP_STATUS_SQL = _V + "SELECT trip_id, batch_id, dq_status FROM v\n"
PASS_ROWS_SQL = _V + "SELECT * FROM v WHERE dq_status = 'PASS'\n"
QUARANTINED_ROWS_SQL = _V + "SELECT * FROM v WHERE dq_status = 'FAIL'\n"
VALIDATE_SPLIT_SQL = (
    "WITH b AS (SELECT *, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS ingestion_ts FROM taxi_trips), "
    f"v AS ({tp.validated_trips_sql('b')}) SELECT * FROM v\n"
)
