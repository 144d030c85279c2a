"""What deliveries change: a change feed, withdrawing a faulty delivery, and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from tidemark.plans import deliveries as dl
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage
from tidemark.sources.ledger import RUN_COL, write_run

TOTAL = "total_amount"
#: Sketches of 2**14 registers, with a standard error of about 0.8%.
SKETCH_BITS = 14


def change_feed(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per trip and delivery that brings a new trip or other values than the delivery before.

    Each trip's distinct rows are collected first.  That drops copies before
    anything is shuffled, and the windows find the rows already grouped by trip.
    A trip's distinct rows are held in memory together: one per delivery, since
    repeats within a delivery are equal.
    """
    compared = [c for c in trips.columns if c not in (tp.TRIP_ID, tp.BATCH_ID)]
    versions = (trips.groupBy(tp.TRIP_ID).agg(F.collect_set(F.struct(tp.BATCH_ID, *compared)).alias("versions"))
                .select(tp.TRIP_ID, F.inline("versions"))
                .join(deliveries.select(tp.BATCH_ID, "delivered_ts"), tp.BATCH_ID))
    in_order = Window.partitionBy(tp.TRIP_ID).orderBy("delivered_ts", tp.BATCH_ID)
    # A set keeps 0 and -0 apart, so a delivery can still have two rows of a trip; one of them counts.
    once = (versions.withColumn("before", F.lag(tp.BATCH_ID).over(in_order))
            .where(~F.col("before").eqNullSafe(F.col(tp.BATCH_ID))))
    rows = once.withColumn("before", F.lag(F.struct(tp.BATCH_ID, *compared)).over(in_order))
    is_new = F.col("before").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~is_new & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]))
    return (rows.select(
        tp.TRIP_ID, tp.BATCH_ID, F.when(is_new, "INSERT").otherwise("UPDATE").alias("change_type"),
        F.col(f"before.{tp.BATCH_ID}").alias("previous_batch_id"), differing.alias("changed_columns"),
        F.when(is_new, F.col(TOTAL)).otherwise(F.col(TOTAL) - F.col(f"before.{TOTAL}")).alias("total_change"))
        .where((F.col("change_type") == "INSERT") | (F.size("changed_columns") > 0)))


def delivery_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that each delivery inserted or updated, with the columns and revenue that changed."""
    return change_feed(*dl._recorded(spark, folder))


def withdraw_bronze(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove a delivery's rows from the bronze table under ``root``; without any, nothing changes."""
    _empty_run(spark, f"{root}/bronze", batch_id)


def _run_of(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Number of the run that holds a delivery's rows, None if there are none."""
    if not storage.exists(spark, path):
        return None
    row = storage.read(spark, path).where(F.col(tp.BATCH_ID) == F.lit(batch_id)).select(RUN_COL).first()
    return None if row is None else row[0]


def _empty_run(spark: SparkSession, path: str, batch_id: int) -> None:
    run = _run_of(spark, path, batch_id)
    if run is not None:
        schema = storage.read(spark, path).drop(RUN_COL).schema
        write_run(spark.createDataFrame([], schema), path, run)


def filled_deliveries(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries that have trips; these are reduced to their delivery ids first, so that no task sorts all trips of a delivery."""
    return deliveries.join(trips.select(tp.BATCH_ID).distinct(), tp.BATCH_ID, "left_semi")


def delivery_withdrawal(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Current trips after all deliveries were loaded and one, by default the last with trips, was withdrawn."""
    root = fresh_folder(spark, "withdrawal")
    trips, deliveries = dl._recorded(spark, folder)
    dl.ingest_deliveries(spark, trips, deliveries, f"{root}/raw")
    run = dl.merge_current(spark, trips, deliveries, f"{root}/current")
    store = dl.trip_store(spark, trips, f"{root}/current")
    if batch_id is None and run:
        batch_id = (filled_deliveries(trips, deliveries)
                    .agg(F.max(F.struct("delivered_ts", tp.BATCH_ID))[tp.BATCH_ID]).first()[0])
    if batch_id is not None:
        withdraw_bronze(spark, f"{root}/raw", batch_id)
        store.withdraw(batch_id)
    return store.current()


def column_profile(rows: DataFrame, group: str) -> DataFrame:
    """One row per ``group`` and other column: missing values, estimated distinct values, and range.

    All columns are profiled in one aggregate that is combined map-side, so a
    group with a third of the rows costs one partial row per task.  The
    distinct values are counted on hashes, for which NaN is one value and 0
    equals -0.
    """
    columns = [f for f in rows.schema.fields if f.name != group]
    measures, profiles = [], []
    for i, field in enumerate(columns):
        value = F.col(f"`{field.name}`")
        is_number, is_time = isinstance(field.dataType, NumericType), isinstance(field.dataType, TimestampNTZType)
        number = F.nullif(value.cast("double"), F.lit(float("nan"))) if is_number else F.lit(None).cast("double")
        time = value if is_time else F.lit(None).cast("timestamp_ntz")
        measures += [
            F.count(value).alias(f"n{i}"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS).alias(f"d{i}"),
            F.struct(F.min(number).alias("a"), F.max(number).alias("b"), F.min(time).alias("c"), F.max(time).alias("d")).alias(f"r{i}")]
        profiles.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("records"), (F.col("records") - F.col(f"n{i}")).alias("null_records"),
            F.hll_sketch_estimate(f"d{i}").alias("distinct_values"),
            F.col(f"r{i}.a").alias("min_number"), F.col(f"r{i}.b").alias("max_number"),
            F.col(f"r{i}.c").alias("min_time"), F.col(f"r{i}.d").alias("max_time")))
    return (rows.groupBy(group).agg(F.count(F.lit(1)).alias("records"), *measures)
            .select(group, F.inline(F.array(*profiles))))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every trip column per delivery, to notice when a vendor feed changes."""
    return column_profile(tp.trips(spark, folder), tp.BATCH_ID)


# Reference SQL (DuckDB) for the jobs above.
_COMPARED = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
             "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
             "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
             "cbd_congestion_fee")
_CHANGED = ", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _COMPARED)

CHANGE_FEED_SQL = f"""
WITH t AS (SELECT DISTINCT t.*, b.delivered_ts FROM taxi_trips t JOIN load_batches b USING (batch_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY delivered_ts, batch_id) AS nth FROM t),
c AS (SELECT t.trip_id, t.batch_id, p.batch_id AS previous_batch_id, t.total_amount, p.total_amount AS was,
             CASE WHEN p.trip_id IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns
      FROM o t LEFT JOIN o p ON p.trip_id = t.trip_id AND p.nth = t.nth - 1)
SELECT trip_id, batch_id, CASE WHEN previous_batch_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
       previous_batch_id, changed_columns,
       CASE WHEN previous_batch_id IS NULL THEN total_amount ELSE total_amount - was END AS total_change
FROM c WHERE previous_batch_id IS NULL OR len(changed_columns) > 0
"""

WITHDRAWN_TRIPS_SQL = """
WITH last AS (SELECT batch_id FROM load_batches WHERE batch_id IN (SELECT batch_id FROM taxi_trips)
              ORDER BY delivered_ts DESC, batch_id DESC LIMIT 1)
SELECT t.* FROM taxi_trips t JOIN load_batches b USING (batch_id)
WHERE t.batch_id NOT IN (SELECT batch_id FROM last)
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY b.delivered_ts DESC, t.batch_id DESC) = 1
"""
