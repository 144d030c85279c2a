"""Raw loads: stamping, bronze ingestion, table storage, per-delivery reports.

Per-delivery reports reduce trips to one row per delivery (or per delivery
and date) before they meet the deliveries table, so the only join is
between two small relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import wall_date
from tidemark.functions.rules import PASS, STATUS_COL
from tidemark.operators.validate import failed, reason_counts
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage


def ingest_stamp(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """The raw batch with its own schema plus one ingestion time for the run."""
    return storage.stamp(tp.trips(spark, folder), as_of)


def bronze_ingest(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Append the raw batch to an empty bronze table (skipped when empty), read it back."""
    path = f"{fresh_folder(spark, 'bronze')}/bronze_yellow_taxi"
    rows = tp.trips(spark, folder)
    if not storage.ingest(rows, path, as_of):
        return storage.stamp(rows.limit(0), as_of)
    return storage.read_evolving(spark, path)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the trips twice to one table location and read it back: every row twice."""
    path = f"{fresh_folder(spark, 'append')}/trips"
    rows = tp.trips(spark, folder)
    storage.append(rows, path)
    storage.append(rows, path)
    return storage.read_evolving(spark, path)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all trips, overwrite with none, then with the smallest batch only; read back.

    The smallest batch id is a one-row aggregate, so broadcasting it is safe.
    """
    path = f"{fresh_folder(spark, 'overwrite')}/trips"
    rows = tp.trips(spark, folder)
    storage.overwrite(rows, path)
    storage.overwrite(rows.limit(0), path)
    if storage.read(spark, path).columns != rows.columns:
        raise RuntimeError("an empty overwrite lost the table's columns")
    first = rows.agg(F.min(tp.BATCH_ID).alias("_first"))
    smallest = rows.join(F.broadcast(first), F.col(tp.BATCH_ID) == F.col("_first")).drop("_first")
    storage.overwrite(smallest, path)
    return storage.read(spark, path)


def table_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Append version-1 deliveries without the added fee column, then version-2 rows with it.

    The table reads the union of both schemas, so version-1 rows read NULL in
    the new column; a column that differs in type from the stored one is
    cast to the stored type on append.
    """
    path = f"{fresh_folder(spark, 'evolve')}/trips"
    rows = tp.trips(spark, folder)
    v1_ids = tp.load(spark, folder, tp.BATCHES).where(F.col("schema_version") == 1).select(tp.BATCH_ID)
    storage.append(rows.join(v1_ids, tp.BATCH_ID, "left_semi").drop("cbd_congestion_fee"), path)
    storage.append(rows.join(v1_ids, tp.BATCH_ID, "left_anti"), path)
    return storage.read_evolving(spark, path).select(*rows.columns)


def quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome per delivery, zeros for deliveries without rows."""
    is_pass = F.col(STATUS_COL) == F.lit(PASS)
    counts = tp.status_trips(spark, folder).groupBy(tp.BATCH_ID).agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(is_pass).alias("pass_records"),
        F.count_if(~is_pass).alias("fail_records"))
    batches = tp.load(spark, folder, tp.BATCHES).select(tp.BATCH_ID, "file_name", "service_month")
    joined = batches.join(counts, tp.BATCH_ID, "left")
    return joined.select(tp.BATCH_ID, "file_name", "service_month",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("total_records", "pass_records", "fail_records")])


def failure_reasons_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips per delivered file and failure reason, to trace defects to a feed.

    Reasons are exploded and counted per (batch, reason) map-side; only that
    small aggregate meets the deliveries table for the file name.
    """
    counts = reason_counts(failed(tp.validated_trips(spark, folder)).select(tp.BATCH_ID, "dq_failure_reasons"),
                           [tp.BATCH_ID])
    batches = tp.load(spark, folder, tp.BATCHES).select(tp.BATCH_ID, "file_name")
    return counts.join(batches, tp.BATCH_ID, "left").select(tp.BATCH_ID, "file_name", "reason", "failed_records")


def late_rows_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, trips whose pickup date falls before or after the month it covers."""
    per_date = tp.trips(spark, folder).groupBy(
        tp.BATCH_ID, wall_date(F.col(tp.PICKUP)).alias("pickup_date")).agg(F.count(F.lit(1)).alias("n"))
    batches = tp.load(spark, folder, tp.BATCHES).select(tp.BATCH_ID, "service_month")
    joined = batches.join(per_date, tp.BATCH_ID, "left")
    month = F.col("service_month")
    n = F.coalesce(F.col("n"), F.lit(0))
    out = joined.groupBy(tp.BATCH_ID, "service_month").agg(
        F.sum(n).alias("total_records"),
        F.sum(F.when(F.col("pickup_date") < month, n).otherwise(0)).alias("before_month_records"),
        F.sum(F.when(F.col("pickup_date") >= F.add_months(month, 1), n).otherwise(0)).alias("after_month_records"),
        F.sum(F.when(F.col("pickup_date").isNull(), n).otherwise(0)).alias("null_pickup_records"),
    )
    return out.select(tp.BATCH_ID, "service_month",
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ("total_records", "before_month_records", "after_month_records", "null_pickup_records")])


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, with their first and last deliveries."""
    order = F.struct(F.col("delivered_ts"), F.col(tp.BATCH_ID))
    out = tp.load(spark, folder, tp.BATCHES).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    return out.where(F.col("deliveries") >= 2).select(
        "file_name", "deliveries",
        F.col("_first.batch_id").alias("first_batch_id"), F.col("_first.delivered_ts").alias("first_delivered_ts"),
        F.col("_last.batch_id").alias("last_batch_id"), F.col("_last.delivered_ts").alias("last_delivered_ts"),
    )


# Reference SQL (DuckDB) for the jobs above.
_V = f"WITH v AS ({tp.VALIDATED_TRIPS_SQL})"
_AS_OF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

STAMPED_TRIPS_SQL = f"SELECT *, {_AS_OF} AS ingestion_ts FROM taxi_trips\n"

TRIPS_TWICE_SQL = "SELECT * FROM taxi_trips UNION ALL SELECT * FROM taxi_trips\n"

SMALLEST_BATCH_SQL = "SELECT * FROM taxi_trips WHERE batch_id = (SELECT min(batch_id) FROM taxi_trips)\n"

SCHEMA_EVOLUTION_SQL = """
SELECT t.* REPLACE (CASE WHEN b.schema_version = 1 THEN NULL ELSE t.cbd_congestion_fee END AS cbd_congestion_fee)
FROM taxi_trips t LEFT JOIN load_batches b USING (batch_id)
"""

BATCH_OUTCOME_SQL = _V + """,
c AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE dq_status = 'PASS') AS p,
             count(*) FILTER (WHERE dq_status = 'FAIL') AS f FROM v GROUP BY 1)
SELECT b.batch_id, b.file_name, b.service_month, coalesce(c.n, 0) AS total_records,
       coalesce(c.p, 0) AS pass_records, coalesce(c.f, 0) AS fail_records
FROM load_batches b LEFT JOIN c USING (batch_id)
"""

LATE_ROWS_SQL = """
SELECT b.batch_id, b.service_month, count(t.batch_id) AS total_records,
       count(*) FILTER (WHERE CAST(t.tpep_pickup_datetime AS DATE) < b.service_month) AS before_month_records,
       count(*) FILTER (WHERE CAST(t.tpep_pickup_datetime AS DATE) >= b.service_month + INTERVAL 1 MONTH)
         AS after_month_records,
       count(*) FILTER (WHERE t.batch_id IS NOT NULL AND t.tpep_pickup_datetime IS NULL) AS null_pickup_records
FROM load_batches b LEFT JOIN taxi_trips t USING (batch_id)
GROUP BY 1, 2
"""

REDELIVERED_FILES_SQL = """
SELECT file_name, count(*) AS deliveries,
       arg_min(batch_id, (delivered_ts, batch_id)) AS first_batch_id, min(delivered_ts) AS first_delivered_ts,
       arg_max(batch_id, (delivered_ts, batch_id)) AS last_batch_id, max(delivered_ts) AS last_delivered_ts
FROM load_batches GROUP BY 1 HAVING count(*) >= 2
"""

BATCH_FAILURE_REASONS_SQL = _V + """,
r AS (SELECT batch_id, unnest(dq_failure_reasons) AS reason FROM v WHERE dq_status = 'FAIL')
SELECT r.batch_id, b.file_name, r.reason, count(*) AS failed_records
FROM r LEFT JOIN load_batches b USING (batch_id) GROUP BY 1, 2, 3
"""
