"""The batch job: one raw trip batch to nine published tables.

Stages communicate through storage, as separate jobs would:

1. bronze: append the raw batch with one ``ingestion_ts`` (skipped when empty);
2. silver: validate bronze and replace the PASS and FAIL tables;
3. master: replace the location master built from PASS and append one
   AUTO_CREATE event per stored master row to the steward log;
4. gold: one pre-aggregate of PASS and FAIL per (pickup date, pickup zone)
   feeds all four daily metrics, so silver is scanned once for them;
5. publish: register the nine tables by name.

With an empty batch and no bronze yet, nothing is written.  With an empty
batch and existing bronze, stages 2-5 rebuild from bronze.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.operators.master import build_master
from tidemark.plans import trips as tp
from tidemark.plans.master_data import build_location_master
from tidemark.plans.trip_checks import split_to_tables
from tidemark.session import fresh_folder
from tidemark.sources import catalog, storage

TABLES = (
    "bronze_yellow_taxi", "silver_yellow_taxi_pass", "silver_yellow_taxi_fail", "location_master",
    "steward_activity_log", "quality_completeness", "quality_accuracy", "quality_timeliness",
    "quality_consistency",
)


def table_paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in TABLES}


def run_pipeline(spark: SparkSession, raw: DataFrame, root: str, as_of=tp.DEFAULT_AS_OF,
                 database: str | None = None, fmt: str = storage.DEFAULT_FORMAT) -> dict[str, str] | None:
    """Run every stage under ``root``; returns name -> path, or None if nothing was written."""
    paths = table_paths(root)
    storage.ingest(raw, paths["bronze_yellow_taxi"], as_of, fmt)
    if not storage.exists(spark, paths["bronze_yellow_taxi"], fmt):
        return None
    bronze = storage.read_evolving(spark, paths["bronze_yellow_taxi"], fmt)
    split_to_tables(bronze, paths["silver_yellow_taxi_pass"], paths["silver_yellow_taxi_fail"], fmt)
    passed = storage.read(spark, paths["silver_yellow_taxi_pass"], fmt)
    failed = storage.read(spark, paths["silver_yellow_taxi_fail"], fmt)
    master = build_location_master(build_master(passed, tp.PU, as_of=as_of), paths["location_master"],
                                   paths["steward_activity_log"], as_of, fmt)
    columns = [tp.PICKUP, tp.PU, tp.DO, "dq_status"]
    validated = passed.select(*columns).unionByName(failed.select(*columns))
    profile_path = f"{root}/_staging/daily_zone_profile"
    storage.overwrite(metrics.daily_key_profile(validated, tp.PICKUP, tp.PU, [tp.PU, tp.DO], as_of),
                      profile_path, fmt)
    profile = storage.read(spark, profile_path, fmt)
    storage.overwrite(metrics.completeness_of_profile(profile), paths["quality_completeness"], fmt)
    storage.overwrite(metrics.accuracy_of_profile(profile), paths["quality_accuracy"], fmt)
    storage.overwrite(metrics.timeliness_of_profile(profile), paths["quality_timeliness"], fmt)
    storage.overwrite(metrics.consistency_of_profile(profile, master, "location_id"),
                      paths["quality_consistency"], fmt)
    if database:
        catalog.publish(spark, database, paths, fmt)
    return paths


def _fresh_database() -> str:
    return f"trip_quality_{uuid.uuid4().hex[:10]}"


def trip_quality_batch_run(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Run the batch job on the raw trips; row count of each table read by name."""
    database = _fresh_database()
    written = run_pipeline(spark, tp.trips(spark, folder), fresh_folder(spark, "pipeline"), as_of, database)
    return catalog.row_counts(spark, [f"{database}.{name}" for name in written or ()])


def catalog_publish(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Publish a finished run's nine tables twice; row counts read by name."""
    database = _fresh_database()
    paths = run_pipeline(spark, tp.trips(spark, folder), fresh_folder(spark, "pipeline"), as_of) or {}
    catalog.publish(spark, database, paths)
    names = catalog.publish(spark, database, paths)
    return catalog.row_counts(spark, names)


def reconcile(spark: SparkSession, paths: dict[str, str], fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """Row-count checks between the tables of one run, as one DataFrame."""
    def table(name):
        return storage.read(spark, paths[name], fmt)

    def total(df, column=None):
        expr = F.count(F.lit(1)) if column is None else F.sum(column)
        return df.agg(expr.cast("bigint").alias("n"))

    passed, failed = table("silver_yellow_taxi_pass"), table("silver_yellow_taxi_fail")
    pass_n = total(passed)
    log = table("steward_activity_log").where(F.col("action") == F.lit("AUTO_CREATE"))
    checks = [
        ("bronze_vs_pass_plus_fail", total(table("bronze_yellow_taxi")),
         total(passed.select(F.lit(1).alias("x")).unionByName(failed.select(F.lit(1).alias("x"))))),
        ("master_vs_pass_keys", total(table("location_master")), total(passed.select(tp.PU).distinct())),
        ("log_vs_master", total(log), total(table("location_master"))),
        ("completeness_vs_pass", total(table("quality_completeness"), "total_records"), pass_n),
        ("accuracy_vs_pass", total(table("quality_accuracy"), "accurate_records"), pass_n),
        ("consistency_vs_pass", total(table("quality_consistency"), "total_records"), pass_n),
        ("timeliness_vs_completeness_dates", total(table("quality_timeliness")),
         total(table("quality_completeness"))),
    ]
    parts = []
    for name, left, right in checks:
        parts.append(left.select(F.lit(name).alias("check_name"), F.lit("left").alias("side"), "n"))
        parts.append(right.select(F.lit(name).alias("check_name"), F.lit("right").alias("side"), "n"))
    sides = parts[0]
    for part in parts[1:]:
        sides = sides.unionByName(part)
    n = F.coalesce(F.col("n"), F.lit(0))
    out = sides.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "left", n)).cast("bigint").alias("left_count"),
        F.max(F.when(F.col("side") == "right", n)).cast("bigint").alias("right_count"))
    return out.select("check_name", "left_count", "right_count",
                      (F.col("left_count") == F.col("right_count")).alias("ok"))


def run_reconciliation(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Run the batch job into an empty root and reconcile its tables' row counts."""
    paths = run_pipeline(spark, tp.trips(spark, folder), fresh_folder(spark, "pipeline"), as_of)
    if paths is None:
        return spark.createDataFrame([], "check_name string, left_count bigint, right_count bigint, ok boolean")
    return reconcile(spark, paths)


# Reference SQL (DuckDB): row counts each table of a run over the raw trips must have.
_V = f"WITH v AS ({tp.VALIDATED_TRIPS_SQL})"

RUN_TABLE_COUNTS_SQL = _V + """,
p AS (SELECT * FROM v WHERE dq_status = 'PASS'),
d AS (SELECT count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS n FROM p),
m AS (SELECT count(*) AS n FROM (SELECT DISTINCT PULocationID FROM p))
SELECT 'bronze_yellow_taxi' AS table_name, (SELECT count(*) FROM v) AS row_count
UNION ALL SELECT 'silver_yellow_taxi_pass', (SELECT count(*) FROM p)
UNION ALL SELECT 'silver_yellow_taxi_fail', (SELECT count(*) FROM v WHERE dq_status = 'FAIL')
UNION ALL SELECT 'location_master', (SELECT n FROM m)
UNION ALL SELECT 'steward_activity_log', (SELECT n FROM m)
UNION ALL SELECT 'quality_completeness', (SELECT n FROM d)
UNION ALL SELECT 'quality_accuracy', (SELECT n FROM d)
UNION ALL SELECT 'quality_timeliness', (SELECT n FROM d)
UNION ALL SELECT 'quality_consistency', (SELECT n FROM d)
"""

RECONCILIATION_SQL = _V + """,
p AS (SELECT * FROM v WHERE dq_status = 'PASS'),
c AS (SELECT (SELECT count(*) FROM v) AS bronze, (SELECT count(*) FROM p) AS pass,
             (SELECT count(*) FROM v WHERE dq_status = 'FAIL') AS fail,
             (SELECT count(*) FROM (SELECT DISTINCT PULocationID FROM p)) AS keys,
             (SELECT count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) FROM p) AS dates)
SELECT 'bronze_vs_pass_plus_fail' AS check_name, bronze AS left_count, pass + fail AS right_count,
       bronze = pass + fail AS ok FROM c
UNION ALL SELECT 'master_vs_pass_keys', keys, keys, true FROM c
UNION ALL SELECT 'log_vs_master', keys, keys, true FROM c
UNION ALL SELECT 'completeness_vs_pass', pass, pass, true FROM c
UNION ALL SELECT 'accuracy_vs_pass', pass, pass, true FROM c
UNION ALL SELECT 'consistency_vs_pass', pass, pass, true FROM c
UNION ALL SELECT 'timeliness_vs_completeness_dates', dates, dates, true FROM c
"""
