"""Storage lifecycle: reruns, empty batches, added columns, overwrites, publishing."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fixtures import EDGE_AS_OF, edge_trips
from tidemark.plans.pipeline import TABLES, reconcile, run_pipeline
from tidemark.sources import catalog, storage


def _counts(spark, paths):
    return {name: storage.read(spark, path).count() for name, path in paths.items()}


def test_rerun_doubles_appends_only(spark, workdir):
    raw = edge_trips(spark)
    root = os.path.join(workdir, "lake")
    run_pipeline(spark, raw, root, EDGE_AS_OF)
    first_pct = storage.read(spark, f"{root}/quality_accuracy").orderBy("date").collect()
    paths = run_pipeline(spark, raw, root, EDGE_AS_OF)
    counts = _counts(spark, paths)
    assert counts["bronze_yellow_taxi"] == 34
    assert counts["silver_yellow_taxi_pass"] == 14
    assert counts["silver_yellow_taxi_fail"] == 20
    assert counts["location_master"] == 4
    assert counts["steward_activity_log"] == 8
    again = storage.read(spark, f"{root}/quality_accuracy").orderBy("date").collect()
    assert [r.accuracy_pct for r in again] == [r.accuracy_pct for r in first_pct]


def test_empty_first_batch_writes_nothing(spark, workdir):
    root = os.path.join(workdir, "lake")
    assert run_pipeline(spark, edge_trips(spark).limit(0), root, EDGE_AS_OF) is None
    assert not os.path.exists(root)


def test_empty_later_batch_rebuilds_from_bronze(spark, workdir):
    root = os.path.join(workdir, "lake")
    run_pipeline(spark, edge_trips(spark), root, EDGE_AS_OF)
    paths = run_pipeline(spark, edge_trips(spark).limit(0), root, EDGE_AS_OF)
    assert storage.read(spark, paths["bronze_yellow_taxi"]).count() == 17
    checks = {r.check_name: r for r in reconcile(spark, paths).collect()}
    assert all(r.ok for name, r in checks.items() if name != "log_vs_master")
    # The rebuild logs every master key as created again: the log is append-only.
    assert checks["log_vs_master"].left_count == 2 * checks["log_vs_master"].right_count


def test_nothing_passes_still_publishes_readable_tables(spark, workdir):
    root = os.path.join(workdir, "lake")
    raw = edge_trips(spark).where(F.col("trip_id").between(2, 9))
    paths = run_pipeline(spark, raw, root, EDGE_AS_OF, database="nothing_passes")
    counts = catalog.row_counts(spark, [f"nothing_passes.{n}" for n in TABLES]).collect()
    by_name = {r.table_name: r.row_count for r in counts}
    assert by_name["silver_yellow_taxi_fail"] == 8
    assert all(by_name[n] == 0 for n in TABLES if n not in ("bronze_yellow_taxi", "silver_yellow_taxi_fail"))
    assert set(storage.read(spark, paths["location_master"]).columns) == {
        "location_id", "confidence_score", "lifecycle_state", "effective_start_ts"}


def test_added_column_reads_null_for_old_rows_and_by_name(spark, workdir):
    path = os.path.join(workdir, "bronze")
    raw = edge_trips(spark)
    storage.append(raw, path)
    storage.append(raw.withColumn("tip_amount", F.lit(1.5).cast(DoubleType())), path)
    back = storage.read_evolving(spark, path)
    assert back.count() == 34
    assert back.where(F.col("tip_amount").isNull()).count() == 17
    catalog.publish(spark, "evolving", {"trips": path})
    storage.append(raw.withColumn("tolls_amount", F.lit(2.0)), path)
    catalog.publish(spark, "evolving", {"trips": path})
    assert "tolls_amount" in spark.table("evolving.trips").columns
    assert spark.table("evolving.trips").count() == 51


def test_append_casts_to_stored_type(spark, workdir):
    path = os.path.join(workdir, "t")
    raw = edge_trips(spark)
    storage.append(raw, path)
    storage.append(raw.withColumn("passenger_count", F.col("passenger_count").cast("int")), path)
    back = storage.read(spark, path)
    assert dict(back.dtypes)["passenger_count"] == "bigint"
    assert back.count() == 34


def test_overwrite_with_fewer_and_zero_rows(spark, workdir):
    path = os.path.join(workdir, "t")
    raw = edge_trips(spark)
    storage.overwrite(raw, path)
    catalog.publish(spark, "overwrites", {"t": path})
    storage.overwrite(raw.where(F.col("trip_id") == 1), path)
    catalog.publish(spark, "overwrites", {"t": path})
    assert spark.table("overwrites.t").count() == 1
    storage.overwrite(raw.limit(0), path)
    back = storage.read(spark, path)
    assert back.count() == 0 and back.columns == raw.columns


def test_ingest_skips_empty_batch(spark, workdir):
    path = os.path.join(workdir, "bronze")
    assert storage.ingest(edge_trips(spark).limit(0), path, EDGE_AS_OF) is False
    assert not os.path.exists(path)
    assert storage.ingest(edge_trips(spark), path, EDGE_AS_OF) is True
    stamps = storage.read(spark, path).select("ingestion_ts").distinct().collect()
    assert len(stamps) == 1


def test_conflicting_type_of_an_added_column_is_cast_or_rejected(spark, workdir):
    path = os.path.join(workdir, "bronze")
    raw = edge_trips(spark)
    storage.append(raw, path)
    storage.append(raw.withColumn("tip_amount", F.lit(1.5)), path)
    storage.append(raw.withColumn("TIP_AMOUNT", F.lit("2.5")), path)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        storage.append(raw.withColumn("tip_amount", F.lit("none")), path)
    back = storage.read_evolving(spark, path)
    assert back.agg(F.sum("tip_amount")).first()[0] == 17 * 4.0


def test_publishing_leaves_other_tables_and_views_alone(spark, workdir):
    for name in ("ours", "theirs"):
        storage.overwrite(spark.range(3).withColumnRenamed("id", name), os.path.join(workdir, name))
    spark.sql(f"CREATE DATABASE taken LOCATION '{workdir}/taken'")
    spark.sql("CREATE TABLE taken.managed USING parquet AS SELECT 1 AS x")
    spark.sql("CREATE VIEW taken.shown AS SELECT 1 AS x")
    spark.sql(f"CREATE TABLE taken.elsewhere USING parquet LOCATION '{workdir}/theirs'")
    names = ("managed", "shown", "elsewhere", "free")
    assert catalog.publish(spark, "taken", {name: f"{workdir}/ours" for name in names}) == ["taken.free"]
    assert [spark.table(f"taken.{name}").columns for name in names] == [["x"], ["x"], ["theirs"], ["ours"]]
