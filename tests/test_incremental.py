"""Restartable delivery-by-delivery jobs give the same tables as one pass."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import deliveries as dl
from tidemark.plans import feed_quality as fq
from tidemark.plans import trips as tp
from tidemark.sources import storage
from tidemark.sources.ledger import DeliveryLedger, write_run


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _sorted(df):
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _arrival_order(spark, folder):
    return [r.batch_id for r in tp.load(spark, folder, tp.BATCHES).orderBy("delivered_ts", "batch_id").collect()]


def test_merge_one_delivery_at_a_time_equals_one_pass(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    trips, batches = tp.trips(spark, folder), tp.load(spark, folder, tp.BATCHES)
    root = os.path.join(workdir, "current")
    order = _arrival_order(spark, folder)
    for i in range(1, len(order) + 1):
        seen = batches.where(F.col("batch_id").isin(order[:i]))
        run = dl.merge_current(spark, trips, seen, root)
    assert dl.merge_current(spark, trips, batches, root) == run
    stepwise = dl.trip_store(spark, trips, root).current()
    one_pass = dl.current_trips(trips, batches)
    assert _sorted(stepwise) == _sorted(one_pass.select(*stepwise.columns))
    assert stepwise.count() == trips.select("trip_id").distinct().count()


def test_interrupted_run_is_redone_without_repeats(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    trips, batches = tp.trips(spark, folder), tp.load(spark, folder, tp.BATCHES)
    root = os.path.join(workdir, "bronze")
    order = _arrival_order(spark, folder)
    dl.ingest_deliveries(spark, trips, batches.where(F.col("batch_id") == order[0]), root)
    # A second run writes its rows, then stops before committing to the ledger.
    partial = trips.where(F.col("batch_id") == order[1]).withColumn("ingestion_ts", F.current_timestamp())
    write_run(partial, f"{root}/bronze", DeliveryLedger(spark, f"{root}/_ledger").last_run() + 1)
    run = dl.ingest_deliveries(spark, trips, batches, root)
    bronze = dl._bronze(spark, root, run, trips)
    assert bronze.count() == trips.count()
    assert dl.ingest_deliveries(spark, trips, batches, root) == run


def test_master_upsert_across_runs_logs_only_new_keys(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    trips, batches = tp.trips(spark, folder), tp.load(spark, folder, tp.BATCHES)
    root = os.path.join(workdir, "master")
    order = _arrival_order(spark, folder)
    for i in range(1, len(order) + 1):
        run = dl.upsert_master(spark, trips, batches.where(F.col("batch_id").isin(order[:i])), root)
    master = storage.read(spark, f"{root}/location_master")
    log = storage.read(spark, f"{root}/steward_activity_log")
    assert master.count() == master.select("location_id").distinct().count()
    assert log.count() == master.count()
    one = os.path.join(workdir, "master_once")
    dl.upsert_master(spark, trips, batches, one)
    cols = ["location_id", "effective_start_ts"]
    assert _sorted(master.select(*cols)) == _sorted(storage.read(spark, f"{one}/location_master").select(*cols))


def test_date_rebuild_per_delivery_matches_full_accuracy(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    trips, batches = tp.trips(spark, folder), tp.load(spark, folder, tp.BATCHES)
    root = os.path.join(workdir, "acc")
    order = _arrival_order(spark, folder)
    for i in range(1, len(order) + 1):
        dl.rebuild_accuracy_dates(spark, trips, batches.where(F.col("batch_id").isin(order[:i])), root)
    got = storage.read(spark, f"{root}/quality_accuracy").select(
        F.col("date").cast("date").alias("date"), "accurate_records", "inaccurate_records", "accuracy_pct")
    from tidemark.plans.daily_quality import accuracy_table
    want = accuracy_table(tp.status_trips(spark, folder)).drop("dimension")
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("job", [fq.update_drift, dl.upsert_master, dl.rebuild_accuracy_dates, dl.ingest_deliveries, dl.merge_current])
def test_deliveries_that_wait_together_are_committed_at_once(spark, data_dir, workdir, job):
    folder = os.path.join(data_dir, "sf0.001")
    batches = tp.load(spark, folder, tp.BATCHES)
    job(spark, tp.trips(spark, folder), batches, workdir)
    assert DeliveryLedger(spark, f"{workdir}/_ledger").entries().count() == batches.count() > 1
    assert len(glob.glob(f"{workdir}/_ledger/*.parquet")) == 1
