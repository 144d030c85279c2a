"""Delivery-aware jobs: current trip versions and restartable incremental loads.

Deliveries are taken in arrival order (delivered_ts, then batch_id).  Every
incremental job keeps a ledger of processed deliveries (see
``tidemark.sources.ledger``): a run writes its outputs into folders of its own
number and commits by appending to the ledger, so a stopped run is simply redone.
All deliveries that wait are taken in one pass over the feed; each row carries the
time and the run of its delivery, so the result is the same as one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import pct, wall_date
from tidemark.functions.rules import PASS, REASONS_COL, STATUS_COL
from tidemark.operators.audit import auto_create_events
from tidemark.operators.master import MASTER_COLUMNS, first_seen_master, new_master_rows
from tidemark.operators.metrics import ACCURACY, daily_accuracy
from tidemark.operators.validate import with_status
from tidemark.operators.versions import exact_distinct, latest_by, latest_versions
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage
from tidemark.sources.ledger import RUN_COL, DeliveryLedger, committed, write_run, write_runs
from tidemark.sources.version_store import CURRENT, VersionStore


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return tp.load(spark, folder, tp.BATCHES)


def _recorded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Trips and deliveries; raises if trips name deliveries that were never recorded, as no run would load them."""
    trips, deliveries = tp.trips(spark, folder), _deliveries(spark, folder)
    unknown = trips.select(tp.BATCH_ID).distinct().join(deliveries, tp.BATCH_ID, "left_anti").limit(5).collect()
    if unknown:
        raise ValueError(f"trips name deliveries that are not recorded, such as {[r[0] for r in unknown]}")
    return trips, deliveries


# ---------------------------------------------------------------- current versions

def current_trips(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each trip's row from its latest delivery."""
    return latest_versions(trips, deliveries.select(tp.BATCH_ID, "delivered_ts"), tp.TRIP_ID)


def trips_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with exact repeated rows removed."""
    return exact_distinct(tp.trips(spark, folder))


def silver_current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Validated current version of every trip, stored and read back."""
    checked = tp.validated_trips(spark, folder).select(tp.TRIP_ID, tp.BATCH_ID, REASONS_COL, STATUS_COL)
    out = current_trips(checked, _deliveries(spark, folder))
    path = f"{fresh_folder(spark, 'silver_current')}/silver_current_trips"
    storage.overwrite(out, path)
    return storage.read(spark, path)


def quality_accuracy_current(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy over current trip versions only."""
    checked = tp.status_trips(spark, folder).select(tp.TRIP_ID, tp.BATCH_ID, tp.PICKUP, STATUS_COL)
    return daily_accuracy(current_trips(checked, _deliveries(spark, folder)), tp.PICKUP)


def review_verdict_vs_status(spark: SparkSession, folder: str) -> DataFrame:
    """Auditors' latest verdicts against the rule status of the reviewed trips' current rows.

    Only reviewed trips are versioned: the trips are first semi-joined to the
    reviewed ids, so the version aggregate sees a small share of the rows.
    """
    reviews = tp.load(spark, folder, tp.REVIEWS)
    verdicts = latest_by(reviews, tp.TRIP_ID, ["reviewed_ts", "review_id"], ["verdict"])
    reviewed = (tp.status_trips(spark, folder).select(tp.TRIP_ID, tp.BATCH_ID, STATUS_COL)
                .join(verdicts.select(tp.TRIP_ID), tp.TRIP_ID, "left_semi"))
    status = current_trips(reviewed, _deliveries(spark, folder)).select(tp.TRIP_ID, STATUS_COL)
    return (verdicts.join(status, tp.TRIP_ID, "left")
            .groupBy("verdict", STATUS_COL).agg(F.count(F.lit(1)).alias("trips")))


# ---------------------------------------------------------------- incremental jobs

def _waiting(spark: SparkSession, pending: list[Row]) -> DataFrame:
    """Pending deliveries (batch_id, delivered_us), one small row per file."""
    return spark.createDataFrame([(d.batch_id, d.delivered_us) for d in pending], f"{tp.BATCH_ID} long, delivered_us long")


def pending_rows(ledger: DeliveryLedger, trips: DataFrame, deliveries: DataFrame,
                 first_per_file: bool = False) -> tuple[list[tuple[Row, int]], DataFrame | None]:
    """All pending deliveries with their runs, and their trips with ``delivered_ts`` and ``load_run``, None if there are none.

    Each delivery with trips has a run of its own; one that brings nothing has
    the run before it.  With ``first_per_file`` so has one whose file name was
    processed before.
    """
    spark, pending, last = trips.sparkSession, ledger.pending(deliveries), ledger.last_run()
    if not pending:
        return [], None
    filled = {row[0] for row in trips.join(F.broadcast(_waiting(spark, pending)), tp.BATCH_ID, "left_semi").select(tp.BATCH_ID).distinct().collect()}
    seen = ledger.files(pending) if first_per_file else set()
    runs, loaded = [], []
    for delivery in pending:
        if delivery.batch_id in filled and delivery.file_name not in seen:
            last += 1
            loaded.append((delivery.batch_id, delivery.delivered_us, last))
        if first_per_file:
            seen.add(delivery.file_name)
        runs.append((delivery, last))
    if not loaded:
        return runs, None
    places = spark.createDataFrame(loaded, f"{tp.BATCH_ID} long, delivered_us long, {RUN_COL} int")
    return runs, (trips.join(F.broadcast(places), tp.BATCH_ID)
                  .select(*trips.columns, F.timestamp_micros("delivered_us").alias("delivered_ts"), RUN_COL))


def trip_store(spark: SparkSession, trips: DataFrame, root: str) -> VersionStore:
    """The stored versions of all trips under ``root``."""
    return VersionStore(spark, root, tp.TRIP_ID, trips.schema)


def merge_current(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Merge every pending delivery into the trip store under ``root``, one run each; returns the last run."""
    store = trip_store(spark, trips, root)
    last, pending = store.ledger.last_run(), store.ledger.pending(deliveries)
    if pending:
        waiting = _waiting(spark, pending).withColumn("delivered_ts", F.timestamp_micros("delivered_us"))
        store.land(trips.join(F.broadcast(waiting), tp.BATCH_ID))
        store.ledger.commit([(delivery, run) for run, delivery in enumerate(pending, last + 1)])
    return last + len(pending)


def trips_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current-trips table after merging every delivery, keyed by trip_id."""
    root = fresh_folder(spark, "current_trips")
    trips, deliveries = _recorded(spark, folder)
    merge_current(spark, trips, deliveries, root)
    return trip_store(spark, trips, root).current()


def trip_versions_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trip store after merging every delivery and compacting what they left."""
    root = fresh_folder(spark, "compaction")
    trips, deliveries = _recorded(spark, folder)
    merge_current(spark, trips, deliveries, root)
    store = trip_store(spark, trips, root)
    store.compact()
    return store.flagged().select(*trips.columns, CURRENT)


def ingest_deliveries(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, root: str,
                      first_per_file: bool = False) -> int:
    """Append every pending delivery's rows to bronze, stamped with its delivery time; returns the last run.

    A delivery without rows is recorded and writes nothing.  With
    ``first_per_file`` so is one whose file name was processed before, in
    whatever order the deliveries became known.
    """
    ledger = DeliveryLedger(spark, f"{root}/_ledger")
    runs, rows = pending_rows(ledger, trips, deliveries, first_per_file)
    if rows is not None:
        write_runs(rows.withColumnRenamed("delivered_ts", "ingestion_ts"), f"{root}/bronze")
    ledger.commit(runs)
    return ledger.last_run()


def _bronze(spark: SparkSession, root: str, run: int, trips: DataFrame) -> DataFrame:
    """Committed bronze rows; an empty table of the right shape before any load."""
    if not run:
        return storage.stamp(trips.limit(0))
    return committed(storage.read_evolving(spark, f"{root}/bronze"), run).select(*trips.columns, "ingestion_ts")


def ingest_skip_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after ingesting every delivery, stamped with its delivery time."""
    root = fresh_folder(spark, "bronze_runs")
    trips, deliveries = _recorded(spark, folder)
    return _bronze(spark, root, ingest_deliveries(spark, trips, deliveries, root), trips)


def bronze_ingest_once_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after loading each delivered file name once, skipping re-deliveries."""
    root = fresh_folder(spark, "bronze_files")
    trips, deliveries = _recorded(spark, folder)
    return _bronze(spark, root, ingest_deliveries(spark, trips, deliveries, root, first_per_file=True), trips)


def upsert_master(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Insert pickup zones first seen on PASS rows of pending deliveries into the master; returns the last run.

    New keys start at the delivery time of their first PASS row; existing
    keys never change, and one AUTO_CREATE event is logged per inserted key.
    Deliveries that wait together make up one run here: not each of them brings
    new keys, and a run has to replace what a stopped attempt left.
    """
    ledger = DeliveryLedger(spark, f"{root}/_ledger")
    last = ledger.last_run()
    runs, rows = pending_rows(ledger, trips, deliveries)
    if rows is not None:
        keys = first_seen_master(with_status(rows, tp.rules()).where(F.col(STATUS_COL) == F.lit(PASS)), tp.PU, "delivered_ts", tp.BATCH_ID)
        if last:
            keys = new_master_rows(keys, committed(storage.read(spark, f"{root}/location_master"), last))
        last += 1
        write_run(keys, f"{root}/location_master", last)
        inserted = storage.read(spark, f"{root}/location_master").where(F.col(RUN_COL) == last)
        write_run(auto_create_events(inserted, as_of=F.col("effective_start_ts")), f"{root}/steward_activity_log", last)
    ledger.commit([(delivery, last) for delivery, _ in runs])
    return last


def master_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Location master maintained incrementally across all deliveries."""
    root = fresh_folder(spark, "master_upsert")
    trips, deliveries = _recorded(spark, folder)
    run = upsert_master(spark, trips, deliveries, root)
    if not run:
        return first_seen_master(trips.join(deliveries, tp.BATCH_ID), tp.PU, "delivered_ts", tp.BATCH_ID)
    return committed(storage.read(spark, f"{root}/location_master"), run).select(*MASTER_COLUMNS)


def rebuild_accuracy_dates(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Append pending deliveries to bronze and rewrite only the accuracy dates they touch; returns the last run.

    Each run also stores its PASS and FAIL counts per pickup date.  Accuracy
    is additive, so a touched date is recomputed from those small count
    rows of all committed runs rather than by rescanning bronze.  The
    accuracy table is partitioned by date and written with dynamic partition
    overwrite: dates the run does not touch keep their files.
    """
    ledger = DeliveryLedger(spark, f"{root}/_ledger")
    before = ledger.last_run()
    runs, rows = pending_rows(ledger, trips, deliveries)
    if rows is not None:
        last = runs[-1][1]
        new = F.col(RUN_COL).between(before + 1, last)
        write_runs(rows.withColumnRenamed("delivered_ts", "ingestion_ts"), f"{root}/bronze")
        is_pass = F.col(STATUS_COL) == F.lit(PASS)
        write_runs(with_status(storage.read(spark, f"{root}/bronze").where(new), tp.rules())
                   .groupBy(RUN_COL, wall_date(F.col(tp.PICKUP)).alias("pickup_date"))
                   .agg(F.count_if(is_pass).alias("pass_n"), F.count_if(~is_pass).alias("fail_n")),
                   f"{root}/daily_counts")
        counts = committed(storage.read(spark, f"{root}/daily_counts"), last)
        touched = counts.where(new).select("pickup_date").distinct()
        storage.overwrite(_accuracy_of_counts(counts.join(touched, "pickup_date", "left_semi")).hint("rebalance", "date"),
                          f"{root}/quality_accuracy", partition_by=["date"], dynamic=True)
    ledger.commit(runs)
    return ledger.last_run()


def _accuracy_of_counts(counts: DataFrame) -> DataFrame:
    """Daily accuracy from (pickup_date, pass_n, fail_n) rows, for dates with a PASS row."""
    passed_n, failed_n = F.col("accurate_records"), F.col("inaccurate_records")
    return (counts.groupBy(F.col("pickup_date").alias("date"))
            .agg(F.sum("pass_n").cast("bigint").alias("accurate_records"), F.sum("fail_n").cast("bigint").alias("inaccurate_records"))
            .where(passed_n > 0)
            .select("date", passed_n, failed_n, pct(passed_n, passed_n + failed_n).alias("accuracy_pct"),
                    F.lit(ACCURACY).alias("dimension")))


def date_partition_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Date-partitioned daily accuracy kept current delivery by delivery."""
    root = fresh_folder(spark, "accuracy_dates")
    trips, deliveries = _recorded(spark, folder)
    rebuild_accuracy_dates(spark, trips, deliveries, root)
    if not storage.exists(spark, f"{root}/quality_accuracy"):
        return daily_accuracy(with_status(trips.limit(0), tp.rules()), tp.PICKUP)
    return storage.read(spark, f"{root}/quality_accuracy").select(
        F.col("date").cast("date").alias("date"), "accurate_records", "inaccurate_records", "accuracy_pct",
        "dimension")


def _billing_model(spark: SparkSession, folder: str):
    """Model fitted on the current rows of reviewed trips and their latest verdicts."""
    from tidemark.operators.billing_model import fit, trip_features

    verdicts = latest_by(tp.load(spark, folder, tp.REVIEWS), tp.TRIP_ID, ["reviewed_ts", "review_id"], ["verdict"])
    labels = verdicts.select(tp.TRIP_ID, (F.col("verdict") == F.lit("BILLING_ERROR")).cast("double").alias("label"))
    reviewed = tp.trips(spark, folder).join(labels, tp.TRIP_ID, "left_semi")
    path = f"{fresh_folder(spark, 'billing_model')}/labelled"
    storage.overwrite(trip_features(current_trips(reviewed, _deliveries(spark, folder))).join(labels, tp.TRIP_ID), path)
    return fit(storage.read(spark, path))


def billing_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """Error probability for every distinct trip, learned from auditors' latest verdicts."""
    from tidemark.operators.billing_model import trip_features

    current = current_trips(tp.trips(spark, folder), _deliveries(spark, folder))
    return _billing_model(spark, folder).score(trip_features(current))


def billing_error_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row on how well the billing-error model ranks the reviewed trips held out from training."""
    return _billing_model(spark, folder).report


# Reference SQL (DuckDB) for the jobs above.
_CURRENT = """
cur AS (
  SELECT t.* FROM taxi_trips t JOIN load_batches b USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY b.delivered_ts DESC, t.batch_id DESC) = 1)
"""

DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips\n"

CURRENT_TRIPS_SQL = f"WITH {_CURRENT} SELECT * FROM cur\n"

TRIP_VERSIONS_SQL = """
SELECT t.*, (b.delivered_ts, t.batch_id) = max((b.delivered_ts, t.batch_id)) OVER (PARTITION BY t.trip_id) AS is_current
FROM (SELECT DISTINCT * FROM taxi_trips) t JOIN load_batches b USING (batch_id)
"""

CURRENT_VALIDATED_SQL = (f"WITH {_CURRENT}, v AS ({tp.validated_trips_sql('cur')}) "
                         "SELECT trip_id, batch_id, dq_failure_reasons, dq_status FROM v\n")

CURRENT_ACCURACY_SQL = f"""
WITH {_CURRENT}, v AS ({tp.validated_trips_sql('cur')})
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       count(*) FILTER (WHERE dq_status = 'PASS') AS accurate_records,
       count(*) FILTER (WHERE dq_status = 'FAIL') AS inaccurate_records,
       round(CAST(count(*) FILTER (WHERE dq_status = 'PASS') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2)
         AS accuracy_pct,
       'ACCURACY' AS dimension
FROM v GROUP BY 1 HAVING count(*) FILTER (WHERE dq_status = 'PASS') > 0
"""

VERDICT_STATUS_SQL = f"""
WITH {_CURRENT}, v AS ({tp.validated_trips_sql('cur')}),
r AS (SELECT trip_id, verdict FROM trip_reviews
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY reviewed_ts DESC, review_id DESC) = 1)
SELECT r.verdict, v.dq_status, count(*) AS trips
FROM r LEFT JOIN v USING (trip_id) GROUP BY 1, 2
"""

DELIVERY_STAMPED_SQL = """
SELECT t.*, b.delivered_ts AS ingestion_ts FROM taxi_trips t JOIN load_batches b USING (batch_id)
"""

FIRST_DELIVERY_PER_FILE_SQL = """
WITH f AS (SELECT batch_id, delivered_ts FROM load_batches
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_ts, batch_id) = 1)
SELECT t.*, f.delivered_ts AS ingestion_ts FROM taxi_trips t JOIN f USING (batch_id)
"""

INCREMENTAL_MASTER_SQL = f"""
WITH s AS ({tp.validated_trips_sql('taxi_trips')}),
p AS (SELECT s.PULocationID, b.delivered_ts, s.batch_id FROM s JOIN load_batches b USING (batch_id)
      WHERE s.dq_status = 'PASS')
SELECT PULocationID AS location_id, CAST(0.95 AS DOUBLE) AS confidence_score, 'ACTIVE' AS lifecycle_state,
       arg_min(delivered_ts, (delivered_ts, batch_id)) AS effective_start_ts
FROM p GROUP BY PULocationID
"""
