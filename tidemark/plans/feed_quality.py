"""Faults of vendor feeds: silent periods, wrong totals, drifting values, and quality by every subtotal and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import pct, strip_space, wall_date
from tidemark.functions.rules import PASS, STATUS_COL
from tidemark.operators.drift import drift_report, summarise
from tidemark.plans import deliveries as dl
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage
from tidemark.sources.ledger import RUN_COL, DeliveryLedger, committed, write_runs

VENDOR = "VendorID"
TOTAL = "total_amount"
#: What a trip's total is made of; the last one is missing in older files and then counts as nothing.
CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
           "airport_fee", "cbd_congestion_fee")
HALF_A_CENT = 0.005
DRIFT_COLUMNS = ("fare_amount", "trip_distance")


def total_mismatches(rows: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Rows whose total is half a cent or more off the sum of their charges, or not a number.

    Rows with a charge of NULL other than the last can't be checked and are left out.
    With ``deliveries``, ``rows`` are trip versions and only each trip's latest counts.
    """
    amounts = [F.col(c) for c in CHARGES[:-1]] + [F.coalesce(CHARGES[-1], F.lit(0.0))]
    charges = sum(amounts[1:], amounts[0])
    compared = (rows.select(tp.TRIP_ID, tp.BATCH_ID, TOTAL, charges.alias("charges_total"))
                .withColumn("difference", F.col(TOTAL) - F.col("charges_total")))
    is_off = F.isnan("difference") | (F.abs("difference") >= HALF_A_CENT)
    # A right version still replaces earlier ones, but brings no amounts to the shuffle.
    billed = compared.select(tp.TRIP_ID, tp.BATCH_ID, F.when(is_off, F.struct(TOTAL, "charges_total", "difference")).alias("wrong"))
    if deliveries is not None:
        billed = dl.current_trips(billed, deliveries)
    return billed.where(F.col("wrong").isNotNull()).select(tp.TRIP_ID, tp.BATCH_ID, "wrong.*")


def billing_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Current trips whose billed total disagrees with the sum of their charges."""
    trips = tp.trips(spark, folder).select(tp.TRIP_ID, tp.BATCH_ID, TOTAL, *CHARGES)
    return total_mismatches(trips, tp.load(spark, folder, tp.BATCHES))


def silent_periods(rows: DataFrame, key: str, at: str, least_hours: float = 6) -> DataFrame:
    """(key, outage_start, outage_end, outage_hours) of the times of at least ``least_hours`` without any row of a key.

    Rows are first reduced to the earliest and latest time per key and slice of
    that length.  No slice hides an outage, and what is left to sort grows with
    the calendar, not with the rows of a busy key.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at))
    slices = (rows.groupBy(key, F.floor(micros / F.lit(int(least_hours * 3_600_000_000))).alias("slice"))
              .agg(F.min(at).alias("outage_end"), F.max(at).alias("latest")))
    before = F.lag("latest").over(Window.partitionBy(key).orderBy("slice"))
    hours = F.timestamp_diff("MICROSECOND", F.col("outage_start"), F.col("outage_end")) / F.lit(3_600_000_000.0)
    return (slices.select(key, before.alias("outage_start"), "outage_end").withColumn("outage_hours", hours)
            .where(F.col("outage_hours") >= least_hours))


def vendor_feed_outages(spark: SparkSession, folder: str, least_hours: float = 6) -> DataFrame:
    """Periods in which a vendor's feed has no trips, within the months that deliveries are meant to cover."""
    months = tp.load(spark, folder, tp.BATCHES).agg(
        F.min("service_month").alias("first"), F.add_months(F.max("service_month"), 1).alias("end")).first()
    pickup = F.col(tp.PICKUP)
    covered = tp.trips(spark, folder).where((pickup >= F.lit(months["first"]).cast("timestamp_ntz"))
                                            & (pickup < F.lit(months["end"]).cast("timestamp_ntz")))
    return silent_periods(covered, VENDOR, tp.PICKUP, least_hours)


def quality_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome by vendor, borough and month with all subtotals.

    Trips are counted per zone first, so only those few rows meet the lookup and
    are repeated for every kind of subtotal.
    """
    month = F.trunc(wall_date(F.col(tp.PICKUP)), "month")
    counts = (tp.status_trips(spark, folder).groupBy(VENDOR, tp.PU, month.alias("month"))
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(STATUS_COL) != PASS).alias("fail")))
    boroughs = tp.load(spark, folder, tp.ZONES).select(
        F.col("LocationID").alias(tp.PU), F.upper(strip_space(F.col("Borough"))).alias("borough"))
    covers_all = [F.grouping(c).cast("boolean").alias(name) for c, name in (
        (VENDOR, "all_vendors"), ("borough", "all_boroughs"), ("month", "all_months"))]
    return (counts.join(boroughs, tp.PU, "left").cube(VENDOR, "borough", "month")
            .agg(*covers_all, F.sum("total").alias("total_records"), F.sum("fail").alias("fail_records"))
            .where("total_records is not null")
            .withColumn("fail_pct", pct(F.col("fail_records"), F.col("total_records"))))


def daily_failure_trend(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Failure rate of each pickup date beside that of the ``days`` calendar days before it."""
    daily = (tp.status_trips(spark, folder).where(F.col(tp.PICKUP).isNotNull()).groupBy(wall_date(F.col(tp.PICKUP)).alias("date"))
             .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(F.col(STATUS_COL) != PASS).alias("fail_records")))
    # One row per date is left, so a single ordered frame over all of them stays small.
    before = Window.orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    total, fail = F.sum("total_records").over(before), F.sum("fail_records").over(before)
    return daily.select("date", "total_records", "fail_records", pct(F.col("fail_records"), F.col("total_records")).alias("fail_pct"),
                        F.coalesce(total, F.lit(0)).alias("previous_records"), pct(fail, total).alias("previous_fail_pct"))


def update_drift(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, root: str) -> None:
    """Add pending deliveries to the drift report under ``root``.

    Each delivery's values are read once and kept as one small summary per
    column; reports compare summaries and are never changed afterwards.
    """
    ledger = DeliveryLedger(spark, f"{root}/_ledger")
    before = ledger.last_run()
    runs, rows = dl.pending_rows(ledger, trips, deliveries)
    if rows is not None:
        write_runs(summarise(rows, (tp.BATCH_ID, RUN_COL), DRIFT_COLUMNS), f"{root}/summaries")
        summaries = committed(storage.read(spark, f"{root}/summaries"), runs[-1][1])
        is_new = F.col(RUN_COL) > before
        write_runs(drift_report(summaries.where(is_new), summaries.where(~is_new).drop(tp.BATCH_ID, RUN_COL), tp.BATCH_ID, RUN_COL), f"{root}/report")
    ledger.commit(runs)


def delivery_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each delivery's fares and distances drift from all earlier deliveries."""
    root = fresh_folder(spark, "drift")
    trips, deliveries = dl._recorded(spark, folder)
    update_drift(spark, trips.select(tp.BATCH_ID, *DRIFT_COLUMNS), deliveries, root)
    schema = f"{tp.BATCH_ID} long, column_name string, records long, earlier_records long, drift double"
    if not storage.exists(spark, f"{root}/report"):
        return spark.createDataFrame([], schema)
    return storage.read(spark, f"{root}/report").drop(RUN_COL)


# Reference SQL (DuckDB) for the jobs above.
_SUM = " + ".join([f"t.{c}" for c in CHARGES[:-1]] + [f"coalesce(t.{CHARGES[-1]}, 0)"])

TOTAL_MISMATCHES_SQL = f"""
WITH t AS ({dl.CURRENT_TRIPS_SQL}),
c AS (SELECT trip_id, batch_id, total_amount, {_SUM} AS charges_total FROM t)
SELECT *, total_amount - charges_total AS difference FROM c
WHERE isnan(total_amount - charges_total) OR abs(total_amount - charges_total) >= 0.005
"""

FEED_OUTAGES_SQL = """
WITH m AS (SELECT min(service_month) AS first, max(service_month) + INTERVAL 1 MONTH AS last FROM load_batches),
p AS (SELECT VendorID, tpep_pickup_datetime AS outage_end,
             lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) AS outage_start
      FROM taxi_trips, m WHERE tpep_pickup_datetime >= m.first AND tpep_pickup_datetime < m.last)
SELECT VendorID, outage_start, outage_end, date_diff('microsecond', outage_start, outage_end) / 3600000000.0::DOUBLE AS outage_hours
FROM p WHERE outage_end - outage_start >= INTERVAL 6 HOUR
"""

QUALITY_SUBTOTALS_SQL = f"""
WITH v AS ({tp.VALIDATED_TRIPS_SQL}),
r AS (SELECT v.VendorID, upper(trim(z.Borough)) AS borough, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, dq_status
      FROM v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID)
SELECT VendorID, borough, month, grouping(VendorID) = 1 AS all_vendors, grouping(borough) = 1 AS all_boroughs,
       grouping(month) = 1 AS all_months, count(*) AS total_records, count(*) FILTER (WHERE dq_status = 'FAIL') AS fail_records,
       round(count(*) FILTER (WHERE dq_status = 'FAIL')::DOUBLE / count(*)::DOUBLE * 100, 2) AS fail_pct
FROM r GROUP BY CUBE (VendorID, borough, month)
"""

FAILURE_TREND_SQL = f"""
WITH v AS ({tp.VALIDATED_TRIPS_SQL}),
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS total_records,
             count(*) FILTER (WHERE dq_status = 'FAIL') AS fail_records
      FROM v WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT d.*, round(fail_records::DOUBLE / total_records::DOUBLE * 100, 2) AS fail_pct,
       (SELECT coalesce(sum(p.total_records), 0)::BIGINT FROM d p WHERE p.date BETWEEN d.date - 28 AND d.date - 1) AS previous_records,
       (SELECT round(sum(p.fail_records)::DOUBLE / sum(p.total_records)::DOUBLE * 100, 2) FROM d p
        WHERE p.date BETWEEN d.date - 28 AND d.date - 1) AS previous_fail_pct
FROM d
"""
