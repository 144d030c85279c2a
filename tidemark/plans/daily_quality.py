"""Daily quality reports over raw trips.

Each function takes a SparkSession and a data folder, validates the trips
with the seven trip rules and returns one report.  The four standard
metrics are also stored (overwritten) in a fresh work folder and returned
as read back, as the batch job publishes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_seconds, instant, pct, wall_date
from tidemark.functions.rules import FAIL, PASS, STATUS_COL
from tidemark.operators import metrics
from tidemark.operators.validate import failed, passed, reason_counts
from tidemark.plans import trips as tp
from tidemark.session import fresh_folder
from tidemark.sources import storage


def _stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = f"{fresh_folder(spark, name)}/{name}"
    storage.overwrite(df, path)
    return storage.read(spark, path)


def completeness_table(passed_rows: DataFrame) -> DataFrame:
    return metrics.daily_completeness(passed_rows, tp.PICKUP, [tp.PU, tp.DO])


def accuracy_table(validated: DataFrame, all_dates: bool = False) -> DataFrame:
    return metrics.daily_accuracy(validated, tp.PICKUP, all_dates=all_dates)


def timeliness_table(passed_rows: DataFrame, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    return metrics.daily_timeliness(passed_rows, tp.PICKUP, as_of)


def quality_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup date: PASS trips carrying both pickup and drop-off zone ids."""
    return _stored(completeness_table(passed(tp.status_trips(spark, folder))), spark, "quality_completeness")


def quality_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup date with a PASS trip: PASS against FAIL trips."""
    return _stored(accuracy_table(tp.status_trips(spark, folder)), spark, "quality_accuracy")


def quality_timeliness(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """Per pickup date: mean age in hours of PASS trips at ``as_of``."""
    return _stored(timeliness_table(passed(tp.status_trips(spark, folder)), as_of), spark,
                   "quality_timeliness")


def quality_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup date: PASS trips whose pickup zone is a key of the location master.

    The master is the set of distinct pickup zones of PASS trips, so a PASS
    trip matches exactly when its zone is not NULL: one scan, one aggregate.
    """
    rows = passed(tp.status_trips(spark, folder))
    return _stored(metrics.daily_consistency_own_keys(rows, tp.PICKUP, tp.PU), spark,
                   "quality_consistency")


def scorecard(validated: DataFrame, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """All four daily dimensions side by side, from one scan of validated trips.

    Trips are reduced to one row per (date, pickup zone) holding every count
    the four metrics need, then rolled up per date.  The location master is
    the set of zones with a PASS trip, so every PASS trip with a non-NULL zone
    matches it: consistency needs no join.
    """
    is_pass = F.col(STATUS_COL) == F.lit(PASS)
    complete = F.col(tp.PU).isNotNull() & F.col(tp.DO).isNotNull()
    delay = epoch_seconds(instant(as_of)) - epoch_seconds(F.col(tp.PICKUP))
    per_zone = (
        validated.where(F.col(tp.PICKUP).isNotNull())
        .groupBy(wall_date(F.col(tp.PICKUP)).alias("date"), F.col(tp.PU).alias("_key"))
        .agg(
            F.count_if(is_pass).alias("pass_n"),
            F.count_if(~is_pass).alias("fail_n"),
            F.count_if(is_pass & complete).alias("complete_n"),
            F.sum(F.when(is_pass, delay)).alias("delay_s"),
        )
    )
    daily = (
        per_zone.select("*", F.col("_key").isNotNull().alias("_hit"))
        .groupBy("date")
        .agg(
            F.sum("pass_n").alias("pass_n"),
            F.sum("fail_n").alias("fail_n"),
            F.sum("complete_n").alias("complete_n"),
            F.sum("delay_s").alias("delay_s"),
            F.sum(F.when(F.col("_hit"), F.col("pass_n")).otherwise(F.lit(0))).alias("consistent_n"),
        )
        .where(F.col("pass_n") > 0)
    )
    return daily.select(
        "date",
        pct(F.col("complete_n"), F.col("pass_n")).alias("completeness_pct"),
        pct(F.col("pass_n"), F.col("pass_n") + F.col("fail_n")).alias("accuracy_pct"),
        (F.col("delay_s").cast("double") / F.col("pass_n").cast("double") / F.lit(3600.0)).alias("avg_delay_hours"),
        pct(F.col("consistent_n"), F.col("pass_n")).alias("consistency_pct"),
    )


def quality_scorecard(spark: SparkSession, folder: str, as_of=tp.DEFAULT_AS_OF) -> DataFrame:
    """One row per pickup date with completeness, accuracy, timeliness and consistency."""
    return scorecard(tp.status_trips(spark, folder), as_of)


def accuracy_all_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy that keeps all-failure dates and trips without a pickup (NULL date)."""
    return accuracy_table(tp.status_trips(spark, folder), all_dates=True)


def failure_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips per pickup date and failure reason."""
    rows = failed(tp.validated_trips(spark, folder)).select(
        wall_date(F.col(tp.PICKUP)).alias("date"), "dq_failure_reasons")
    return reason_counts(rows, ["date"])


def consistency_zone_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consistency of PASS trips' pickup and drop-off zones against the zone lookup.

    Trips are reduced to (date, pickup zone, drop-off zone) counts first; the
    lookup's key set is then joined twice to that small aggregate.
    """
    rows = passed(tp.status_trips(spark, folder))
    per_pair = rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date"), F.col(tp.PU).alias("pu"),
                            F.col(tp.DO).alias("do")).agg(F.count(F.lit(1)).alias("n"))
    zone_ids = tp.load(spark, folder, tp.ZONES).select(F.col("LocationID")).where(
        F.col("LocationID").isNotNull()).distinct()
    pu_keys = zone_ids.select(F.col("LocationID").alias("pu_id"))
    do_keys = zone_ids.select(F.col("LocationID").alias("do_id"))
    joined = (per_pair.join(pu_keys, F.col("pu") == F.col("pu_id"), "left")
              .join(do_keys, F.col("do") == F.col("do_id"), "left"))
    daily = joined.groupBy("date").agg(
        F.sum("n").alias("total_records"),
        F.sum(F.when(F.col("pu_id").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("pu_consistent_records"),
        F.sum(F.when(F.col("do_id").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("do_consistent_records"),
    )
    return daily.select(
        "date",
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("pu_consistent_records").cast("bigint").alias("pu_consistent_records"),
        F.col("do_consistent_records").cast("bigint").alias("do_consistent_records"),
        pct(F.col("pu_consistent_records"), F.col("total_records")).alias("pu_consistency_pct"),
        pct(F.col("do_consistent_records"), F.col("total_records")).alias("do_consistency_pct"),
    )


def timeliness_ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean hours from pickup to the delivery of the file that carried the trip.

    PASS trips are first counted per (date, batch) with their summed seconds
    since midnight; only that aggregate meets the deliveries table.
    """
    rows = passed(tp.status_trips(spark, folder))
    per_batch = rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date"), F.col(tp.BATCH_ID)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.pmod(epoch_seconds(F.col(tp.PICKUP)), F.lit(86400))).alias("day_s"))
    arrivals = tp.load(spark, folder, tp.BATCHES).select(
        tp.BATCH_ID, epoch_seconds(F.col("delivered_ts")).alias("arrival_s"))
    joined = per_batch.join(arrivals, tp.BATCH_ID, "left")
    lag = F.col("n") * (F.col("arrival_s") - F.unix_date("date").cast("long") * 86400) - F.col("day_s")
    daily = joined.groupBy("date").agg(F.sum(lag).alias("lag_s"), F.sum(
        F.when(F.col("arrival_s").isNotNull(), F.col("n"))).alias("n"))
    return daily.select(
        "date",
        (F.try_divide(F.col("lag_s").cast("double"), F.col("n").cast("double")) / F.lit(3600.0)).alias("avg_lag_hours"),
        F.lit(metrics.TIMELINESS).alias("dimension"),
    )


def quality_by_vendor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily failure rate per meter vendor, rows without pickup left out."""
    rows = tp.status_trips(spark, folder).where(F.col(tp.PICKUP).isNotNull())
    out = rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date"), F.col("VendorID")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(STATUS_COL) == F.lit(FAIL)).alias("fail_records"))
    return out.select("date", "VendorID", "total_records", "fail_records",
                      pct(F.col("fail_records"), F.col("total_records")).alias("fail_pct"))


def top_pickup_zones_daily(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """For each pickup date, the ``top`` pickup zones by PASS trips (ties: smaller id).

    Trips are counted per (date, zone) first; the ranking window then sorts
    at most one row per zone within each date.
    """
    rows = passed(tp.status_trips(spark, folder)).where(F.col(tp.PU).isNotNull())
    counts = rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date"), F.col(tp.PU)).agg(
        F.count(F.lit(1)).alias("trips"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("trips").desc(), F.col(tp.PU)))
    return (counts.select("date", rank.alias("rank"), tp.PU, "trips")
            .where(F.col("rank") <= top))


def approx_distinct_trips_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trip ids per pickup date, with a HyperLogLog++ sketch.

    The sketch is merged map-side, so memory per group is fixed however many
    repeats a hot date carries.
    """
    rows = tp.trips(spark, folder).where(F.col(tp.PICKUP).isNotNull())
    return rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date")).agg(
        F.approx_count_distinct(tp.TRIP_ID, rsd).cast("bigint").alias("distinct_trips_estimate"))


def approx_fare_quantiles_daily(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile fare of PASS trips per pickup date.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1 / ``accuracy`` of the group size.
    """
    rows = passed(tp.status_trips(spark, folder))
    q = F.percentile_approx(F.col("fare_amount"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(wall_date(F.col(tp.PICKUP)).alias("date")).agg(q.alias("q"))
            .select("date", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"),
                    F.col("q")[2].alias("fare_p99")))


def quality_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome per pickup zone, labelled with the zone lookup as stored."""
    is_pass = F.col(STATUS_COL) == F.lit(PASS)
    counts = tp.status_trips(spark, folder).groupBy(tp.PU).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_pass).alias("pass_records"),
        F.count_if(~is_pass).alias("fail_records"))
    zones = tp.load(spark, folder, tp.ZONES).select(F.col("LocationID"), "Borough", "Zone")
    joined = counts.join(zones, counts[tp.PU] == zones["LocationID"], "left")
    return joined.select(tp.PU, "Borough", "Zone", "total_records", "pass_records", "fail_records",
                         pct(F.col("pass_records"), F.col("total_records")).alias("pass_pct"))


def orders_customer_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consistency of orders against the customer table (any schema works)."""
    orders = tp.load(spark, folder, "orders")
    customers = tp.load(spark, folder, "customer")
    return metrics.daily_consistency(orders, "o_orderdate", "o_custkey", customers, "c_custkey")


def lineitem_supplier_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consistency of line items against the supplier table (any schema works)."""
    items = tp.load(spark, folder, "lineitem")
    suppliers = tp.load(spark, folder, "supplier")
    return metrics.daily_consistency(items, "l_shipdate", "l_suppkey", suppliers, "s_suppkey")


# Reference SQL (DuckDB) for the reports above, over the tables registered by name.
_V = f"WITH v AS ({tp.VALIDATED_TRIPS_SQL})"

DAILY_COMPLETENESS_SQL = _V + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS total_records,
       count(*) FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) AS complete_records,
       round(CAST(count(*) FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) AS DOUBLE)
             / CAST(count(*) AS DOUBLE) * 100, 2) AS completeness_pct,
       'COMPLETENESS' AS dimension
FROM v WHERE dq_status = 'PASS' GROUP BY 1
"""

_ACCURACY_SELECT = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       count(*) FILTER (WHERE dq_status = 'PASS') AS accurate_records,
       count(*) FILTER (WHERE dq_status = 'FAIL') AS inaccurate_records,
       round(CAST(count(*) FILTER (WHERE dq_status = 'PASS') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2)
         AS accuracy_pct,
       'ACCURACY' AS dimension
FROM v GROUP BY 1
"""

DAILY_ACCURACY_SQL = _V + _ACCURACY_SELECT + "HAVING count(*) FILTER (WHERE dq_status = 'PASS') > 0\n"

DAILY_ACCURACY_ALL_DATES_SQL = _V + _ACCURACY_SELECT

DAILY_TIMELINESS_SQL = _V + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(sum(CAST(floor(epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00')) AS BIGINT)
                - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) / 3600.0 AS avg_delay_hours,
       'TIMELINESS' AS dimension
FROM v WHERE dq_status = 'PASS' GROUP BY 1
"""

DAILY_CONSISTENCY_SQL = _V + """,
m AS (SELECT DISTINCT PULocationID AS k FROM v WHERE dq_status = 'PASS' AND PULocationID IS NOT NULL)
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS total_records, count(m.k) AS consistent_records,
       round(CAST(count(m.k) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2) AS consistency_pct,
       'CONSISTENCY' AS dimension
FROM v LEFT JOIN m ON v.PULocationID = m.k
WHERE dq_status = 'PASS' GROUP BY 1
"""

DAILY_SCORECARD_SQL = f"""
WITH c AS ({DAILY_COMPLETENESS_SQL}), a AS ({DAILY_ACCURACY_SQL}),
     t AS ({DAILY_TIMELINESS_SQL}), k AS ({DAILY_CONSISTENCY_SQL})
SELECT c.date, c.completeness_pct, a.accuracy_pct, t.avg_delay_hours, k.consistency_pct
FROM c JOIN a USING (date) JOIN t USING (date) JOIN k USING (date)
"""

DAILY_FAILURE_REASONS_SQL = _V + """,
r AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, unnest(dq_failure_reasons) AS reason
      FROM v WHERE dq_status = 'FAIL')
SELECT date, reason, count(*) AS failed_records FROM r GROUP BY 1, 2
"""

DAILY_ZONE_REFERENCE_CONSISTENCY_SQL = _V + """,
z AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS total_records,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM z)) AS pu_consistent_records,
       count(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM z)) AS do_consistent_records,
       round(CAST(count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM z)) AS DOUBLE)
             / CAST(count(*) AS DOUBLE) * 100, 2) AS pu_consistency_pct,
       round(CAST(count(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM z)) AS DOUBLE)
             / CAST(count(*) AS DOUBLE) * 100, 2) AS do_consistency_pct
FROM v WHERE dq_status = 'PASS' GROUP BY 1
"""

DAILY_INGESTION_LAG_SQL = _V + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(sum(CAST(floor(epoch(b.delivered_ts)) AS BIGINT)
                - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) AS DOUBLE)
         / CAST(count(b.delivered_ts) AS DOUBLE) / 3600.0 AS avg_lag_hours,
       'TIMELINESS' AS dimension
FROM v LEFT JOIN load_batches b USING (batch_id)
WHERE dq_status = 'PASS' GROUP BY 1
"""

DAILY_VENDOR_FAILURE_SQL = _V + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, VendorID, count(*) AS total_records,
       count(*) FILTER (WHERE dq_status = 'FAIL') AS fail_records,
       round(CAST(count(*) FILTER (WHERE dq_status = 'FAIL') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 2)
         AS fail_pct
FROM v WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

DAILY_TOP_PICKUP_ZONES_SQL = _V + """,
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, PULocationID, count(*) AS trips
      FROM v WHERE dq_status = 'PASS' AND PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank,
             PULocationID, trips FROM c)
SELECT * FROM r WHERE rank <= 5
"""

ZONE_OUTCOME_SQL = _V + """,
c AS (SELECT PULocationID, count(*) AS total_records,
             count(*) FILTER (WHERE dq_status = 'PASS') AS pass_records,
             count(*) FILTER (WHERE dq_status = 'FAIL') AS fail_records
      FROM v GROUP BY 1)
SELECT c.PULocationID, z.Borough, z.Zone, total_records, pass_records, fail_records,
       round(CAST(pass_records AS DOUBLE) / CAST(total_records AS DOUBLE) * 100, 2) AS pass_pct
FROM c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
"""

ORDERS_CUSTOMER_CONSISTENCY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS date, count(*) AS total_records,
       count(*) FILTER (WHERE o_custkey IN (SELECT c_custkey FROM customer)) AS consistent_records,
       round(CAST(count(*) FILTER (WHERE o_custkey IN (SELECT c_custkey FROM customer)) AS DOUBLE)
             / CAST(count(*) AS DOUBLE) * 100, 2) AS consistency_pct,
       'CONSISTENCY' AS dimension
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
"""

LINEITEM_SUPPLIER_CONSISTENCY_SQL = """
SELECT CAST(l_shipdate AS DATE) AS date, count(*) AS total_records,
       count(*) FILTER (WHERE l_suppkey IN (SELECT s_suppkey FROM supplier)) AS consistent_records,
       round(CAST(count(*) FILTER (WHERE l_suppkey IN (SELECT s_suppkey FROM supplier)) AS DOUBLE)
             / CAST(count(*) AS DOUBLE) * 100, 2) AS consistency_pct,
       'CONSISTENCY' AS dimension
FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1
"""
