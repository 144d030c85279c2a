"""Queries without reference SQL, checked against brute force or invariants."""

import os

from pyspark.sql import functions as F

from tidemark.functions.rules import trip_rules
from tidemark.operators.validate import passed, validate
from tidemark.plans import daily_quality as dq
from tidemark.plans import master_data as md
from tidemark.plans import trips as tp


def test_distinct_estimate_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = dq.approx_distinct_trips_daily(spark, folder)
    exact = (tp.trips(spark, folder).where(F.col(tp.PICKUP).isNotNull())
             .groupBy(F.to_date(tp.PICKUP).alias("date")).agg(F.count_distinct("trip_id").alias("exact")))
    joined = exact.join(est, "date", "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("distinct_trips_estimate").isNull()).count() == 0
    off = joined.where(F.abs(F.col("distinct_trips_estimate") - F.col("exact")) > F.col("exact") * 0.05).count()
    assert off == 0


def test_fare_quantiles_meet_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    q = dq.approx_fare_quantiles_daily(spark, folder)
    rows = passed(validate(tp.trips(spark, folder), trip_rules())).select(
        F.to_date(tp.PICKUP).alias("date"), "fare_amount")
    checks = rows.join(q, "date").groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("fare_amount") <= F.col(c)).alias(f"le_{c}") for c in ("fare_p50", "fare_p90", "fare_p99")],
        *[F.count_if(F.col("fare_amount") < F.col(c)).alias(f"lt_{c}") for c in ("fare_p50", "fare_p90", "fare_p99")])
    for r in checks.collect():
        for c, p in (("fare_p50", 0.5), ("fare_p90", 0.9), ("fare_p99", 0.99)):
            assert r[f"le_{c}"] >= (p - 0.01) * r.n, (r.date, c)
            assert r[f"lt_{c}"] <= (p + 0.01) * r.n, (r.date, c)
    assert q.count() == rows.select("date").distinct().count()


def test_zone_resolution_groups_share_a_survivor(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = md.zone_entity_resolution(spark, folder)
    assert out.count() == tp.load(spark, folder, tp.ZONES).count()
    assert out.where(F.col("survivor_id") > F.col("LocationID")).count() == 0
    merged = out.where(~F.col("rejected")).groupBy("survivor_id").agg(
        F.count_distinct(F.lower(F.regexp_replace(F.trim("merged_name"), r"\s+", " "))).alias("names"))
    assert merged.where(F.col("names") > 1).count() == 0
    assert out.where(F.col("rejected") & (F.col("survivor_id") != F.col("LocationID"))).count() == 0


def test_lifecycle_follows_latest_decision(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = md.master_lifecycle_from_actions(spark, folder)
    assert out.count() == out.select("location_id").distinct().count()
    for action, (state, confidence) in md.LIFECYCLE_EFFECTS.items():
        wrong = out.where((F.col("last_action") == action)
                          & ((F.col("lifecycle_state") != state) | (F.col("confidence_score") != confidence)))
        assert wrong.count() == 0
    untouched = out.where(~F.coalesce(F.col("last_action").isin(*md.LIFECYCLE_EFFECTS), F.lit(False)))
    assert untouched.where((F.col("lifecycle_state") != "ACTIVE") | (F.col("confidence_score") != 0.95)).count() == 0
