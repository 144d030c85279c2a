"""Change feed, withdrawal and profiles on small deliveries made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_over
from tidemark.plans import deliveries as dl
from tidemark.plans import feed_changes as fc
from tidemark.plans import trips as tp

NAN = float("nan")
#: Deliveries arrive in the order 7, 5, 9; trip 1 comes thrice, trip 4 only in the last.
TRIPS = [(1, 7, "Y", NAN, 10.0), (1, 7, "Y", NAN, 10.0), (2, 7, None, 0.0, 5.0), (3, 7, "N", 1.0, 1.0),
         (1, 5, "Y", NAN, 12.5), (2, 5, None, -0.0, 5.0),
         (1, 9, "y", NAN, 12.5), (3, 9, "N", None, 1.0), (4, 9, "N", 1.0, 2.0)]


@pytest.fixture(scope="module")
def feed(spark):
    trips = spark.createDataFrame(TRIPS, "trip_id long, batch_id long, flag string, trip_distance double, total_amount double")
    times = spark.createDataFrame([(7, "a", 1), (5, "b", 2), (9, "c", 3), (8, "d", 4)], "batch_id long, file_name string, day int")
    return trips, times.select("batch_id", "file_name", F.timestamp_seconds(F.col("day") * 86400).alias("delivered_ts"))


def test_changes_name_columns_and_revenue(feed):
    got = {(r.trip_id, r.batch_id): tuple(r)[2:] for r in fc.change_feed(*feed).collect()}
    assert got == {
        (1, 7): ("INSERT", None, [], 10.0), (2, 7): ("INSERT", None, [], 5.0), (3, 7): ("INSERT", None, [], 1.0),
        (1, 5): ("UPDATE", 7, ["total_amount"], 2.5), (1, 9): ("UPDATE", 5, ["flag"], 0.0),
        (3, 9): ("UPDATE", 7, ["trip_distance"], 0.0), (4, 9): ("INSERT", None, [], 2.0)}


def test_changes_move_each_trip_once(spark):
    trips = spark.range(1000).selectExpr("id % 500 AS trip_id", "id % 2 AS batch_id", "double(id) AS total_amount")
    deliveries = spark.range(2).selectExpr("id AS batch_id", "timestamp'2025-03-01 00:00:00' AS delivered_ts")
    plan = fc.change_feed(trips, deliveries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # Copies are dropped before the shuffle.
    assert "partial_collect_set" in plan


def test_copies_missing_values_and_unknown_deliveries_change_nothing(spark):
    rows = [(1, 7, 0.0, None), (1, 7, -0.0, None), (1, 7, 0.0, None), (1, 5, 0.0, None), (1, 9, None, None), (1, 9, None, None),
            (None, 7, 1.0, 3.0), (None, 5, 1.0, 4.0), (2, 6, 1.0, 1.0), (2, None, 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "trip_id long, batch_id long, trip_distance double, total_amount double")
    # Delivery 5 is recorded twice.
    deliveries = spark.createDataFrame([(7, 1), (5, 2), (5, 2), (9, 3)], "batch_id long, delivered_ts long")
    got = {(r.trip_id, r.batch_id): tuple(r)[2:] for r in fc.change_feed(trips, deliveries).collect()}
    assert got == {(1, 7): ("INSERT", None, [], None), (1, 9): ("UPDATE", 5, ["trip_distance"], None),
                   (None, 7): ("INSERT", None, [], 3.0), (None, 5): ("UPDATE", 7, ["total_amount"], 1.0)}
    assert fc.change_feed(trips.limit(0), deliveries).count() == 0


def _shown(rows):
    return sorted(map(str, rows.collect()))


@pytest.mark.parametrize("withdrawn", [(7, 7), (5, 9), (9, 5), (8,), (9, 7, 5)])
@pytest.mark.parametrize("compacted", [False, True])
def test_withdrawals_equal_never_loading(spark, workdir, feed, withdrawn, compacted):
    trips, times = feed
    dl.merge_current(spark, trips, times, workdir)
    store = dl.trip_store(spark, trips, workdir)
    for i, batch_id in enumerate(withdrawn, 1):
        if compacted:
            store.compact()
        store.withdraw(batch_id)
        want = dl.current_trips(trips.where(~F.col("batch_id").isin(*withdrawn[:i])), times)
        assert _shown(store.current()) == _shown(want)


def test_a_later_delivery_merges_after_a_withdrawal(spark, workdir, feed):
    trips, times = feed
    dl.merge_current(spark, trips, times.where("batch_id in (7, 5)"), workdir)
    dl.trip_store(spark, trips, workdir).withdraw(5)
    dl.merge_current(spark, trips, times, workdir)
    assert _shown(dl.trip_store(spark, trips, workdir).current()) == _shown(dl.current_trips(trips.where("batch_id <> 5"), times))


def test_compaction_changes_no_content_and_survives_a_stop(spark, workdir, feed):
    trips, times = feed
    store = dl.trip_store(spark, trips, workdir)
    dl.merge_current(spark, trips, times.where("batch_id <> 9"), workdir)
    before, reader = _shown(store.flagged()), store.flagged()
    # A first attempt stops after writing part of its rows.
    store.flagged().limit(1).write.parquet(f"{workdir}/compacted/generation=1")
    assert _shown(store.flagged()) == before
    assert store.compact() and not store.compact()
    assert _shown(store.flagged()) == _shown(reader) == before
    assert _shown(store.current()) == _shown(dl.current_trips(trips.where("batch_id <> 9"), times))
    dl.merge_current(spark, trips, times, workdir)
    whole = _shown(store.flagged())
    assert store.compact() and _shown(store.flagged()) == whole and len(whole) == 8
    assert len(store.outdated()) == 5


def test_profile_counts_values(feed):
    got = {(r.batch_id, r.column_name): tuple(r)[2:] for r in fc.column_profile(feed[0], "batch_id").collect()}
    assert got[7, "trip_distance"] == (4, 0, 3, 0.0, 1.0, None, None)
    assert got[7, "flag"] == (4, 1, 2, None, None, None, None)
    assert got[9, "trip_distance"] == (3, 1, 2, 1.0, 1.0, None, None)


def test_profile_matches_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb_over(folder)
    got = {(r.batch_id, r.column_name): r for r in fc.feed_column_profile(spark, folder).collect()}
    columns = [c for c in tp.trips(spark, folder).columns if c != tp.BATCH_ID]
    exact = con.sql("SELECT batch_id, count(*), " + ", ".join(f"count({c}), count(DISTINCT {c})" for c in columns)
                    + " FROM taxi_trips GROUP BY 1").fetchall()
    assert len(got) == len(exact) * len(columns)
    for batch_id, records, *counts in exact:
        for column, present, distinct in zip(columns, counts[::2], counts[1::2]):
            row = got[batch_id, column]
            assert (row.records, row.null_records) == (records, records - present)
            assert abs(row.distinct_values - distinct) <= 0.05 * distinct


def test_deliveries_with_trips_are_found_without_moving_every_trip(spark):
    trips = spark.range(1000).selectExpr("id AS trip_id", "id % 2 AS batch_id")
    deliveries = spark.range(3).selectExpr("id AS batch_id", "timestamp'2025-03-01 00:00:00' AS delivered_ts")
    found = fc.filled_deliveries(trips, deliveries)
    assert sorted(r.batch_id for r in found.collect()) == [0, 1]
    assert "Aggregate" in found._jdf.queryExecution().optimizedPlan().toString()
