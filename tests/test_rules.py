import datetime as dt

from pyspark.sql import functions as F

from fixtures import EDGE_AS_OF, edge_trips, expected_reasons
from tidemark.functions.rules import trip_rules
from tidemark.operators import metrics
from tidemark.operators.master import build_master
from tidemark.operators.audit import auto_create_events
from tidemark.operators.validate import passed, split, validate


def test_reasons_and_status_follow_rule_order(spark):
    rows = validate(edge_trips(spark), trip_rules()).select("trip_id", "dq_failure_reasons", "dq_status").collect()
    want = expected_reasons()
    assert len(rows) == len(want)
    for r in rows:
        assert r.dq_failure_reasons == want[r.trip_id], r.trip_id
        assert r.dq_status == ("PASS" if not want[r.trip_id] else "FAIL")


def test_split_partitions_the_input(spark):
    good, bad = split(validate(edge_trips(spark), trip_rules()))
    assert sorted(r.trip_id for r in good.collect()) == [1, 10, 11, 12, 13, 14, 17]
    assert good.count() + bad.count() == 17
    assert bad.where(F.size("dq_failure_reasons") == 0).count() == 0


def test_daily_metrics_on_edge_rows(spark):
    validated = validate(edge_trips(spark), trip_rules())
    ok = passed(validated)
    comp = {r.date.isoformat(): (r.complete_records, r.total_records, r.completeness_pct)
            for r in metrics.daily_completeness(ok, "tpep_pickup_datetime", ["PULocationID", "DOLocationID"]).collect()}
    assert comp == {"2025-08-01": (4, 6, 66.67), "2025-08-02": (1, 1, 100.0)}
    acc = {r.date.isoformat(): (r.accurate_records, r.inaccurate_records, r.accuracy_pct)
           for r in metrics.daily_accuracy(validated, "tpep_pickup_datetime").collect()}
    assert acc == {"2025-08-01": (6, 7, 46.15), "2025-08-02": (1, 0, 100.0)}
    tim = {r.date.isoformat(): r.avg_delay_hours
           for r in metrics.daily_timeliness(ok, "tpep_pickup_datetime", EDGE_AS_OF).collect()}
    assert tim == {"2025-08-01": 62.0, "2025-08-02": 24.5}
    master = build_master(ok, "PULocationID", as_of=EDGE_AS_OF)
    con = {r.date.isoformat(): (r.consistent_records, r.total_records, r.consistency_pct)
           for r in metrics.daily_consistency(ok, "tpep_pickup_datetime", "PULocationID", master,
                                              "location_id").collect()}
    assert con == {"2025-08-01": (5, 6, 83.33), "2025-08-02": (1, 1, 100.0)}
    own = {r.date.isoformat(): (r.consistent_records, r.total_records)
           for r in metrics.daily_consistency_own_keys(ok, "tpep_pickup_datetime", "PULocationID").collect()}
    assert own == {"2025-08-01": (5, 6), "2025-08-02": (1, 1)}


def test_all_dates_accuracy_keeps_failures_and_null_date(spark):
    rows = metrics.daily_accuracy(validate(edge_trips(spark), trip_rules()), "tpep_pickup_datetime",
                                  all_dates=True).collect()
    by_date = {r.date: (r.accurate_records, r.inaccurate_records, r.accuracy_pct) for r in rows}
    assert by_date[None] == (0, 2, 0.0)
    assert by_date[dt.date(2025, 8, 3)] == (0, 1, 0.0)
    assert sum(a + b for a, b, _ in by_date.values()) == 17


def test_master_and_audit_events_keep_null_key(spark):
    ok = passed(validate(edge_trips(spark), trip_rules()))
    master = build_master(ok, "PULocationID", as_of=EDGE_AS_OF)
    assert sorted(master.select("location_id").collect(), key=lambda r: (r[0] is None, r[0])) == \
        [(1,), (3,), (4,), (None,)]
    ids = sorted(r.record_id for r in auto_create_events(master, as_of=EDGE_AS_OF).collect())
    assert ids == ["1", "3", "4", "None"]
    dropped = build_master(ok, "PULocationID", drop_null=True)
    assert dropped.where(F.col("location_id").isNull()).count() == 0


def test_epoch_seconds_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ok = passed(validate(edge_trips(spark), trip_rules()))
        tim = {r.date.isoformat(): r.avg_delay_hours
               for r in metrics.daily_timeliness(ok, "tpep_pickup_datetime", EDGE_AS_OF).collect()}
        assert tim == {"2025-08-01": 62.0, "2025-08-02": 24.5}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
