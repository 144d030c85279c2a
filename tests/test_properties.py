"""Laws of validation and the daily metrics on generated trips."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import TRIP_SCHEMA
from tidemark.functions.rules import trip_rules
from tidemark.operators import metrics
from tidemark.operators.validate import split, validate

BASE = datetime(2025, 8, 1)

amount = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 50, allow_nan=False))
stamp = st.one_of(st.none(), st.integers(0, 3 * 24 * 3600).map(lambda s: BASE + timedelta(seconds=s)))
trip = st.tuples(st.integers(1, 50), stamp, stamp, st.one_of(st.none(), st.integers(-2, 6)),
                 amount, amount, amount, st.one_of(st.none(), st.integers(1, 5)),
                 st.one_of(st.none(), st.integers(1, 5)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip, min_size=1, max_size=40))
def test_validation_and_metric_laws(spark, rows):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    validated = validate(df, trip_rules())
    good, bad = split(validated)
    assert good.count() + bad.count() == len(rows)
    mismatched = validated.where((F.size("dq_failure_reasons") == 0) != (F.col("dq_status") == "PASS")).count()
    assert mismatched == 0
    acc = metrics.daily_accuracy(validated, "tpep_pickup_datetime", all_dates=True)
    pcts = [r.accuracy_pct for r in acc.collect()]
    assert all(0.0 <= p <= 100.0 for p in pcts)
    assert acc.agg(F.sum(F.col("accurate_records") + F.col("inaccurate_records"))).first()[0] == len(rows)
    one = sorted(metrics.daily_accuracy(validate(df.repartition(1), trip_rules()), "tpep_pickup_datetime")
                 .collect())
    many = sorted(metrics.daily_accuracy(validate(df.repartition(5), trip_rules()), "tpep_pickup_datetime")
                  .collect())
    assert one == many
