"""Plan shape: validation stays narrow and JVM-side; reports read few columns."""

import os

from tidemark.functions.rules import trip_rules
from tidemark.operators.metrics import daily_accuracy
from tidemark.operators.validate import validate
from tidemark.plans import trips as tp


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_shuffle_and_no_python(spark, data_dir):
    df = validate(tp.trips(spark, os.path.join(data_dir, "sf0.001")), trip_rules())
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_accuracy_is_one_aggregate_without_join(spark, data_dir):
    df = daily_accuracy(tp.status_trips(spark, os.path.join(data_dir, "sf0.001")), tp.PICKUP)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Aggregate") == 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = daily_accuracy(tp.status_trips(spark, os.path.join(data_dir, "sf0.001")), tp.PICKUP)
    plan = _plan(df)
    assert "VendorID" not in plan and "tip_amount" not in plan
