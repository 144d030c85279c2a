"""The billing-error model beats the required held-out AUC and scores every trip."""

import os

from pyspark.sql import functions as F

from tidemark.plans import deliveries as dl
from tidemark.plans import trips as tp


def test_held_out_auc_and_full_coverage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    report = dl.billing_error_model_report(spark, folder).first()
    assert report.held_out_auc >= 0.85
    assert report.training_trips + report.held_out_trips == report.labelled_trips
    assert 0.15 <= report.held_out_trips / report.labelled_trips <= 0.25
    scores = dl.billing_error_model(spark, folder)
    trips = tp.trips(spark, folder).select("trip_id").distinct().count()
    assert scores.count() == trips
    bad = scores.where(F.col("error_probability").isNull() | (F.col("error_probability") < 0)
                       | (F.col("error_probability") > 1)).count()
    assert bad == 0
