"""Billing-error model: learn auditors' verdicts, score every trip.

Labels are each reviewed trip's latest verdict; features come from the
trip's current row.  Features are Spark expressions (amount mismatches,
fare per mile, duration, codes), the model is a Spark ML gradient-boosted
tree classifier, and scoring is a distributed ``transform`` over all
current trips.  A deterministic hash of ``trip_id`` holds out a random
share of labelled trips, on which the area under the ROC curve is reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_seconds

AMOUNT_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "congestion_surcharge", "airport_fee", "cbd_congestion_fee")
CODE_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "payment_type")


def _num(column: str) -> Column:
    """A double with NULL and NaN as 0, so every feature is defined."""
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))


def trip_features(trips: DataFrame) -> DataFrame:
    """trip_id plus numeric feature columns ``f_*`` built from a trip's own row."""
    parts = sum((_num(c) for c in AMOUNT_COLUMNS), F.lit(0.0))
    total = _num("total_amount")
    distance = _num("trip_distance")
    seconds = (epoch_seconds(F.col("tpep_dropoff_datetime"))
               - epoch_seconds(F.col("tpep_pickup_datetime"))).cast("double")
    features = {
        "f_total": total,
        "f_gap": total - parts,
        "f_abs_gap": F.abs(total - parts),
        "f_distance": distance,
        "f_fare_per_mile": _num("fare_amount") / F.greatest(F.abs(distance), F.lit(0.1)),
        "f_minutes": F.coalesce(seconds / F.lit(60.0), F.lit(0.0)),
        "f_fare_per_minute": _num("fare_amount") / F.greatest(F.coalesce(seconds / F.lit(60.0), F.lit(0.0)),
                                                              F.lit(1.0)),
        "f_store_forward": F.coalesce(F.upper(F.trim(F.col("store_and_fwd_flag"))) == F.lit("Y"),
                                      F.lit(False)).cast("double"),
        "f_pu_missing": F.col("PULocationID").isNull().cast("double"),
        "f_do_missing": F.col("DOLocationID").isNull().cast("double"),
        "f_pickup_hour": F.coalesce(F.hour(F.col("tpep_pickup_datetime")).cast("double"), F.lit(-1.0)),
    }
    for c in AMOUNT_COLUMNS:
        features[f"f_{c}"] = _num(c)
    for c in CODE_COLUMNS:
        features[f"f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
    return trips.select("trip_id", *[expr.alias(name) for name, expr in features.items()])


def held_out(trip_id: Column, share: float, seed: int) -> Column:
    """TRUE for a pseudo-random, reproducible ``share`` of trip ids."""
    bucket = F.pmod(F.xxhash64(trip_id, F.lit(seed)), F.lit(1_000_000))
    return bucket < F.lit(int(share * 1_000_000))


REPORT = ("labelled_trips long, labelled_errors long, training_trips long, held_out_trips long, "
          "held_out_errors long, held_out_auc double")


@dataclass
class BillingModel:
    """A fitted model (None if the verdicts were all alike) and its one-row report on held-out trips."""

    model: PipelineModel | None
    share: float
    report: DataFrame

    def score(self, features: DataFrame) -> DataFrame:
        """(trip_id, error_probability); the share of errors among the labels where no model could be fitted."""
        if self.model is None:
            return features.select("trip_id", F.lit(self.share).alias("error_probability"))
        return self.model.transform(features).select(
            "trip_id", vector_to_array(F.col("probability"))[1].alias("error_probability"))


def fit(labelled: DataFrame, test_share: float = 0.2, seed: int = 7, max_iter: int = 60, max_depth: int = 5) -> BillingModel:
    """Train on labelled trips outside the held-out share and report how the model ranks the others.

    ``labelled`` holds trip_id, ``f_*`` columns and ``label`` (1.0 or 0.0).  The
    area under the ROC curve is exact, equal probabilities counting half, and
    NULL if the held-out trips lack one of the labels.
    """
    names = [c for c in labelled.columns if c.startswith("f_")]
    split = labelled.withColumn("_test", held_out(F.col("trip_id"), test_share, seed))
    sizes = {r[0]: (r[1], int(r[2])) for r in split.groupBy("_test").agg(F.count("*"), F.sum("label")).collect()}
    (train_n, train_errors), (test_n, test_errors) = sizes.get(False, (0, 0)), sizes.get(True, (0, 0))
    total, errors = train_n + test_n, train_errors + test_errors
    fitted = BillingModel(None, train_errors / train_n if train_n else 0.0, None)
    if 0 < train_errors < train_n:
        fitted.model = Pipeline(stages=[
            VectorAssembler(inputCols=names, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]).fit(split.where(~F.col("_test")))
    auc = None
    if 0 < test_errors < test_n:
        test = split.where("_test")
        ranked = fitted.score(test).join(test.select("trip_id", "label"), "trip_id")
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="error_probability",
                                            metricName="areaUnderROC", numBins=0).evaluate(ranked)
    fitted.report = labelled.sparkSession.createDataFrame([(total, errors, train_n, test_n, test_errors, auc)], REPORT)
    return fitted
