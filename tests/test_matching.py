"""Record matching learns from agreement alone; the records here are made up for the test."""

import os

import numpy as np

from tidemark.operators import matching
from tidemark.plans.trips import load


def test_recovers_the_weights_of_a_known_mixture():
    rng, patterns = np.random.default_rng(3), {}
    for match in rng.random(40_000) < 0.2:
        row = (rng.choice(4, p=[0.02, 0.08, 0.3, 0.6] if match else [0.9, 0.08, 0.01, 0.01]), int(rng.random() < (0.9 if match else 0.5)),
               rng.choice(5, p=[0.01, 0.04, 0.05, 0.2, 0.7] if match else [0.4, 0.3, 0.2, 0.05, 0.05]))
        row = tuple(int(v) if rng.random() > 0.05 else matching.MISSING for v in row)
        patterns[row] = patterns.get(row, 0) + 1
    model = matching.learn(patterns)
    assert abs(model.base - np.log(0.2 / 0.8)) < 0.15
    assert abs(model.weights["name_level"][3] - np.log(60)) < 0.5 and abs(model.weights["borough_level"][1] - np.log(1.8)) < 0.1


def test_pairs_are_compared_once_and_kept(spark):
    records = spark.createDataFrame([(1, "Mill Lane", "North", 249, 10), (2, "Mill Lane", "North", 251, -10), (3, "Mill Lane", "North", 100, 10)],
                                    "location_record_id long, name string, borough string, east_m int, north_m int")
    reviews = spark.createDataFrame([], "left_id long, right_id long")
    pairs = matching.candidate_pairs(matching.comparable(records)).select("a.id", "b.id").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (1, 3), (2, 3)]
    assert any("compared" in path for path in matching.rated_pairs(records, reviews).inputFiles())


def test_pair_without_a_position_is_found_once_whatever_letters_it_shares(spark):
    records = spark.createDataFrame([(1, "Mill Lane", None, None, None), (2, "Mill Lane", None, 5, 5), (3, "Mil Lane", None, None, None), (4, "Hill Lan", None, 5, 5)],
                                    "location_record_id long, name string, borough string, east_m int, north_m int")
    pairs = matching.candidate_pairs(matching.comparable(records))
    assert sorted(map(tuple, pairs.select("a.id", "b.id").collect())) == [(1, 2), (1, 3), (2, 3), (2, 4)]
    assert not any(word in pairs._jdf.queryExecution().optimizedPlan().toString() for word in ("Aggregate", "Distinct"))
