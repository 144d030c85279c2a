"""Learn how likely two records denote the same thing, from how often their fields agree.

Pairs of records fall into patterns of agreement.  Expectation-maximisation
splits the patterns' counts into pairs that match and pairs that don't, without any
labelled pair, and gives each level of agreement a weight: how much more often
it occurs among matches.  A pair's weights add up to its match probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.places import spelling, spelling_forms
from tidemark.sources.storage import stored

#: Records are compared if they lie in neighbouring squares of this side, or have one spelling; without a position one letter may differ.
SQUARE_M = 250
#: A square and half of its neighbours; from the other half the same pairs would be found again.
AROUND = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
#: Distances that part the levels of agreement in position, nearest first.
DISTANCES_M = (60, 120, 240, 1000)
#: Letters that may differ between similar names, and the share of the longer name they may be.
SLIPS, SLIP_SHARE = 4, 0.34
MISSING = -1
FIELDS = ("name_level", "borough_level", "position_level")
LEVELS = {"name_level": 4, "borough_level": 2, "position_level": len(DISTANCES_M) + 1}


class MatchModel(NamedTuple):
    """Weight of a pair as such, and of each level of agreement per field (in natural logarithms)."""

    base: float
    weights: dict[str, list[float]]


def comparable(records: DataFrame, id_col: str = "location_record_id") -> DataFrame:
    """(id, name, borough, east, north, x, y) of location records; what is missing is NULL."""
    square = lambda c: F.floor(F.col(c) / SQUARE_M)
    return records.select(F.col(id_col).alias("id"), spelling(F.col("name")).alias("name"),
                          F.nullif(F.lower(F.trim("borough")), F.lit("")).alias("borough"),
                          F.col("east_m").cast("double").alias("east"), F.col("north_m").cast("double").alias("north"),
                          square("east_m").alias("x"), square("north_m").alias("y"))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``comparable`` records, smaller id first, in neighbouring squares or of one spelling."""
    sides = [records.select(F.struct("*").alias(side), "x", "y", "name") for side in "ab"]
    swap = F.col("a.id") > F.col("b.id")
    in_order = [F.when(swap, F.col(other)).otherwise(F.col(side)).alias(side) for side, other in ("ab", "ba")]
    around = F.array(*[F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y"), F.lit((i, j) == (0, 0)).alias("own")) for i, j in AROUND])
    near = (sides[0].select("a", F.explode(around).alias("at")).select("a", "at.*")
            .join(sides[1].drop("name"), ["x", "y"]).where((F.col("a.id") < F.col("b.id")) | (swap & ~F.col("own"))).select(*in_order))
    apart = F.greatest(F.abs(F.col("a.x") - F.col("b.x")), F.abs(F.col("a.y") - F.col("b.y"))) > 1
    namesakes = (sides[0].select("a", "name").join(sides[1].select("b", "name"), "name")
                 .where((F.col("a.id") < F.col("b.id")) & apart).select("a", "b"))
    forms = [records.select(F.struct("*").alias(side), F.explode(spelling_forms(F.col("name"))).alias("form")) for side in "ab"]
    adrift = F.col("a.x").isNull() | F.col("a.y").isNull()
    # Names share many forms; a pair counts at the first of them only, so that no pairs have to be brought together again.
    first_form = F.array_min(F.array_intersect(*[spelling_forms(F.col(f"{side}.name")) for side in "ab"]))
    lost = forms[0].where(adrift).join(forms[1], "form").where((F.col("a.id") != F.col("b.id")) & (F.col("form") == first_form)).select("a", "b")
    other_lost = F.col("b.x").isNull() | F.col("b.y").isNull()
    # A pair of two records without a position is found from both sides and kept once.
    lost = lost.where(~(swap & other_lost)).select(*in_order)
    return near.unionByName(namesakes).unionByName(lost)


def compare(pairs: DataFrame) -> DataFrame:
    """``pairs`` with their levels of agreement in ``FIELDS``, ``MISSING`` where a side has no value."""
    def level(field: str, *conditions: Column) -> Column:
        """The number of conditions left from the first that holds on."""
        out = F.lit(0)
        for rank, condition in enumerate(reversed(conditions), start=1):
            out = F.when(condition, rank).otherwise(out)
        return F.when(F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull(), MISSING).otherwise(out)

    names = F.col("a.name"), F.col("b.name")
    longer = F.greatest(*[F.char_length(n) for n in names])
    slips = F.levenshtein(*names)
    located = F.col("a.east").isNotNull() & F.col("b.east").isNotNull()
    distance = F.hypot(F.col("a.east") - F.col("b.east"), F.col("a.north") - F.col("b.north"))
    return pairs.select(
        "*", level("name", names[0] == names[1], slips <= 1 + (located & (longer > 8)).cast("int"),
                   located & (slips <= SLIPS) & (slips <= longer * SLIP_SHARE)).alias("name_level"),
        level("borough", F.col("a.borough") == F.col("b.borough")).alias("borough_level"),
        level("east", *[distance <= limit for limit in DISTANCES_M]).alias("position_level"))


def learn(patterns: Mapping[tuple[int, ...], int], rounds: int = 200) -> MatchModel:
    """Fit a model to the counts of the patterns of agreement; a missing value speaks neither way.

    It starts from the belief that matches mostly agree; a small count is added
    to every level so that none is impossible.  In the end no level weighs more
    than a closer agreement does.
    """
    levels, counts = np.array(list(patterns), int).reshape(-1, len(FIELDS)), np.array(list(patterns.values()), float)
    share, agree = 0.1, []
    for field in FIELDS:
        ramp = np.arange(1, LEVELS[field] + 1, dtype=float) ** 3
        agree.append([ramp / ramp.sum(), ramp[::-1] / ramp.sum()])
    for _ in range(rounds):
        odds = np.full(len(counts), np.log(share / (1 - share)))
        for i, (match, other) in enumerate(agree):
            odds += np.where(levels[:, i] == MISSING, 0, np.log(match / other)[levels[:, i]])
        likely = 1 / (1 + np.exp(-odds))
        share = (likely @ counts + 1) / (counts.sum() + 2)
        agree = [[(np.bincount(levels[known, i], (part * counts)[known], LEVELS[field]) + 0.5) / ((part * counts)[known].sum() + 0.5 * LEVELS[field])
                  for part in (likely, 1 - likely)] for i, field in enumerate(FIELDS) for known in [levels[:, i] != MISSING]]
    return MatchModel(float(np.log(share / (1 - share))), {
        f: np.minimum.accumulate(np.log(m / u)[::-1])[::-1].tolist() for f, (m, u) in zip(FIELDS, agree)})


def learn_from(compared: DataFrame) -> MatchModel:
    """Fit a model to compared pairs, of which only the few patterns reach the driver.

    Pairs far apart were only compared for their names, so they can't tell what names are worth.
    """
    return learn({tuple(row)[:-1]: row["count"] for row in compared.where("position_level > 0").groupBy(*FIELDS).count().collect()})


def match_probability(model: MatchModel) -> Column:
    """Probability that a compared pair matches."""
    weight = F.lit(model.base)
    for field in FIELDS:
        weight = weight + F.coalesce(F.get(F.array(*[F.lit(w) for w in model.weights[field]]), F.nullif(F.col(field), F.lit(MISSING))), F.lit(0.0))
    return 1 / (1 + F.exp(-weight))


def rated_pairs(records: DataFrame, reviews: DataFrame, least: float | None = 0.5, id_col: str = "location_record_id") -> DataFrame:
    """(left_id, right_id, match_probability) of all pairs rated ``least`` or more, and of every reviewed pair of known records.

    Reviews only say which further pairs to rate; their verdicts aren't read.
    Without ``least`` only reviewed pairs are returned.  The model still learns from all
    pairs, but as only their counts are needed then, no pair is stored or shuffled.
    """
    known = comparable(records, id_col)
    levels = lambda pairs: compare(pairs).select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), *FIELDS)
    pairs = levels(candidate_pairs(known))
    if least is not None:
        # The model is learned from all pairs before any is rated, so they are compared once and kept as ids and levels.
        pairs = stored(pairs, "compared")
    model = learn_from(pairs)
    rated = lambda compared: compared.select("left_id", "right_id", match_probability(model).alias("match_probability"))
    asked = reviews.select(F.least("left_id", "right_id").alias("l"), F.greatest("left_id", "right_id").alias("r")).where("l < r").distinct()
    sides = [known.select(F.struct("*").alias(side)) for side in "ab"]
    reviewed = rated(levels(asked.join(sides[0], F.col("l") == F.col("a.id")).join(sides[1], F.col("r") == F.col("b.id")).select("a", "b")))
    if least is None:
        return reviewed
    found = rated(pairs).where(F.col("match_probability") >= least)
    return found.unionByName(reviewed.join(found, ["left_id", "right_id"], "left_anti"))


def verdict_shares(rated: DataFrame, reviews: DataFrame, least: float = 0.5) -> DataFrame:
    """Per latest steward verdict: reviewed pairs, and the share of them rated ``least`` or more."""
    latest = (reviews.groupBy(F.least("left_id", "right_id").alias("left_id"), F.greatest("left_id", "right_id").alias("right_id"))
              .agg(F.max_by("verdict", F.struct("reviewed_ts", "match_review_id")).alias("verdict")))
    return (latest.join(rated, ["left_id", "right_id"]).groupBy("verdict")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg((F.col("match_probability") >= least).cast("double")).alias("rated_same")))
