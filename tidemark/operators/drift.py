"""Compare distributions through small stored summaries that can be merged later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Quantile sketches of this size place a value within about 0.2% of its rank, also after merging.
SKETCH_SIZE = 2048
#: Equal shares that a distribution is cut into for a comparison.
STEPS = 250


def summarise(rows: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(*group, column_name, records, sketch): one quantile sketch per group and column; NULL and NaN are left out."""
    measures, out = [], []
    for i, name in enumerate(columns):
        value = F.nullif(F.col(name).cast("double"), F.lit(float("nan")))
        measures += [F.count(value).alias(f"n{i}"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(f"s{i}")]
        out.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("records"), F.col(f"s{i}").alias("sketch")))
    return rows.groupBy(*group).agg(*measures).select(*group, F.inline(F.array(*out)))


def greatest_distance(left: Column, right: Column) -> Column:
    """Greatest difference between the shares of two sketches' values that are at most some number, to about 1 / ``STEPS``."""
    ranks = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])

    def steps(side: Column, by: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(side, ranks), lambda q: F.struct(q.alias("value"), F.lit(by).alias("by")))

    def follow(so_far: Column, step: Column) -> Column:
        """Take one value in ascending order; a difference counts once all values equal to its own were taken."""
        passed = so_far["value"] != step["value"]
        return F.struct((so_far["ahead"] + step["by"]).alias("ahead"), step["value"].alias("value"),
                        F.when(passed, F.greatest(so_far["most"], F.abs(so_far["ahead"]))).otherwise(so_far["most"]).alias("most"))

    start = F.struct(F.lit(0).alias("ahead"), F.lit(0.0).alias("value"), F.lit(0).alias("most"))
    return F.aggregate(F.array_sort(F.concat(steps(left, 1), steps(right, -1))), start, follow, lambda end: end["most"] / STEPS)


def drift_report(added: DataFrame, earlier: DataFrame, group: str, order: str) -> DataFrame:
    """(group, column_name, records, earlier_records, drift, order) of ``added`` summaries, each against all before it.

    Before it are all ``earlier`` ones and those of ``added`` that are lower in ``order``.
    Sketches are merged one after the other along that order, so a summary is merged once, however many follow it.
    """
    base = (earlier.where("records > 0").groupBy("column_name")
            .agg(F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    rows = added.select(group, order, "column_name", "records", "sketch").unionByName(base, allowMissingColumns=True)
    before = Window.partitionBy("column_name").orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("records") > 0, F.col("sketch"))
    known = rows.select("*", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("earlier_records"),
                        F.kll_merge_agg_double(filled, SKETCH_SIZE).over(before).alias("earlier"))
    return (known.where(F.col(order).isNotNull()).repartition(group)
            .select(group, "column_name", "records", "earlier_records",
                    F.when((F.col("records") > 0) & (F.col("earlier_records") > 0), greatest_distance(F.col("sketch"), F.col("earlier"))).alias("drift"),
                    order))
