"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (left, right); the root is the smallest reachable node.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  The
    number of links never grows, each round is two grouped minima and joins,
    and the rounds grow with the logarithm of the graph's diameter.  Each round
    is stored in the shared folder, so nothing is recomputed after a loss.
    """
    edges = stored(links.where("left <> right").select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")).distinct(), "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = (both.where("low > high").join(least, "high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low").distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(least, "high")
        small = (joined.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                               F.col("least").alias("low"))
                 .where("high <> low").distinct())
        edges = stored(small, "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.groupBy("high").agg(F.min("low").alias("root"))
    return (roots.select(F.col("high").alias("node"), "root")
            .unionByName(roots.select(F.col("root").alias("node"), "root").distinct()))


def _mark(edges: DataFrame) -> tuple:
    """Size and checksum of a set of links."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)
