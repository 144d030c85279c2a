"""Mix sources to target weights by choosing whole documents whose lengths sum up to each budget."""

from __future__ import annotations

import random
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import word_count
from tidemark.sources.storage import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 11
#: Words of a budget that the dynamic programme settles; what is above is spread over all lengths first.
EXACT_WORDS = 1 << 15
_TOP_BITS = 48


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share: float = TOTAL_SHARE,
                   cap: float = MAX_REPEATS) -> list[tuple[str | None, int, float]]:
    """(source, size, target) by code point, NULL last.

    Sources weigh ``weights`` in turn and share ``share`` of all words.  No
    target exceeds ``cap`` times its source; what is above goes to the others
    by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weighed = [(source, size, weight) for (source, size), weight in zip(ordered, cycle(weights))]
    budget = share * sum(size for _, size in ordered)
    targets, free = {}, weighed
    while free:
        whole = sum(w for *_, w in free)
        over = [s for s in free if budget * s[2] / whole > cap * s[1]]
        if not over:
            targets |= {source: budget * w / whole for source, _, w in free}
            break
        targets |= {source: float(cap * size) for source, size, _ in over}
        budget -= sum(cap * size for _, size, _ in over)
        free = [s for s in free if s not in over]
    return [(source, size, targets[source]) for source, size in ordered]


def fit_budget(counts: dict[int, int], budget: int, seed: int = SEED, exact_words: int = EXACT_WORDS) -> dict[int, int]:
    """How many documents of each length to take so that their words come as near to ``budget`` as they can without passing it.

    Takes the same share of every length first, then single documents in
    seeded order until little is left, and fits that remainder by a bounded
    knapsack over the lengths still in stock (sets of reachable sums as bits).
    """
    total = sum(size * n for size, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {size: n * budget // total for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    order = sorted(counts)
    random.Random(seed).shuffle(order)
    for size in order:
        if left <= exact_words:
            break
        if taken[size] < counts[size] and size <= left:
            taken[size] += 1
            left -= size
    items, sums, mask = [], [1], (1 << (left + 1)) - 1
    for size in order:
        stock, step = min(counts[size] - taken[size], left // size if size else 0), 1
        while stock and not sums[-1] >> left & 1:
            step = min(step, stock)
            items.append((size, step))
            sums.append((sums[-1] | sums[-1] << size * step) & mask)
            stock, step = stock - step, step * 2
        if sums[-1] >> left & 1:
            break
    reached = sums[-1].bit_length() - 1
    for (size, n), before in zip(reversed(items), reversed(sums[:-1])):
        if not before >> reached & 1:
            taken[size] += n
            reached -= size * n
    return taken


def _last_marks(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(last_source, last_size, last): the seeded hash up to which documents of a length are taken.

    The ``take``-th smallest hash of a length is found from counts per leading
    bits of the hash, then among the documents of one such bucket, so no task
    sees all documents of a common length.
    """
    bucket = F.shiftright("mark", _TOP_BITS)
    wanted = plan.where("take > 0").select(F.col("source").alias("s"), F.col("size").alias("z"), "take")
    edge = (sized.groupBy("source", "size", bucket.alias("bucket")).agg(F.count("*").alias("n"))
            .join(wanted, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .withColumn("upto", F.expr("sum(n) over (partition by source, size order by bucket)"))
            .where("upto >= take and upto - n < take")
            .select("s", "z", F.col("bucket").alias("b"), (F.expr("take - upto + n")).cast("int").alias("nth")))
    return (sized.withColumn("bucket", bucket)
            .join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("bucket") == F.col("b")))
            .groupBy(F.col("s").alias("last_source"), F.col("z").alias("last_size"))
            .agg(F.array_sort(F.collect_list("mark")).alias("marks"), F.first("nth").alias("nth"))
            .select("last_source", "last_size", F.element_at("marks", F.col("nth")).alias("last")))


def _copies(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str,
            weights, share: float, cap: float, seed: int) -> DataFrame:
    """``row`` of every document with its size, its source's size and target, and how often it is taken."""
    rows = docs.select(row.alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("mark"))
    sized = stored(rows.select("source", "size", "mark"), "sizes")
    classes = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total"))
    kind = sized.schema["source"].dataType.simpleString()
    targets = docs.sparkSession.createDataFrame(
        source_targets([tuple(r) for r in totals.collect()], weights, share, cap), f"s {kind}, total long, target double")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["total"].iloc[0]), float(group["target"].iloc[0])
        whole = int(0 < total <= target)
        sizes = group["size"].tolist()
        taken = fit_budget(dict(zip(sizes, group["n"].tolist())), round(target) - whole * total, seed)
        return group.assign(take=[taken[size] for size in sizes], whole=whole)[
            ["source", "size", "total", "target", "whole", "take"]]

    plan = stored(classes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                  .groupBy("source").applyInPandas(
                      choose, f"source {kind}, size long, total long, target double, whole int, take long"), "mix-plan")
    last = _last_marks(sized, plan)
    plan = (plan.join(last, F.col("source").eqNullSafe(F.col("last_source")) & (F.col("size") == F.col("last_size")), "left")
            .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("total").alias("source_size"),
                    "target", "whole", "last"))
    extra = F.coalesce(F.col("mark") <= F.col("last"), F.lit(False)).cast("int")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .select("row", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=WEIGHTS, share: float = TOTAL_SHARE, cap: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes it).

    Sizes are words.  A source whose target exceeds its size is taken once
    whole and once more in part.  One row per source passes through the driver,
    nothing else.  NULL texts have size 0; a NULL source is a source.  The
    choice depends on ids, lengths and the seed alone, so reruns agree; rows
    that repeat an id are chosen together.
    """
    return _copies(docs, F.col(id_col), id_col, text_col, source_col, weights, share, cap, seed).withColumnRenamed("row", id_col)


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights=WEIGHTS, share: float = TOTAL_SHARE, cap: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = _copies(docs, F.struct("*"), id_col, text_col, source_col, weights, share, cap, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
