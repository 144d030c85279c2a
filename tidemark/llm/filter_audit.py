"""Audit how text filters overlap: what each would remove in every order they could be applied.

A document leaves at the first filter, in the chosen order, whose condition it
fails.  Only the combination of failed conditions matters, so Spark reduces the
corpus to one weighted row per part and combination.  For all orders at once, the
min-plus product of the combinations (0 where a condition fails, else infinity)
with the places of the filters gives the step that removes each combination.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_rows
from tidemark.sources.storage import stored

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"


def few_words(text: str, data: bytes, words: list[bytes]) -> bool:
    return len(words) < 50


def few_distinct_words(text: str, data: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 65 * len(words)


def many_capitals(text: str, data: bytes, words: list[bytes]) -> bool:
    return 100 * (len(data) - len(data.translate(None, _CAPITALS))) > 5 * len(text)


def has_symbols(text: str, data: bytes, words: list[bytes]) -> bool:
    return len(data.translate(None, _SYMBOLS)) < len(data)


#: Failure conditions by letter, judged on a text, its UTF-8 bytes and its words. A last one, ``COPY``, needs the whole table.
CONDITIONS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": few_words, "B": few_distinct_words, "C": many_capitals, "D": has_symbols}
COPY = "E"
WEIGHTS = ("n", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_conditions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, failed) per input row; bit i of ``failed`` stands for the i-th condition, the last for ``COPY``.

    NULL texts count as empty and NULL parts as the empty string.  A row is a
    copy if a smaller id has the same text; rows that share an id are no copies
    of each other, and a NULL id comes after all others.
    """
    def judge(text):
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        yield sum(test(text, data, words) << i for i, test in enumerate(CONDITIONS.values())), blake2b(data, digest_size=16).digest()

    rows = stored(map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")),
                           {"id": "id", "part": "part"}, [F.col("text")], {"failed": "long", "digest": "binary"}, judge), "failed")
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"))
    # The id is part of the join key, so copies of one text spread over all tasks.
    same = (rows["digest"] == first["digest"]) & rows["id"].eqNullSafe(first["first_id"])
    copied = F.when(F.col("first.digest").isNull(), 1 << len(CONDITIONS)).otherwise(0)
    return (rows.join(first.alias("first"), same, "left")
            .select("id", "part", (F.col("failed") + copied).alias("failed")))


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Min-plus product: the step (from 1) at which each order removes each combination, beyond all steps if none does.

    ``failed`` has one row per combination, ``places`` one per order with the step of every filter.
    """
    cost = np.where(failed, 0, places.shape[1] + 1)
    return (cost[:, None, :] + places[None, :, :]).min(axis=2).clip(max=places.shape[1] + 1)


def interactions(failed: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Counts by (order, step, ``COUNTS``) from combinations with their ``WEIGHTS``; ``orders`` lists filters by step."""
    n_orders, n = orders.shape
    places = np.argsort(orders, axis=1) + 1
    steps = removal_steps(failed, places)
    removed = np.zeros((n_orders, n + 2, len(WEIGHTS)), np.int64)
    np.add.at(removed, (np.arange(n_orders)[None, :], steps), weights[:, None, :])
    removed = removed[:, 1:n + 1]
    earlier = failed[:, None, :] & (steps[:, :, None] < places[None])
    redundant = np.einsum("cof,c->of", earlier, weights[:, 0])
    alone = weights[:, 0] @ (failed & (failed.sum(axis=1, keepdims=True) == 1))
    by_filter = np.take_along_axis(removed[..., 0], places - 1, axis=1)
    return np.stack([weights[:, 0].sum() - removed[..., 0].cumsum(axis=1), removed[..., 0],
                     np.take_along_axis(redundant, orders, axis=1), alone[orders],
                     removed[..., 1], removed[..., 2], by_filter.sum(axis=0)[orders]], axis=2)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step keeps, removes and need not remove.

    ``labels`` marks documents by id as ``quality`` = 1 or ``toxic`` = 1; several
    labels of one id count together.  An empty table has no parts, so no rows.
    """
    letters = "".join(CONDITIONS) + COPY
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.coalesce(F.max((F.col(column) == 1).cast("long")), F.lit(0)).alias(name)
          for column, name in (("quality", "good"), ("toxic", "toxic"))])
    weighed = (failed_conditions(docs, id_col, text_col, part_col).join(marks, "id", "left")
               .groupBy("part", "failed").agg(F.count("*").alias("n"), *[
                   F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in WEIGHTS[1:]]))

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        orders = np.array(list(permutations(range(len(letters)))))
        failed = (rows["failed"].to_numpy()[:, None] >> np.arange(len(letters)) & 1).astype(bool)
        counts = interactions(failed, rows[list(WEIGHTS)].to_numpy(), orders)
        out = pd.DataFrame(counts.reshape(-1, len(COUNTS)), columns=COUNTS)
        out.insert(0, "part", rows["part"].iloc[0])
        out.insert(1, "filter_order", np.repeat(["".join(letters[f] for f in order) for order in orders], len(letters)))
        out.insert(2, "step", np.tile(np.arange(1, len(letters) + 1), len(orders)))
        return out

    return weighed.groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
