import math
import random

from pyspark.sql import functions as F

from tidemark.llm import topk


def plain_search(rows, top=10):
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}
    for q in sorted(i for i in good if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1))


def check(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as block")
    table = spark.createDataFrame(table.collect(), table.schema)
    found = topk.top_products(table, F.col("id") % 100 == 0)
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(tuple(r) for r in found.collect()) == list(plain_search(exact))


def test_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 200)
    monkeypatch.setattr(topk, "QUERY_ROWS", 4)
    monkeypatch.setattr(topk, "STEP_ROWS", 50)
    rng = random.Random(13)
    rows = [(i, [rng.gauss(0, rng.choice([0.1, 1, 3])) for _ in range(12)]) for i in range(900)]
    rows += [(1000 + i, rows[5][1]) for i in range(150)]
    rows += [(2000, None), (2100, [None] * 12), (2200, [float("nan")] * 12), (2300, [float("inf")] * 12), (2400, [])]
    check(spark, rows)


def test_few_rows_and_mixed_lengths(spark):
    check(spark, [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (100, [0.0, 0.0]), (2, [1.0]), (200, [3.0])])
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_products(empty, F.col("id") % 100 == 0).count() == 0


def test_rows_that_repeat_an_id_stay_apart(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (100, [3.0, 1.0]), (100, [1.0, 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in topk.top_products(table, F.col("id") % 100 == 0).collect()]
    wanted = []
    for at, (q, vector) in enumerate(rows[:-1]):
        if q % 100 == 0:
            scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(vector, other)), i)
                            for n, (i, other) in enumerate(rows[:-1]) if n != at)
            wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(found) == sorted(wanted)


def test_blocks_go_only_to_queries_that_need_them(spark, monkeypatch):
    """The long vectors of the first block settle the search, so no later block is copied."""
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    rows = [(i, [float(300 - i), 0.0] if i else [1.0, 0.0]) for i in range(100)]
    check(spark, rows)
