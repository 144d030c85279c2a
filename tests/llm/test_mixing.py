import random

from cases import documents, prose

from tidemark.llm import mixing


def test_targets_share_and_respect_the_cap():
    found = mixing.source_targets([("b", 100), (None, 1000), ("a", 50), ("c", 0)])
    assert [s for s, *_ in found] == ["a", "b", "c", None]
    assert [t for *_, t in found] == [100.0, 200.0, 0.0, 1425.0]


def test_budget_is_met_exactly_when_lengths_allow():
    rng = random.Random(9)
    for _ in range(50):
        counts = {rng.randint(1, 90): rng.randint(1, 30) for _ in range(rng.randint(1, 15))}
        total = sum(s * n for s, n in counts.items())
        budget = rng.randint(0, total)
        taken = mixing.fit_budget(counts, budget, exact_words=200)
        assert all(0 <= taken[s] <= counts[s] for s in counts)
        got = sum(s * n for s, n in taken.items())
        assert budget - max(counts) <= got <= budget
    assert sum(s * n for s, n in mixing.fit_budget({3: 5, 7: 4}, 26).items()) == 26


def test_mix_comes_near_targets_and_repeats(spark):
    texts = [prose(i, 5 + i * 7 % 41) for i in range(300)] + [None, "", "twin " * 9, "twin " * 9]
    sources = [["x", "y", None, "z"][i % 4] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = sorted(mixing.mix(docs).collect())
    assert len(rows) == len(texts)
    for source in set(sources):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1
        assert max(r.copies for r in own) <= 2
    assert rows == sorted(mixing.mix(docs.repartition(5)).collect())


def test_mixed_rows_repeat_documents(spark):
    docs = documents(spark, [prose(i, 30) for i in range(20)], ["p", "q"] * 10).selectExpr("*", "1 as size", "2 as row")
    wanted = {r.doc_id: r.copies for r in mixing.mix(docs).collect() if r.copies}
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == wanted
    assert mixing.mixed_rows(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_chosen_together(spark):
    docs = documents(spark, [prose(i, 10 + i % 3) for i in range(120)], ["p", "q", None] * 40).selectExpr(
        "doc_id div 3 as doc_id", "text", "source")
    rows = mixing.mix(docs.unionAll(docs)).collect()
    assert len(rows) == 240
    chosen = {}
    for r in rows:
        chosen.setdefault((r.doc_id, r.source_size, r.size), set()).add(r.copies)
    assert all(len(copies) == 1 for copies in chosen.values())
    for size, target in {(r.source_size, r.target) for r in rows}:
        own = [r for r in rows if (r.source_size, r.target) == (size, target)]
        assert abs(sum(r.size * r.copies for r in own) - target) <= 2 * sum({r.size for r in own})
