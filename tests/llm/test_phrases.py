import hashlib
import random
from collections import Counter

from cases import ODD, documents, prose

from tidemark.llm import phrases


def plain_removal(texts, size):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)


def check(spark, texts, **sizes):
    rows = sorted(phrases.remove_recurring(documents(spark, texts), **sizes).collect())
    wanted = list(plain_removal(texts, sizes.get("window", phrases.WINDOW_WORDS)))
    assert [(r.n_words, r.n_removed, r.kept_text) for r in rows] == [(n, gone, kept.decode()) for n, gone, kept in wanted]
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(kept).hexdigest() for *_, kept in wanted]


def test_matches_plain_version(spark):
    shared = [prose(100 + i, n) for i, n in enumerate((34, 35, 36, 90))]
    rng = random.Random(6)
    texts = [f"{prose(i, 40)} {rng.choice(shared)}\n\n{prose(200 + i, 30)}\t{rng.choice(shared)}" for i in range(30)]
    check(spark, texts + [t for t in ODD if t is None or len(t) < 200_000] + ["la " * 80])


def test_random_short_windows(spark):
    rng = random.Random(7)
    check(spark, [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)], window=9, phrase=3)


def test_shards_give_the_same_result(spark, monkeypatch):
    texts = [prose(i % 7, 60) + " " + prose(50 + i, 50) for i in range(40)]
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1500)
    check(spark, texts)


def test_empty_table_and_very_long_text(spark):
    assert phrases.remove_recurring(documents(spark, [])).count() == 0
    row = phrases.remove_recurring(documents(spark, ["word " * 50_000]), with_text=False).first()
    assert (row.n_words, row.n_removed) == (50_000, 50_000)
