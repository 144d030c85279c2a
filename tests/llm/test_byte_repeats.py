import hashlib
import random
from collections import Counter

import pytest
from cases import ODD, documents, prose

from tidemark.llm import byte_repeats


def plain_removal(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone.update(range(i, i + size))
        yield (len(text), len(gone), sum(i - 1 not in gone for i in gone),
               bytes(b for i, b in enumerate(text) if i not in gone))


def check(spark, texts, **options):
    docs = documents(spark, texts).selectExpr("*", "1 as row", "'x' as shard", "'y' as id").repartition(3)
    rows = sorted(byte_repeats.remove_repeats(docs, **options).collect())
    wanted = list(plain_removal(texts, options.get("window", byte_repeats.WINDOW_BYTES)))
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == wanted
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(kept).hexdigest() for *_, kept in wanted]


def mixed_texts():
    rng = random.Random(8)
    shared = [prose(100 + i, 300)[:n] for i, n in enumerate((399, 400, 401, 650, 1500))]
    texts = [f"{prose(i, 60)} {rng.choice(shared)}\n\n{prose(200 + i, 30)}\t{rng.choice(shared)}é" for i in range(40)]
    return texts + [t for t in ODD if t is None or len(t) < 10_000] + ["la " * 300, prose(3, 900) + "\x00" * 700]


@pytest.mark.parametrize("hash_bytes", [byte_repeats.HASH_BYTES, 3000, 0])
def test_matches_plain_version(spark, hash_bytes):
    check(spark, mixed_texts(), hash_bytes=hash_bytes)


def test_shards_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", 5000)
    check(spark, mixed_texts())


def test_random_short_windows(spark):
    rng = random.Random(7)
    check(spark, ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)], window=40)


def test_empty_table_and_very_long_texts(spark):
    assert byte_repeats.remove_repeats(documents(spark, [])).count() == 0
    rows = byte_repeats.remove_repeats(documents(spark, ["word " * 50_000, "x" * 200_000, prose(5, 50_000)]), with_kept=False).collect()
    assert [(r.n_removed, r.n_spans) for r in sorted(rows)][:2] == [(250_000, 1), (200_000, 1)]
    assert sorted(rows)[2].n_removed == 0
