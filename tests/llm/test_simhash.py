import random

import xxhash
from cases import ODD, documents, prose

from tidemark.llm import simhash
from tidemark.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """Smallest index reachable over links of two bits or fewer."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_matches_plain_version(spark):
    rng = random.Random(1)
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["Same WORDS here", "same words here"]
    for n in range(12):
        words = prose(n, 300).split()
        for _ in range(4):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    values = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in rows] == plain_components(values)


def test_crowded_shards_give_the_same_links(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(12):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    groups = [sorted(tuple(r) for r in connected_components(simhash.fingerprint_links(frame, max_tree=most)).collect())
              for most in (1000, 3)]
    assert groups[0] == groups[1]


def test_tree_finds_all_within_radius():
    rng = random.Random(4)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = simhash.BKTree(dict.fromkeys(values))
    for value in values[:50]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in set(values) if (v ^ value).bit_count() <= 2)


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as left", "id + 1 as right")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_keeps_one_of_each_group(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, ""])
    docs = docs.unionByName(docs.where("doc_id = 1")).selectExpr("*", "'x' as component_id")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_tells_documents_that_share_an_id_apart(spark):
    a, b, c, d, e = (prose(seed, 60) for seed in range(20, 25))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (3, b), (None, d), (None, d), (None, c), (None, e), (4, e.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "map('k', 1) as value", "7 as root")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert found == sorted([(1, a), (1, b), (3, c), (0, d), (4, e.upper())])


def test_very_long_texts(spark):
    long = prose(30, 200_000)
    rows = simhash.near_duplicates(documents(spark, [long, long + " end", "x" * 3_000_000])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 0), (2, 2)]
