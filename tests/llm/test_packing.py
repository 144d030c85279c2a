import os
import random
import sys
import zlib

import numpy as np
from cases import ODD, documents, prose
from tokenizers import Tokenizer

from tidemark.llm import packing


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_reference_tokenizer():
    rng = random.Random(10)
    points = [c for c in range(1, sys.maxunicode) if not 0xD800 <= c < 0xE000]
    texts = ["".join(chr(rng.choice(points[:12000] if i % 2 else points)) for _ in range(60)) for i in range(3000)]
    texts += ["a <|endoftext|> b<|endoftext|>", "it's  \n\n  WE'LL\x1c\x85\u00a0 don't\t\t", *[t for t in ODD if t and len(t) < 9000]]
    encoder = packing.Encoder(os.environ["TOKENIZER_DIR"])
    for text, wanted in zip(texts, reference_ids(texts)):
        assert encoder.ids(text).tolist() == wanted, text


def test_pieces_rebuild_every_document(spark):
    texts = [prose(i, 1 + i * 7 % 900) for i in range(150)] + [t for t in ODD if t is None or len(t) < 1000]
    rows = packing.pack(documents(spark, texts).repartition(3)).collect()
    ids = reference_ids(texts)
    places, sequences = {}, {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (zlib.crc32(piece.tobytes()), len(piece), r.doc_tokens) == (r.ids_crc32, r.length, len(ids[r.doc_id]))
        places.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(places) == len(texts)
    for doc, parts in places.items():
        assert gapless(parts) == len(ids[doc])
    lengths = [gapless(parts) for parts in sequences.values()]
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths)


def gapless(parts):
    at = 0
    for start, length in sorted(parts):
        assert start == at and length > 0
        at += length
    return at


def test_placement_follows_the_sum_of_squares_rule():
    rng = random.Random(11)
    packer = packing.Packer(16, 0)
    for _ in range(400):
        size, before = rng.randint(1, 15), packer.levels.copy()
        packer.add("d", np.zeros(size, "<u4"))
        costs = []
        for level in range(16 - size + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= bool(level)
                if level + size < 16:
                    after[level + size] += 1
                costs.append((after[1:] ** 2).sum())
        assert (packer.levels[1:] ** 2).sum() == min(costs)


def test_empty_table(spark):
    assert packing.pack(documents(spark, [])).count() == 0


def test_full_stock_cuts_pieces_instead_of_opening_more():
    rng = random.Random(12)
    packer, tokens = packing.Packer(1024, 0, 20), 0
    for doc in range(2000):
        ids = np.arange(rng.choice([1, 30, 400, 700, 1023, 5000]) + rng.randint(0, 300), dtype="<u4")
        tokens += len(ids)
        packer.add(doc, ids)
        assert packer.levels.sum() == sum(map(len, packer.open)) <= 20
    by_rule = packer.next_id
    packer.finish()
    assert packer.next_id - by_rule <= 30
    assert sum(row[2] for row in packer.rows) == tokens
    parts = {}
    for doc, start, length, *_ in packer.rows:
        parts.setdefault(doc, []).append((start, length))
    assert all(gapless(p) for p in parts.values()) and len(parts) == 2000


def test_very_long_texts_and_clashing_columns(spark):
    texts = [prose(1, 60_000), "word " * 200_000, "z" * 100_000, None]
    docs = documents(spark, texts).selectExpr("*", "'x' as start", "1 as length", "2 as sequence_id", "3 as `offset`")
    ids = reference_ids(texts)
    places = {}
    for r in packing.pack(docs).collect():
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        places.setdefault(r.doc_id, []).append((r.start, r.length))
    assert [gapless(places[d]) for d in range(4)] == [len(i) for i in ids]
