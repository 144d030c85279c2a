import os
from collections import Counter
from hashlib import sha256

import pytest
from cases import ODD, documents, prose
from tokenizers import Tokenizer

from tidemark.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers(os.environ["TOKENIZER_DIR"])


def plain_alignment(texts, tokenizers):
    """Every pair of overlapping tokens, found by comparing all byte ranges of a document."""
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    docs = []
    for text in texts:
        sides = []
        if text:
            for ids, table in ((reference.encode(f" {text}", add_special_tokens=False).ids, tokenizers.first_bytes),
                               (tokenizers.second.encode(text), tokenizers.second_bytes)):
                at, side = 0, []
                for i in ids:
                    side.append((i, at, at + len(table[i])))
                    at += len(table[i])
                sides.append((b"".join(table[i] for i in ids), side))
        if not sides or any(joined != f" {text}".encode() for joined, _ in sides):
            docs.append(([], [], [], []))
            continue
        (_, a), (_, b) = sides
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b))
                  for start, cut in zip([0, *cuts], cuts)]
        links, low = [], 0
        for i, s, e in a:
            while b[low][2] <= s:
                low += 1
            links += [(i, j) for j, t, f in b[low:low + 300] if t < e and s < f]
        docs.append((a, b, groups, links))
    counts = Counter(link for *_, links in docs for link in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(counts[link] for link in links), sha256(";".join(groups).encode()).hexdigest() if a else "")
            for a, b, groups, links in docs]


TEXTS = [t for t in ODD if t is None or len(t) < 10_000] + [prose(i, 5 + i * 11) for i in range(30)] + [
    "The quick brown fox; it's 12,345 km away!", "<|endoftext|> <s> </s> <unk>", "a ▁ b", "\x00\n\n tabs\t\t", "你好 مرحبا",
    "Straße über Größe. " * 60]


@pytest.mark.parametrize("most", [alignment.COMMON_PAIRS, 20])
def test_matches_comparing_all_byte_ranges(spark, tokenizers, most):
    docs = documents(spark, TEXTS).selectExpr("*", "1 as row", "'x' as pairs", "'y' as id").repartition(3)
    rows = sorted(alignment.rate_links(alignment.align(docs), most=most).collect())
    assert [tuple(r)[1:] for r in rows] == plain_alignment(TEXTS, tokenizers)


def test_long_words_and_documents(tokenizers):
    texts = ["x" * 100_000, prose(3, 20_000)]
    for text, row in zip(texts, alignment.align_texts(texts, tokenizers)):
        first, second = tokenizers.encode(text)
        assert row[:2] == (len(first), len(second)) and row[3] == row[6].sum() >= max(row[:2])


def test_empty_table_and_repeated_rows(spark):
    assert alignment.rate_links(alignment.align(documents(spark, []))).count() == 0
    docs = documents(spark, ["one two three"])
    twice = alignment.rate_links(alignment.align(docs.unionAll(docs))).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum == 2 * twice[0].n_links
