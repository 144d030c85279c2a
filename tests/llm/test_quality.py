import os
import random
from collections import Counter

from cases import ODD, documents, prose

from tidemark.llm import quality


def plain_counts(text):
    """The counts written out word by word."""
    text = text or ""
    space = " \t\n\r\x0b\x0c"
    words, current = [], ""
    for c in text + " ":
        if c in space:
            words += [current] * bool(current)
            current = ""
        else:
            current += c
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(space)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_version(spark):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "é", "cc", "<d>"], k=rng.randint(0, 12))) for _ in range(9))
             for _ in range(40)] + [t for t in ODD if t is None or len(t) < 50_000]
    rows = quality.quality_signals(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_keeps_prose_and_rejects_extremes(spark):
    rng = random.Random(2)
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ ", k=6000))
    varied = " ".join(f"item {i % 7} of the list, and then some" for i in range(900))
    english = ("The harbour was quiet when the first boats came back. Nobody on the pier spoke, and the nets were "
               "lighter than anyone had hoped after a week of wind. ")
    texts = [prose(3, 400), english + prose(4, 30), noise, varied, "\n".join(["same line again and again"] * 80), None]
    verdicts = {r.doc_id: r.kept for r in quality.quality_signals(documents(spark, texts)).collect()}
    assert verdicts == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_random_words_are_found_in_short_and_mixed_texts(spark):
    # Random words made up for the test, alone and as every second part of a text.
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    noise = lambda size: " ".join("".join(rng.choices(letters, k=rng.randint(2, 10))) for _ in range(size))[:size]
    short = [noise(size) for size in (300, 374, 449, 500, 699, 999)]
    mixed = [" ".join(prose(i, 400)[:size] + " " + noise(size) for i in range(parts)) for size, parts in ((1500, 1), (2000, 2), (1100, 3))]
    plain = [prose(i, 400)[:size] for i, size in enumerate((300, 374, 449, 500, 699, 999, 2100))]
    kept = {r.doc_id for r in quality.quality_signals(documents(spark, short + mixed + plain)).where("kept").collect()}
    assert kept == set(range(9, 16))


def test_filter_agrees_with_signals_and_keeps_columns(spark):
    docs = documents(spark, ODD + [prose(9, 300)]).selectExpr("*", "1 as kept", "'x' as n_words")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    wanted = {r.doc_id for r in quality.quality_signals(docs).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == wanted
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_labelled_good_documents_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    found = quality.quality_signals(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    assert found.where("kept or base_failed").count() == found.count()
