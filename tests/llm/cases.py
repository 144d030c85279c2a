"""Small documents for the text operators. All content is invented for the tests."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A ``documents`` table with ids 0, 1, ... over the given texts."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(seed, words):
    """Distinct made-up words with no repeats of note."""
    import random

    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


ODD = [None, "", "   \n\t ", "one", "x" * 200_000, "word " * 50_000, prose(1, 60), prose(1, 60), "é ü\u00a0ß \U0001f600 " * 30]
