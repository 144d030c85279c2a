import re
from collections import Counter
from itertools import permutations

import numpy as np
from cases import ODD, documents, prose

from tidemark.llm import filter_audit as fa


def failures(texts):
    """Failed conditions per text, read off the definitions; ids are the places in the list."""
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {letter for letter, fails in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), text in [t or "" for t in texts[:i]])) if fails}


def plain_audit(texts, parts, good, toxic):
    failed, out, removed_by = list(failures(texts)), {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in set(parts):
            left = [i for i, p in enumerate(parts) if p == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                removed_by[part, letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(letter in failed[i] and i not in gone for i in everyone),
                    sum(failed[i] == {letter} for i in everyone), sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_matches_applying_the_filters_one_after_the_other(spark):
    texts = ODD + [prose(i % 9, 30 + 7 * i) + ["", " | ", " WHY NOT SHOUT " * 9, " again again" * 40][i % 4] for i in range(40)] + ["", None]
    sources = [(None, "", "web", "books")[i % 4] for i in range(len(texts))]
    good, toxic = set(range(0, len(texts), 3)), set(range(1, len(texts), 5))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(0, 2 * len(texts))], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts, sources).selectExpr("*", "'x' as part", "'y' as digest", "'z' as id")
    rows = fa.audit_filters(docs, labels).collect()
    want = plain_audit(texts, [s or "" for s in sources], good, toxic)
    assert len(rows) == len(want) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == want


def test_rows_that_share_an_id_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (2, "b", None)], "doc_id long, text string, source string")
    found = sorted((r.id or 0, r.failed >> 4) for r in fa.failed_conditions(docs).collect())
    assert found == [(0, 1), (1, 0), (1, 0), (2, 0)]


def test_removal_steps():
    failed = np.array([[False, True, True], [False, False, False]])
    places = np.array([[1, 2, 3], [1, 3, 2], [3, 2, 1]])
    assert fa.removal_steps(failed, places).tolist() == [[2, 2, 1], [4, 4, 4]]


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit_filters(documents(spark, []), labels).count() == 0
    assert fa.audit_filters(documents(spark, ["a"]), labels).count() == 600
