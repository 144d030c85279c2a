import random
import re

from cases import ODD, documents

from tidemark.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                found.append((kind, m.start(), m.end()))
    return found


def spans(spark, texts):
    rows = pii.find_personal_data(documents(spark, texts)).collect()
    return [[(s.kind, s.start, s.end) for s in r.spans] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_base_kinds_match_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "_", "-", " ", "+", "1", "23", "255", "256.", "007", "é", "\U0001f600", "(", ")", "4111111111111111",
             "4111 1111 1111 1111", "x@y.z", "10.0.0.1", "+1 (202) 555-0143", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)] + [t for t in ODD if t is None or len(t) < 1000]
    found = [[s for s in row if s[0] in PLAIN] for row in spans(spark, texts)]
    for text, got in zip(texts, found):
        assert got == plain_spans(text), text


def test_checks_and_context(spark):
    # Invented numbers in the published example formats.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 today", "pay to GB83 WEST 1234 5698 7654 32 today",
             "her SSN: 078-05-1120.", "part 078-05-1120 fits", "phone 202-555-0143", "lot 202-555-0143"]
    assert [[s[0] for s in row] for row in spans(spark, texts)] == [["iban"], [], ["national"], [], ["local_phone"], []]


def test_accounts_end_by_country_and_context_follows(spark):
    # Invented texts around published example numbers.
    texts = ["IBAN DE89370400440532013000 BIC COBADEFFXXX", "DE89 3704 0044 0532 0130 00 2024 GB82WEST12345698765432 EUR",
             "123-45-6789 is my SSN", "202-555-0143 (mobile)", "NO9386011117947 MT84MALT011000012345MTLCAST001S"]
    found = spans(spark, texts)
    assert [[text[a:b] for _, a, b in row] for text, row in zip(texts, found)] == [
        ["DE89370400440532013000"], ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
        ["123-45-6789"], ["202-555-0143"], ["NO9386011117947", "MT84MALT011000012345MTLCAST001S"]]


def test_very_long_texts(spark):
    found = spans(spark, ["a" * 300_000, "1 " * 100_000, "1." * 100_000, "a@b.c " * 2000, "+1" + " " * 100_000])
    assert [len(f) for f in found][3] == 2000


def test_masking_keeps_columns(spark):
    docs = documents(spark, ["write to é@b.c or ann@b.org now", None, "nothing"]).selectExpr("*", "1 as spans", "2 as base_spans")
    rows = sorted(pii.mask_personal_data(docs).collect())
    assert pii.mask_personal_data(docs).dtypes == docs.dtypes
    assert [(r.text, r.n_chars) for r in rows] == [("write to é@b.c or <email> now", 29), (None, None), ("nothing", 7)]
    assert pii.mask_personal_data(docs.limit(0)).count() == 0


def test_very_long_texts_take_seconds(spark):
    import time

    # Invented addresses and digits.
    texts = ["7" * 1_000_000, "a1@mail.example.com " * 50_000 + "10.0.0.7 " * 50_000, "12." * 200_000, "1 " * 300_000]
    started = time.monotonic()
    spans = [r.spans for r in pii.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert time.monotonic() - started < 120
    assert [len(s) for s in spans] == [0, 100_000, 50_000, 0]
    assert tuple(spans[1][49_999])[:3] == ("email", 49_999 * 20, 49_999 * 20 + 19)
    assert tuple(spans[1][-1])[:3] == ("ip", 1_000_000 + 49_999 * 9, 1_000_000 + 49_999 * 9 + 8)


def test_masks_very_many_and_overlapping_spans(spark):
    # Invented addresses and numbers; a phone number may hold a card number, and blocks of spans must join up.
    rng = random.Random(9)
    parts = ["é", "ann@b.org", "10.0.0.1", "+1 (202) 555-0143", "+4111 1111 1111 1111 4", "4111 1111 1111 1111", "\n"]
    texts = ["; ".join(rng.choices(parts, k=n)) for n in (1, 5, 700, 30_000)]
    docs = documents(spark, texts)
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    for row in pii.mask_personal_data(docs).collect():
        text, at, out = texts[row.doc_id], 0, []
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in found[row.doc_id]):
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        assert row.text == "".join(out) + text[at:]
