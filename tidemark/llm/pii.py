"""Find and mask personal data with column expressions only.

Regular expressions propose spans, checks confirm them (number ranges, the Luhn
sum of cards, the remainder modulo 97 of bank accounts), and words nearby raise
the score of forms that are ambiguous on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"
#: Possessive repeats and look-behinds give the same matches as the plain patterns in linear time and constant stack.
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Length of a bank account number by country, so that a match ends where the number does, whatever follows.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNTS = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                     for length, names in IBAN_COUNTRIES.items())
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])"
NATIONAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])"

PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE,
            "iban": IBAN, "national": NATIONAL, "local_phone": LOCAL_PHONE}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Score that a span needs, what a form is worth by itself, and what a fitting word nearby adds.
THRESHOLD = 0.6
ALONE = {"iban": 0.7, "national": 0.3, "local_phone": 0.3}
NEARBY = 0.4
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "iban": r"(?i)\b(iban|account|bank)\b",
    "national": r"(?i)\b(ssn|social security)\b",
    "local_phone": r"(?i)\b(phone|tel|call|mobile|fax)\b",
}


#: Matches that are placed or masked together; growing one array or text match by match would copy it each time.
_BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sums_before(lengths: Column, start: Column) -> Column:
    """For each length, ``start`` plus all lengths before it."""
    state = F.struct(start.alias("at"), F.array().cast("array<int>").alias("found"))
    return F.aggregate(lengths, state, lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["found"], s["at"]).alias("found")),
                       lambda s: s["found"])


def _blocks(values: Column) -> Column:
    """An array that is not empty as an array of arrays of up to ``_BLOCK`` values."""
    last = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK)))


def _places(lengths: Column) -> Column:
    """``_sums_before`` from 0, block by block, for an array that is not empty."""
    blocks = _blocks(lengths)
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
    return _bound(blocks, lambda b: F.flatten(F.zip_with(b, _sums_before(F.transform(b, total), F.lit(0)), _sums_before)))


def proposals(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of all matches; places are code points from 0, ends exclusive.

    Splitting at the matches gives the text between them, so places follow
    from running sums of lengths.
    """
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(value).alias("length"), value.alias("value")))

    def placed(before: Column, pair: Column) -> Column:
        start = before + pair["gap"]
        return F.struct(start.alias("start"), (start + pair["length"]).alias("end"), pair["value"].alias("value"))

    found = _bound(pairs, lambda p: F.zip_with(
        _bound(F.transform(p, lambda m: m["gap"] + m["length"]), _places), p, placed))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    reverse = F.reverse(digits)

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), weigh) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number (country, check digits, account) leaves remainder 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.lit(40)), F.substring(plain, F.lit(1), F.lit(4)))

    def fold(rest: Column, place: Column) -> Column:
        code = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, place, F.lit(1))) - 1
        return F.when(code > 9, rest * 100 + code).otherwise(rest * 10 + code) % 97

    return F.aggregate(F.sequence(F.lit(1), F.char_length(turned)), F.lit(0), fold) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.when(F.char_length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


def _near(kind: str, text: Column, span: Column) -> Column:
    """Whether a fitting word stands shortly before or after the span."""
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    return before.rlike(CONTEXT_WORDS[kind]) | after.rlike(CONTEXT_WORDS[kind])


def with_spans(docs: DataFrame, text: Column, name: str = "spans") -> DataFrame:
    """``docs`` with an array ``name`` of (kind, start, end, score), in the order of the kinds, then by start.

    Kinds beyond the four base ones need a high enough score and never touch a
    base span.
    """
    docs = docs.withColumn("base_spans", F.concat(*[_confirmed(kind, text) for kind in BASE_KINDS]))
    return docs.withColumn(name, F.concat("base_spans", *[_scored(kind, text, F.col("base_spans")) for kind in ALONE]))


def _confirmed(kind: str, text: Column) -> Column:
    """Spans of a base kind whose check holds."""
    found = F.filter(proposals(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(found, lambda s: _span(kind, s, F.lit(1.0)))


def _scored(kind: str, text: Column, taken: Column) -> Column:
    """Spans of a further kind that score high enough, pass their check and touch none of ``taken``."""
    def free(span: Column) -> Column:
        return ~F.exists(taken, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    def score(span: Column) -> Column:
        return F.lit(ALONE[kind]) + F.when(_near(kind, text, span), NEARBY).otherwise(0.0)

    good = F.filter(proposals(text, PATTERNS[kind]),
                    lambda s: (score(s) >= THRESHOLD) & _valid(kind, s["value"]) & free(s))
    return F.transform(good, lambda s: _span(kind, s, score(s)))


def _span(kind: str, place: Column, score: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), place["start"].alias("start"), place["end"].alias("end"), score.alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``spans``, an array of (kind, start, end, score).

    NULL and empty texts have an empty array; repeated rows are searched each on its own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return with_spans(texts, F.col("text")).select(F.col("id").alias(id_col), "spans")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with its sorted ``spans`` (start, end, kind) replaced, one block of spans and the text it covers at a time."""
    def mask_block(state: Column, block: Column) -> Column:
        reach = F.array_max(F.transform(block, lambda s: s["end"])) - state["at"]

        def mask_part(part: Column) -> Column:
            def step(inner: Column, span: Column) -> Column:
                gap = F.substring(part, inner["at"] - state["at"] + 1, span["start"] - inner["at"])
                return F.struct(
                    F.greatest(inner["at"], span["end"]).alias("at"),
                    F.when(span["start"] < inner["at"], inner["out"])
                    .otherwise(F.concat(inner["out"], gap, F.lit("<"), span["kind"], F.lit(">"))).alias("out"))

            return F.aggregate(block, F.struct(state["at"].alias("at"), F.lit("").alias("out")), step)

        done = _bound(F.substring(text, state["at"] + 1, reach), mask_part)
        return _bound(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(state["parts"], d["out"]).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(_blocks(spans), start, mask_block, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets; a column ``n_chars`` follows the text.

    Of overlapping spans the earliest is named and the union is masked.  NULL
    texts stay NULL.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    masked = _bound(ordered, lambda spans: _masked(F.col("text"), spans))
    done = with_spans(rows, F.col("text")).select("row", F.when(
        F.col(f"row.{text_col}").isNotNull(), F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).alias("masked"))
    columns = {text_col: F.col("masked"), "n_chars": F.char_length("masked").cast(
        dict(docs.dtypes).get("n_chars", "long"))}
    return done.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
