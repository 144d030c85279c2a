"""Judge URLs by host and path rules and by a list of unwanted pages.

The list is turned into a blocked Bloom filter: each canonical URL sets a few
bits in one block of eight 64-bit words.  A URL that misses a bit is certainly
not listed; only possible hits go to an exact join with the list, which removes
the filter's false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import stored

WORDS = 8
KEYS_PER_BLOCK = 48
#: A filter up to this size is broadcast; a larger one is joined by block.
BROADCAST_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"utm_[a-z]+|ref|fbclid|gclid|msclkid|mc_[a-z]+"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path without query and fragment); both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    path = F.regexp_extract(url, pattern, 2)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.`` or ``m.``, fragment, ``.html`` or closing slash.

    The query can tell pages apart, so it stays but for ``TRACKING`` parameters.
    """
    host, path = url_parts(url)
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1), F.lit(""))
    query = F.regexp_replace(F.regexp_replace(query, rf"(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)", ""), r"[?&]$", "")
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/)$", ""), query)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule as host and path, verdict) of the longest rule that fits, both NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), host).endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _bits(key: Column) -> list[Column]:
    """For each word of a block, the bit that a key sets there: eight bits from two hashes."""
    mixed = [F.xxhash64(F.lit(seed), key) for seed in (1, 2)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(mixed[i // 4], 6 * (i % 4)).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of a table of keys ``key``: one row per block that has any, with its eight words."""
    words = [bit.alias(f"w{i}") for i, bit in enumerate(_bits(F.col("key")))]
    return (keys.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), *words)
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]))


def listed(urls: DataFrame, listing: DataFrame) -> DataFrame:
    """``urls`` (with a column ``key``) and a boolean ``is_listed``: whether ``listing`` has the key.

    NULL keys are not listed.  Repeated keys in either table are fine.
    """
    keys = stored(listing.select("key").where("key is not null").distinct(), "listing")
    blocks = keys.count() // KEYS_PER_BLOCK + 1
    table = bloom_blocks(keys, blocks)
    small = blocks * 8 * (WORDS + 2) <= BROADCAST_BYTES
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        hit = hit & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    tested = (urls.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
              .join(F.broadcast(table) if small else table, "block", "left")
              .withColumn("maybe", F.coalesce(hit, F.lit(False))).select(*urls.columns, "maybe"))
    exact = (tested.where("maybe").drop("maybe")
             .join(keys.withColumn("is_listed", F.lit(True)), "key", "left")
             .select(*urls.columns, F.coalesce("is_listed", F.lit(False)).alias("is_listed")))
    return tested.where("not maybe").select(*urls.columns, F.lit(False).alias("is_listed")).unionByName(exact)


def mirrored_pages(pages: DataFrame) -> DataFrame:
    """A listing of canonical URLs whose article another host served first (lower page id).

    Copies of an article under foreign hosts are mostly content farms.  Pages
    without an article are never listed.
    """
    host, _ = url_parts(F.col("url"))
    articles = pages.select(
        "page_id", host.alias("host"), canonical(F.col("url")).alias("key"),
        F.sha2(F.nullif(F.regexp_extract("html", r"(?s)<article\b[^>]*>(.*)</article>", 1), F.lit("")), 256).alias("body"),
    ).where("body is not null")
    first = articles.groupBy("body").agg(F.min(F.struct("page_id", "host")).alias("first"))
    return articles.join(first, "body").where("host <> first.host").select("key")


def judge_urls(pages: DataFrame, listing: DataFrame, rules=RULES, id_col: str = "page_id") -> DataFrame:
    """One row per page: id, host, path, the rule that fits and the verdict ``allow`` or ``block``.

    Where no rule fits, listed URLs are blocked and all others allowed.  A URL
    that is NULL or lacks ``://`` has empty parts, fits no rule and is never
    listed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(id_col).alias("id"), "url").select("id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("key"))
    name, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parts.select("id", "host", "path", name.alias("rule"), verdict.alias("ruled"),
                         F.when(F.col("host") != "", F.col("key")).alias("key"))
    done = listed(ruled, listing)
    return done.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
