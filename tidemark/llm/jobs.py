"""Corpus jobs over a data folder: each ``f(spark, folder) -> DataFrame`` reads a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, byte_repeats, filter_audit, mixing, packing, phrases, pii, quality, secrets, simhash, templates, topk, url_filter
from tidemark.session import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = _read(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train_field(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages that recur in the corpus are removed."""
    return phrases.remove_recurring(_read(spark, folder, "documents"), with_text=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = pii.find_personal_data(_read(spark, folder, "documents"))
    shown = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(shown(base), 256).alias("base_sha256"), shown("spans").alias("spans"))


def _count(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict for every document."""
    return quality.quality_signals(_read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page; pages that mirror another host's article are the list."""
    pages = _read(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.mirrored_pages(pages))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixing.mix(_read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches of every hundredth vector among all others."""
    return topk.top_products(_read(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page with its length."""
    return templates.extract_main_text(_read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document, and how usual its token links are."""
    return alignment.rate_links(alignment.align(_read(spark, folder, "documents"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in every document once strings that recur in the corpus are removed."""
    return byte_repeats.remove_repeats(_read(spark, folder, "documents"), with_kept=False)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in all orders of applying them."""
    return filter_audit.audit_filters(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
