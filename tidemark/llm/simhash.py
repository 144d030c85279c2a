"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is linked to every other within a few differing bits.  Comparing
all fingerprints with one tree would grow with the square of the corpus, so
they are first dealt into shards that share enough bits: two 64-bit numbers
that differ in at most two bits agree on at least two of four 16-bit blocks.
Each shard gets a BK-tree (children keyed by their Hamming distance to the
parent), and its own fingerprints search it along the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_rows
from tidemark.operators.components import connected_components
from tidemark.sources.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Shards with more fingerprints than this are linked through one-bit neighbours instead of a tree.
MAX_TREE = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


class BKTree:
    """Burkhard-Keller tree over distinct 64-bit numbers under Hamming distance."""

    def __init__(self, values):
        self.root = None
        self.children: dict[int, dict[int, int]] = {}
        for value in values:
            self.add(value)

    def add(self, value: int) -> None:
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node = self.root
        while True:
            edge = (node ^ value).bit_count()
            below = self.children[node].get(edge)
            if below is None:
                self.children[node][edge] = value
                return
            node = below

    def within(self, value: int, radius: int) -> list[int]:
        """All stored numbers at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [self.root] if self.root is not None else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            below = self.children[node]
            open_nodes += [below[edge] for edge in range(distance - radius, distance + radius + 1) if edge in below]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a shard reachable from each other, one per fingerprint at most.

    Searches the shard's tree outwards from one fingerprint at a time, so the
    result is a spanning forest rather than every pair.
    """
    unsigned = [v & 0xFFFFFFFFFFFFFFFF for v in values]
    signed = dict(zip(unsigned, values))
    tree, seen, links = BKTree(unsigned), set(), []
    for start in unsigned:
        if start in seen:
            continue
        seen.add(start)
        frontier = [start]
        while frontier:
            for near in tree.within(frontier.pop(), radius):
                if near not in seen:
                    seen.add(near)
                    frontier.append(near)
                    links.append((signed[start], signed[near]))
    return links


def _shard_keys(value: F.Column, radius: int) -> F.Column:
    """One key for each choice of blocks on which two linked fingerprints must agree."""
    blocks = radius + 2
    width = -(-64 // blocks)
    keys = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen) & 0xFFFFFFFFFFFFFFFF
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(values: DataFrame, radius: int = MAX_DISTANCE, max_tree: int = MAX_TREE) -> DataFrame:
    """Links (left, right) that join all distinct fingerprints ``value`` within ``radius`` bits.

    Shards up to ``max_tree`` fingerprints are searched with a BK-tree.  In a
    larger shard, each fingerprint is grouped under itself and its 64 one-bit
    neighbours: two fingerprints within two bits always share such a group and
    no group exceeds 65 members, so the work stays in proportion however many
    copies crowd together.  That way needs a radius of two; for others, all
    shards use trees.
    """
    keyed = values.select("value", F.explode(_shard_keys(F.col("value"), radius)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    crowded = keyed.join(sizes, "key")
    small = crowded.where(F.col("size") <= max_tree) if radius == 2 else crowded
    shards = small.groupBy("key").agg(F.collect_list("value").alias("values")).select("values")
    links = map_rows(shards, {}, [F.col("values")], {"left": "long", "right": "long"},
                     lambda group: shard_links(sorted(group), radius))
    if radius == 2:
        one_bit = F.array(F.lit(0), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
        near = (crowded.where(F.col("size") > max_tree).select("value").distinct()
                .select("value", F.explode(F.transform(one_bit, lambda m: F.col("value").bitwiseXOR(m))).alias("point")))
        hubs = near.groupBy("point").agg(F.collect_list("value").alias("values")).where(F.size("values") > 1)
        links = links.unionByName(hubs.select(F.array_min("values").alias("left"), F.explode("values").alias("right"))
                                  .where("left <> right"))
    return links.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: its id, fingerprint (16 hex digits) and ``component_id``.

    The component is named by the smallest id that links reach; texts without
    words (NULL included) share fingerprint zero and are linked like any other.
    Rows with a NULL id get a component too, NULL if no member has an id.
    """
    return _grouped(docs, id_col, text_col, shingle_words, radius).select(
        id_col, F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """Id, fingerprint ``value``, the ``root`` fingerprint of its group and ``component_id`` of every row."""
    prints = stored(map_rows(docs, {id_col: id_col}, [F.col(text_col)], {"value": "long"},
                             lambda text: [(fingerprint(text, shingle_words),)]), "fingerprints")
    values = stored(prints.groupBy("value").agg(F.min(id_col).alias("first_id")), "values")
    roots = connected_components(fingerprint_links(values.select("value"), radius))
    named = (values.join(roots, F.col("value") == F.col("node"), "left")
             .select("value", "first_id", F.coalesce("root", "value").alias("root")))
    groups = (named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
              .select("value", "root", "component_id"))
    return prints.join(groups, "value").select(id_col, "value", "root", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id come last.  Where an id is NULL or repeated, the
    fingerprint tells documents apart: different texts under one id both stay,
    and of equal fingerprints one row does.
    """
    found = stored(_grouped(docs, id_col, text_col, shingle_words, radius), "components")
    unclear = (found.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull())
               .select(F.col(id_col).alias("unclear_id")))
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    if unclear.isEmpty():
        return docs.join(copies, id_col, "left_anti").select(docs.columns)
    shared = docs[id_col].eqNullSafe(unclear["unclear_id"])
    clear = docs.join(unclear, shared, "left_anti").join(copies, id_col, "left_anti").select(docs.columns)
    rows = docs.join(unclear, shared, "left_semi").select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    prints = map_rows(rows, {"row": "row"}, [F.col("text")], {"value": "long"},
                      lambda text: [(fingerprint(text, shingle_words),)])
    chosen = (found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("root")
              .agg(F.min("value").alias("chosen"), F.min("component_id").alias("chosen_id")))
    row_id = F.col(f"row.`{id_col}`")
    single = (prints.join(chosen, (F.col("value") == F.col("chosen")) & row_id.eqNullSafe(F.col("chosen_id")), "left_semi")
              .groupBy(row_id.alias("id"), "value").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")))
    return clear.unionByName(single.select("row.*"))
