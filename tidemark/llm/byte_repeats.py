"""Remove byte strings that recur across a corpus, confirmed by suffix arrays.

A string of ``WINDOW_BYTES`` recurs when it also starts somewhere else.  One
suffix array of the corpus would fit no task, so the work is dealt by content:

1. Short strings, sampled by their own hash, are counted over the corpus.  A
   window that holds one found only once can't recur, which clears most text.
2. Every other window names the smallest hash of the short strings inside it.
   Neighbours mostly name the same one and stay together as a piece of text.
   Equal windows name equal hashes, so they meet in one shard, whatever
   document they come from.  Equal pieces travel as one piece with a count.
3. Each shard sorts the suffixes of its pieces (``tidemark.llm.suffixes``).
   Windows that share no full prefix with a neighbour in that order are unique;
   they are announced to their document, which cuts all others.

What is unique names its only place, so a passage that half of the corpus shares
costs no task more than another.  Hashes that head more text than a task should
sort (the edges of such a passage, different in every document) have their
windows counted over the corpus instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.suffixes import sorted_suffixes
from tidemark.llm.texts import byte_hashes, map_rows
from tidemark.sources.storage import stored

WINDOW_BYTES = 400
GRAM_BYTES = 32
#: One short string in so many is counted.
SAMPLE = 64
#: Text bytes of the documents that are cut together, and of the pieces that are sorted together.
SHARD_BYTES = 4_000_000
TASK_SHARDS = 8
#: Text that pieces with one hash may have in a suffix array, at least; more if otherwise over ``HEAVY_HASHES`` had too much.
HASH_BYTES = 2_000_000
HEAVY_HASHES = 1_000_000
#: Windows that a piece of text has at most.
PIECE_WINDOWS = 1024
_END = b"\xff"
_PIECES = "key long, text binary, row long, first long"


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def sampled(hashes: np.ndarray) -> np.ndarray:
    """Places of the short strings that are counted, chosen by their hash alone."""
    return np.flatnonzero(hashes < np.uint64(2**64 // SAMPLE))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of ``size`` values, from running minima to either side of every size-th place."""
    n = len(values)
    grid = np.concatenate([values, np.full(-n % size, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, size)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - size + 1], ahead[size - 1:n])


def open_stretches(hashes: np.ndarray, once: np.ndarray, length: int, window: int) -> list[tuple[int, int]]:
    """(start, end) bytes of the stretches of a text that hold no short string of ``once`` (sorted) and at least one window."""
    if length < window:
        return []
    at = sampled(hashes)
    if len(once):
        at = at[once[np.minimum(np.searchsorted(once, hashes[at]), len(once) - 1)] == hashes[at]]
    else:
        at = at[:0]
    starts, ends = np.concatenate([[0], at + 1]), np.append(at + GRAM_BYTES - 1, length)
    long = ends - starts >= window
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def pieces(data: np.ndarray, hashes: np.ndarray, start: int, end: int, window: int) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of the pieces of a stretch: runs of windows whose smallest hash is the same."""
    keys = sliding_min(hashes[start:end - GRAM_BYTES + 1], window - GRAM_BYTES + 1)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    for first, last in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)]):
        for a in range(first, last, PIECE_WINDOWS):
            yield int(keys[first].view(np.int64)), start + a, start + min(a + PIECE_WINDOWS, last) + window - 1


def unique_ranges(texts: list[bytes], alone: list[bool], window: int) -> list[tuple[int, int, int]]:
    """(text, first, last) window starts of the texts ``alone`` that no other window of the texts equals."""
    joined = np.frombuffer(b"".join([part for text in texts for part in (text, _END)]), np.uint8)
    recurs, previous = np.zeros(len(joined), bool), np.zeros(0, np.int64)
    for at, common in sorted_suffixes(joined, window):
        same = np.flatnonzero(common == window)
        recurs[at[same]] = True
        recurs[np.concatenate([previous, at])[same - 1 + len(previous)]] = True
        previous = at[-1:]
    out, start = [], 0
    for i, text in enumerate(texts):
        if alone[i]:
            out += [(i, a, b) for a, b in runs(~recurs[start:start + len(text) - window + 1])]
        start += len(text) + 1
    return out


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES,
                   hash_bytes: int = HASH_BYTES, with_kept: bool = True) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept`` bytes.

    Texts are taken as UTF-8 and NULL as empty.  Every byte inside a recurring
    window goes; windows are judged on the input and never span two documents.
    Repeated rows are separate documents, so each makes the other recur.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards, least_tasks = int(size // SHARD_BYTES) + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_of_row = F.pmod("row", F.lit(shards)).cast("long")
    dealt = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
             .withColumn("shard", shard_of_row))
    by_shard = lambda table: table.repartition(max(shards // TASK_SHARDS, least_tasks), "shard").groupBy("shard")

    def grams(text):
        hashes = byte_hashes(as_bytes(text), GRAM_BYTES)
        yield (hashes[sampled(hashes)].view(np.int64),)

    once = stored(map_rows(dealt, {"shard": "shard"}, [F.col("text")], {"grams": "array<long>"}, grams)
                  .select("shard", F.explode("grams").alias("first")).groupBy("first")
                  .agg(F.count("*").alias("n"), F.min("shard").alias("shard")).where("n = 1")
                  .select("shard", F.lit(None).cast("long").alias("row"), "first", F.lit(None).cast("long").alias("last")), "grams")

    def cut_pieces(key, once: pa.Table, texts: pa.Table) -> pa.Table:
        known, out = np.sort(once["first"].to_numpy().view(np.uint64)), []
        for row, text in zip(texts["row"].to_pylist(), texts["text"]):
            data = as_bytes(text.as_py())
            hashes = byte_hashes(data, GRAM_BYTES)
            out += [(name, data[a:b].tobytes(), row, a) for start, end in open_stretches(hashes, known, len(data), window)
                    for name, a, b in pieces(data, hashes, start, end, window)]
        columns = list(zip(*out)) or [()] * 4
        types = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "text", "row", "first"])

    distinct = stored(by_shard(once).cogroup(by_shard(dealt)).applyInArrow(cut_pieces, _PIECES)
                      .groupBy("key", "text").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("first").alias("first"))
                      .withColumn("size", F.octet_length("text")), "pieces")
    volume = int(distinct.agg(F.sum("size")).first()[0] or 0)
    # At most ``HEAVY_HASHES`` hashes can have more than that share of all text, so they can be broadcast.
    heavy = F.broadcast(distinct.groupBy("key").agg(F.sum("size").alias("total"))
                        .where(F.col("total") > max(hash_bytes, volume // HEAVY_HASHES)).select("key"))
    piece_shards = volume // SHARD_BYTES + 1

    def confirm(table: pa.Table) -> pa.Table:
        # Where every piece with a hash was found repeatedly, no window can be unique.
        keys = table["key"].to_numpy()
        table = table.filter(pa.array(np.isin(keys, keys[table["n"].to_numpy() == 1])))
        rows, firsts = table["row"].to_pylist(), table["first"].to_pylist()
        found = unique_ranges(table["text"].to_pylist(), [n == 1 for n in table["n"].to_pylist()], window)
        columns = list(zip(*[(rows[i], firsts[i] + a, firsts[i] + b) for i, a, b in found])) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "first", "last"])

    confirmed = (distinct.join(heavy, "key", "left_anti").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(piece_shards)))
                 .repartition(max(piece_shards, least_tasks), "shard").groupBy("shard")
                 .applyInArrow(confirm, "row long, first long, last long"))

    def window_hashes(text, n, row, first):
        for i, value in enumerate(byte_hashes(np.frombuffer(text, np.uint8), window).view(np.int64).tolist()):
            yield value, n, row, first + i

    counted = (map_rows(distinct.join(heavy, "key", "left_semi"), {}, [F.col(c) for c in ("text", "n", "row", "first")],
                        {"hash": "long", "n": "long", "row": "long", "first": "long"}, window_hashes)
               .groupBy("hash").agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.min("first").alias("first"))
               .where("n = 1").select("row", "first", F.col("first").alias("last")))
    unique = confirmed.unionByName(counted).select(shard_of_row.alias("shard"), "row", "first", "last")

    def cut(key, notes: pa.Table, texts: pa.Table) -> pa.Table:
        grams, ranges = (notes.filter(f(notes["row"])) for f in (pc.is_null, pc.is_valid))
        known = np.sort(grams["first"].to_numpy().view(np.uint64))
        spared: dict[int, list[tuple[int, int]]] = {}
        for row, first, last in zip(*[ranges[c].to_pylist() for c in ("row", "first", "last")]):
            spared.setdefault(row, []).append((first, last))
        out = []
        for row, text in zip(texts["row"].to_pylist(), texts["text"]):
            data = as_bytes(text.as_py())
            gone = np.zeros(len(data), bool)
            stretches = open_stretches(byte_hashes(data, GRAM_BYTES), known, len(data), window)
            if stretches:
                recurs = np.zeros(len(data) + 1, np.int64)
                for start, end in stretches:
                    recurs[start:end - window + 1] = 1
                for first, last in spared.get(row, []):
                    recurs[first:last + 1] = 0
                started = np.cumsum(recurs)
                gone = started[:-1] > np.concatenate([np.zeros(window, np.int64), started])[:len(data)]
            left = data[~gone].tobytes()
            out.append((len(data), int(gone.sum()), len(runs(gone)), sha256(left).hexdigest(), left if with_kept else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([texts["id"], *[pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)]],
                        names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = (by_shard(once.unionByName(unique)).cogroup(by_shard(dealt))
              .applyInArrow(cut, f"`{id_col}` {dealt.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                                 "n_spans long, kept_sha256 string, kept binary"))
    return result if with_kept else result.drop("kept")
