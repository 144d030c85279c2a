"""Helpers shared by the text operators: word rules, Arrow mapping and window hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space; ``bytes.split()`` follows the same rule.
WORD = r"[^\x20\x09-\x0D]+"

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
}


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_rows(df: DataFrame, keep: dict[str, str], inputs: list[Column],
             added: dict[str, str], func: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Run ``func`` on every row and return ``keep`` columns beside the ``added`` ones.

    ``keep`` maps output names to input columns passed through untouched;
    ``inputs`` become the positional arguments of ``func``, which yields zero or
    more tuples in the order of ``added`` (name to type).  Other columns of
    ``df``, whatever their names, play no part.
    """
    kept = [F.col(f"`{source}`").alias(f"k{i}") for i, source in enumerate(keep.values())]
    narrow = df.select(*kept, *[c.alias(f"i{i}") for i, c in enumerate(inputs)])
    names, types = list(added), [ARROW_TYPES[t] for t in added.values()]
    fields = [f"`{name}` {narrow.schema[i].dataType.simpleString()}" for i, name in enumerate(keep)]
    schema = ", ".join(fields + [f"`{name}` {kind}" for name, kind in added.items()])
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows, origin = [], []
                for i, values in enumerate(zip(*[c.to_pylist() for c in part.columns[width:]])):
                    for row in func(*values):
                        rows.append(row)
                        origin.append(i)
                columns = list(zip(*rows)) if rows else [()] * len(names)
                at = pa.array(origin, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [c.take(at) for c in part.columns[:width]]
                    + [pa.array(c, t) for c, t in zip(columns, types)],
                    names=[*keep, *names])

    return narrow.mapInArrow(run, schema)


def spaced_words(text: str | None) -> bytes:
    """The words of a text as UTF-8, joined by one space."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").split())


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers[0], _powers[1]


def window_hashes(words: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all windows of ``size`` words in a space-joined text.

    Returns (hashes, first byte of each word, end byte of each word).  Equal
    word sequences have equal hashes wherever they stand: the hash is a
    difference of prefix sums, scaled back to position zero and mixed.
    """
    if not words:
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty
    data = np.frombuffer(words, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(data)]])
    if len(starts) < size:
        return np.zeros(0, np.uint64), starts, ends
    power, inverse = _power_table(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=prefix[1:])
    first = starts[: len(starts) - size + 1]
    hashes = (prefix[ends[size - 1:]] - prefix[first]) * inverse[first]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, starts, ends


def covered(marked: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words whose first word is in ``marked``."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, marked, 1)
    np.add.at(edges, np.minimum(marked + size, total), -1)
    return np.cumsum(edges[:total]) > 0


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all strings of ``size`` bytes in a text; equal strings have equal hashes wherever they stand."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    power, inverse = _power_table(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=prefix[1:])
    hashes = (prefix[size:] - prefix[:-size]) * inverse[: len(data) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes
