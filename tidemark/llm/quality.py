"""Quality rules: reject documents that compress too well or hardly at all.

Text of a natural language compresses by a factor that depends mostly on its
length.  Repetition pushes the factor up, random characters pull it down, so a
band of allowed factors per length separates prose from both.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import covered, map_rows, window_hashes

#: (bytes from, lowest ratio, highest ratio): allowed original / compressed size by text length.
#: The lowest ratios lie between those of prose and of random words; under 200 bytes the two overlap.
BANDS = ((0, 0.0, 3.0), (200, 1.13, 3.0), (300, 1.2, 3.0), (375, 1.25, 3.0), (450, 1.3, 3.0), (500, 1.3, 3.2), (700, 1.42, 3.2),
         (1000, 1.5, 3.6), (2000, 1.5, 4.5), (5000, 1.5, 6.0), (20000, 1.5, 8.0))
CHUNK_BYTES = 1024
#: Lowest and highest ratio of a chunk.
CHUNK_BAND = (1.5, 3.6)
#: Chunks outside their band may make up this share of a text.
BAD_CHUNK_SHARE = 0.34
LEVEL = 3

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
_SYMBOLS = re.compile(r"[#*$%&|<>]")


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    """Whether a compression ratio is usual for a text of ``size`` bytes."""
    low, high = next((lo, hi) for start, lo, hi in reversed(bands) if size >= start)
    return low <= ratio <= high


def compression_verdict(data: bytes, compressor: zstandard.ZstdCompressor, bands=BANDS,
                        chunk_bytes: int = CHUNK_BYTES, chunk_band=CHUNK_BAND) -> tuple[float, float, bool]:
    """(ratio of the whole text, share of chunks outside their band, accepted).

    Only full chunks count, so a short tail cannot decide.  An empty text has
    ratio 0 and is accepted here; the word minimum rejects it.
    """
    if not data:
        return 0.0, 0.0, True
    ratio = len(data) / len(compressor.compress(data))
    chunks = range(0, len(data) - chunk_bytes + 1, chunk_bytes) if len(data) >= 2 * chunk_bytes else ()
    low, high = chunk_band
    bad = sum(not low <= chunk_bytes / len(compressor.compress(data[i:i + chunk_bytes])) <= high for i in chunks)
    share = bad / len(chunks) if chunks else 0.0
    return ratio, share, in_band(len(data), ratio, bands) and share <= BAD_CHUNK_SHARE


def repeated_words(words: bytes, size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    hashes, starts, _ = window_hashes(words, size)
    if len(hashes) < 2:
        return 0
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    marked = np.flatnonzero(counts[back] > 1)
    return int(covered(marked, size, len(starts)).sum()) if len(marked) else 0


def text_signals(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All signals of one text, in the order of ``SIGNALS``; NULL counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n_words = len(words)
    joined = b" ".join(words)
    word_chars = len(joined.decode("utf-8", "surrogatepass")) - max(0, n_words - 1)
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    repeats = repeated_words(joined)
    ratio, bad_chunks, accepted = compression_verdict(data, compressor)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
    return (n_words, word_chars, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeats,
            failed, accepted and not failed, ratio, bad_chunks)


SIGNALS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean",
           "compression_ratio": "double", "bad_chunk_share": "double"}


def quality_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the counts behind the rules and the verdict ``kept``.

    NULL and empty texts have zero counts and are not kept.  Repeated rows each
    get a row; NULL ids pass through; an empty table gives an empty result.
    """
    compressor = []

    def signals(text):
        if not compressor:
            compressor.append(zstandard.ZstdCompressor(level=LEVEL))
        yield text_signals(text, compressor[0])

    return map_rows(docs, {id_col: id_col}, [F.col(text_col)], SIGNALS, signals)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns, in one pass without a shuffle."""
    place = docs.columns.index(text_col)

    def run(batches):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            good = [text_signals(text.as_py(), compressor)[6] for text in batch.column(place)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
