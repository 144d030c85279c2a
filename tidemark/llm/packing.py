"""Tokenise documents and pack them into training sequences of a fixed length.

Placement follows the sum-of-squares rule for online packing: a piece goes to
the fill level that leaves the smallest sum of squared counts of partially
filled sequences per level, which keeps complementary gaps in stock.  A task
keeps a fixed number of sequences open: a piece that would open one more and
fits in none is cut to fill the most common gap, and its rest is placed by the
rule again.  Each partition packs its own documents, so tasks need nothing from
each other.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Partially filled sequences that a task keeps; more of them mean fewer cut documents and more cuts at the end.
OPEN_SEQUENCES = 256
FLUSH_ROWS = 20_000
SPECIAL = "<|endoftext|>"
#: How the public byte-level vocabulary splits a text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Byte-level BPE with the ranks of ``byte_bpe_50k``; the end-of-text string maps to its special id."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special_id = len(ranks)
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        parts = (text or "").split(SPECIAL)
        out = self.encoding.encode_ordinary(parts[0])
        for part in parts[1:]:
            out.append(self.special_id)
            out += self.encoding.encode_ordinary(part)
        out.append(END_OF_DOCUMENT)
        return np.array(out, "<u4")


class Packer:
    """Packs pieces (document, start, ids, document length) into sequences numbered from ``first_id``."""

    def __init__(self, length: int, first_id: int, open_sequences: int = OPEN_SEQUENCES):
        self.length, self.next_id, self.open_sequences = length, first_id, open_sequences
        self.levels = np.zeros(length, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length)]
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, ids[start:start + self.length], total)])
        if whole < total:
            self._place((doc, whole, ids[whole:], total))

    def _place(self, piece: tuple) -> None:
        """Put a piece where the sum of squared level counts grows least; level 0 is a new sequence."""
        size, levels = len(piece[2]), self.levels
        room = self.length - size
        full = levels.sum() >= self.open_sequences
        if full and not levels[: room + 1].any():
            self._place(self._fill(piece, room + 1 + int(np.argmax(levels[room + 1:]))))
            return
        cost = np.empty(room + 1, np.int64)
        cost[:room] = 2 * (levels[size:] - levels[:room]) + 2
        cost[room] = 1 - 2 * levels[room]
        cost[levels[: room + 1] == 0] = np.iinfo(np.int64).max
        if not full:
            cost[0] = 2 * levels[size] + 1
        level = int(np.argmin(cost))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append(piece)
        if level + size == self.length:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.levels[level + size] += 1

    def _fill(self, piece: tuple, level: int) -> tuple:
        """Close a sequence of ``level`` with the first part of a piece too long for it, and return the rest."""
        doc, start, ids, total = piece
        gap = self.length - level
        self.levels[level] -= 1
        self._close([*self.open[level].pop(), (doc, start, ids[:gap], total)])
        return doc, start + gap, ids[gap:], total

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: cut the pieces into full sequences, and the rest into lengths that need no padding."""
        pieces = [p for level in reversed(self.open) for held in level for p in held]
        left = sum(len(p[2]) for p in pieces)
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length)]
        pieces.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                sequence.append((doc, start, ids, total))
                room -= len(ids)
            self._close(sequence)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document: where it starts, its tokens' checksum, its sequence and offset there.

    Every document ends with token 0, so a NULL or empty text is one token.
    Full sequences need no padding; the few shorter ones per partition have a
    power of two tokens.  Repeated rows are packed each on its own; an empty
    table gives no rows.  ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    narrow = docs.select(id_col, text_col)
    id_type = narrow.schema[0].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches):
        encoder, packer, kind = Encoder(folder), Packer(length, TaskContext.get().partitionId() << 40, open_sequences), None

        def flush():
            columns = list(zip(*packer.rows))
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:]]], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), encoder.ids(text.as_py()))
                if len(packer.rows) >= FLUSH_ROWS:
                    yield flush()
        packer.finish()
        if packer.rows:
            yield flush()

    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"`{n}` long" for n in names[1:]))
