"""Align two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenisations of a text cover the same bytes, so two pointers can walk them
together: the current tokens overlap, and whichever ends first moves on; where
both end, the text can be cut.  One NumPy state vector holds the pointers of all
documents of a batch, and each step moves all of them and drops those that are done.
"""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import stored

#: How the public byte-level vocabulary splits a text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens of the first tokenizer that one pointer pair walks; longer documents take several pairs.
STRETCH = 64
#: Text bytes walked together.
BATCH_BYTES = 2_000_000
#: A pair's number is the first id times this, plus the second.
ID_RANGE = 1 << 20
#: Pairs that are broadcast at most; the counts of all others are joined.
COMMON_PAIRS = 1 << 20


class Tokenizers:
    """The byte-level (first) and the piece (second) tokenizer with the bytes of every token."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.first_bytes = sorted(ranks, key=ranks.get)
        self.second_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.lengths = [np.array([len(t) for t in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        # Decimal ids followed by what can come after them in a group.
        self.first_shown = np.array([f"{i}{end}".encode() for i in range(len(self.first_bytes)) for end in ",|"], object)
        self.second_shown = np.array([f"{i}{end}".encode() for i in range(len(self.second_bytes)) for end in ",;"], object)

    def _piece(self, token: int) -> bytes:
        piece = self.second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a space and the text by both tokenizers, both empty if either does not give the same bytes back."""
        if not text:
            return [], []
        want = f" {text}".encode("utf-8", "surrogatepass")
        first, second = self.first.encode_ordinary(f" {text}"), self.second.encode(text)
        same = (b"".join([self.first_bytes[i] for i in first]) == want
                and b"".join([self.second_bytes[i] for i in second]) == want)
        return (first, second) if same else ([], [])


class Walk(NamedTuple):
    """Overlapping tokens as indexes into both sides, and the indexes of the tokens that end together."""

    first: np.ndarray
    second: np.ndarray
    cut_first: np.ndarray
    cut_second: np.ndarray


def walk(first_ends: np.ndarray, second_ends: np.ndarray, starts: np.ndarray) -> Walk:
    """Move one pointer pair per entry of ``starts`` (indexes of first tokens) until it reaches the next entry.

    Ends are byte offsets over all documents of the batch, so a document's last
    tokens always end together and no pair runs into the next document.
    """
    a, stop = starts, np.append(starts[1:], len(first_ends))
    b = np.searchsorted(second_ends, np.where(a > 0, first_ends[a - 1], 0), side="right")
    steps = []
    while len(a):
        ends, others = first_ends[a], second_ends[b]
        steps.append((a, b, ends == others))
        a, b = a + (ends <= others), b + (others <= ends)
        going = a < stop
        a, b, stop = a[going], b[going], stop[going]
    first, second, cut = (np.concatenate([s[i] for s in steps]) if steps else np.zeros(0, np.int64) for i in range(3))
    cut = cut.astype(bool)
    return Walk(first, second, np.sort(first[cut]), np.sort(second[cut]))


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> list[tuple]:
    """Per text: tokens by either tokenizer, groups, links, digest of the groups, distinct linked pairs and how often each is."""
    encoded = [tokenizers.encode(text) for text in texts]
    ids = [np.fromiter((i for pair in encoded for i in pair[side]), np.int64) for side in (0, 1)]
    counts = [np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1)]
    limits = [np.concatenate([[0], np.cumsum(n)]) for n in counts]
    doc = np.repeat(np.arange(len(texts)), counts[0])
    ends = [np.cumsum(length[i]) for length, i in zip(tokenizers.lengths, ids)]
    starts = np.flatnonzero((np.arange(len(doc)) - limits[0][doc]) % STRETCH == 0)
    found = walk(*ends, starts)

    links = np.bincount(doc[found.first], minlength=len(texts))
    groups = np.bincount(doc[found.cut_first], minlength=len(texts))
    shown = _groups_shown(ids, found, tokenizers)
    places = limits[0] + limits[1]

    pairs = ids[0][found.first] * ID_RANGE + ids[1][found.second]
    order = np.lexsort((pairs, doc[found.first]))
    pairs, owner = pairs[order], doc[found.first][order]
    new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])])) if len(pairs) else order
    times = np.diff(np.append(new, len(pairs)))
    edges = np.searchsorted(owner[new], np.arange(len(texts) + 1))
    return [(int(counts[0][i]), int(counts[1][i]), int(groups[i]), int(links[i]),
             sha256(b"".join(shown[places[i]:places[i + 1]])[:-1]).hexdigest() if counts[0][i] else "",
             pairs[new[edges[i]:edges[i + 1]]], times[edges[i]:edges[i + 1]]) for i in range(len(texts))]


def _groups_shown(ids: list[np.ndarray], found: Walk, tokenizers: Tokenizers) -> list[bytes]:
    """All tokens as ``id,`` or with the mark that ends their side, group by group and the first tokenizer's before the second's."""
    last = [np.zeros(len(i), bool) for i in ids]
    last[0][found.cut_first] = True
    last[1][found.cut_second] = True
    group = [np.cumsum(ends) - ends for ends in last]
    shown = np.empty(len(ids[0]) + len(ids[1]), object)
    before = np.concatenate([[0], found.cut_second + 1])
    shown[np.arange(len(ids[0])) + before[group[0]]] = tokenizers.first_shown[2 * ids[0] + last[0]]
    shown[np.arange(len(ids[1])) + (found.cut_first + 1)[group[1]]] = tokenizers.second_shown[2 * ids[1] + last[1]]
    return shown.tolist()


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``COUNTS``, ``groups_sha256``, ``pairs`` (see ``ID_RANGE``) and ``times`` each is linked.

    Texts that are NULL, empty, or that either tokenizer does not give back
    byte for byte have no tokens.  ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [id_col, *COUNTS, "groups_sha256", "pairs", "times"]
    types = [*[pa.int64()] * len(COUNTS), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def run(batches):
        tokenizers = Tokenizers(folder)
        for batch in batches:
            texts, start, size = batch.column(1).to_pylist(), 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= BATCH_BYTES or i == len(texts) - 1:
                    columns = zip(*align_texts(texts[start:i + 1], tokenizers))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, i + 1 - start),
                                                      *[pa.array(list(c), t) for c, t in zip(columns, types)]], names=names)
                    start, size = i + 1, 0

    return narrow.mapInArrow(run, f"`{id_col}` {narrow.schema['id'].dataType.simpleString()}, "
                             + ", ".join(f"{c} long" for c in COUNTS)
                             + ", groups_sha256 string, pairs array<long>, times array<long>")


def rate_links(aligned: DataFrame, id_col: str = "doc_id", most: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, with ``n_best`` and ``count_sum`` over every document's links.

    A link's count is how often its two ids are linked in the whole corpus; it
    is best if no other pair with the same second id has a higher one.  Pairs
    that hold at least one link in ``most`` are at most ``most`` pairs, so they can
    be broadcast; only the links of rarer ones are shuffled.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = stored(links.groupBy("pairs").agg(F.sum("times").alias("count")), "pair-counts")
    second = F.col("pairs") % ID_RANGE
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    rated = stored(counts.withColumn("second", second).join(highest, "second")
                   .select("pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "pair-ratings")
    least = (counts.agg(F.sum("count")).first()[0] or 0) / most
    common, rare = F.broadcast(rated.where(F.col("count") >= least)), rated.where(F.col("count") < least)
    sums = [F.sum(F.col("times") * F.col(c)).alias(name) for c, name in (("best", "n_best"), ("count", "count_sum"))]
    parts = [links.join(common, "pairs").groupBy("row").agg(*sums),
             links.join(common, "pairs", "left_anti").join(rare, "pairs").groupBy("row").agg(*sums)]
    scores = parts[0].unionByName(parts[1]).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return (rows.join(scores, "row", "left")
            .select(id_col, *COUNTS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256"))
