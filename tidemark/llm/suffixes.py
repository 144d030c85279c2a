"""Sort the suffixes of texts larger than memory by induction.

Suffixes split at the places where the text stops falling and starts to rise.
Only those star suffixes are sorted, by naming the stretches between them and
sorting the far shorter text of names (which recurses while it is large).  The
rest follow: whoever walks sorted suffixes finds the ones that start a symbol
earlier in sorted order too.  They wait in a queue on disk until their turn, each
with the length of the prefix it shares with the suffix before it.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Bytes of suffixes that a queue holds in memory.
QUEUE_BYTES = 64_000_000
#: Suffixes taken from a queue at once.
BLOCK = 1 << 20
#: Texts of at most so many names are sorted in memory.
SMALL_TEXT = 1 << 23
_FAR = np.iinfo(np.int64).max


class SuffixQueue:
    """Priority queue of (position, common prefix) columns, keyed by first symbol and, within it, by arrival.

    Induction never adds a suffix that belongs before those already taken, so
    arrival order is sorted order.  What exceeds the memory limit lies in a file
    that belongs to the task, beside what Spark itself spills.
    """

    def __init__(self, memory: int = QUEUE_BYTES):
        self.memory, self.held, self.file = memory, 0, None
        self.waiting: dict[int, deque] = defaultdict(deque)

    def push(self, symbol: int, block: np.ndarray) -> None:
        self.waiting[symbol].append(block)
        self.held += block.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        end = self.file.seek(0, os.SEEK_END)
        for blocks in self.waiting.values():
            for i, block in enumerate(blocks):
                if isinstance(block, np.ndarray):
                    self.file.write(np.ascontiguousarray(block).data)
                    blocks[i] = (end, block.shape[1])
                    end += block.nbytes
        self.held = 0

    def _load(self, block) -> np.ndarray:
        if isinstance(block, np.ndarray):
            self.held -= block.nbytes
            return block
        self.file.seek(block[0])
        return np.frombuffer(self.file.read(16 * block[1]), np.int64).reshape(2, -1).copy()

    def pop(self, symbol: int) -> np.ndarray | None:
        """The next suffixes that start with ``symbol``, None if no more wait."""
        blocks, taken, size = self.waiting.get(symbol), [], 0
        while blocks and size < BLOCK:
            taken.append(self._load(blocks.popleft()))
            size += taken[-1].shape[1]
        return None if not taken else taken[0] if len(taken) == 1 else np.concatenate(taken, axis=1)

    def pop_last(self, symbol: int) -> np.ndarray | None:
        """The block that arrived last."""
        blocks = self.waiting.get(symbol)
        return self._load(blocks.pop()) if blocks else None


def common_prefix(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit) -> np.ndarray:
    """Length of the prefix that the suffixes at ``left`` and ``right`` share, up to ``limit`` (one or one each)."""
    limit = np.broadcast_to(limit, left.shape)
    common, at = np.zeros(len(left), np.int64), np.arange(len(left))
    width = 8 if symbols.dtype == np.uint8 else 1
    last = len(symbols) - width
    eights = np.ndarray(max(last + 1, 0), "<u8", np.ascontiguousarray(symbols), strides=(1,)) if width == 8 else symbols
    for size, table in ((width, eights), (1, symbols)):
        left_at, right_at = left[at] + common[at], right[at] + common[at]
        going = at
        while len(going):
            fits = (np.maximum(left_at, right_at) + size <= len(symbols)) & (common[going] + size <= limit[going])
            going, left_at, right_at = going[fits], left_at[fits], right_at[fits]
            same = table[left_at] == table[right_at]
            going, left_at, right_at = going[same], left_at[same] + size, right_at[same] + size
            common[going] += size
    return common


def _rising(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a symbol later."""
    n = len(symbols)
    changes = np.flatnonzero(symbols[1:] != symbols[:-1])
    rising = np.zeros(n, bool)
    if len(changes):
        ups = symbols[changes] < symbols[changes + 1]
        rising[:changes[-1] + 1] = np.repeat(ups, np.diff(np.concatenate([[-1], changes])))
    return rising


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` over each range, ends included."""
    out, length = np.empty(len(first), np.int64), last - first + 1
    level = np.frexp(length.astype(float))[1] - 1
    table, span = values, 1
    for step in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == step)
        out[here] = np.minimum(table[first[here]], table[last[here] - span + 1])
        table, span = np.minimum(table[:-span], table[span:]), 2 * span
    return out


def _induce(symbols: np.ndarray, wanted: np.ndarray, queue: SuffixQueue, visits: Iterable[int],
            seeds: Callable[[int], Iterator[np.ndarray]], limit: int) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Walk all suffixes by first symbol, queued ones before seeds, and queue each ``wanted`` suffix that starts a symbol earlier.

    Yields (symbol, whether queued, suffixes).  With a ``limit`` every suffix
    carries its common prefix with the one before it, up to the limit.
    """
    since = np.zeros(int(symbols.max()) + 1 if limit else 0, np.int64)

    def look_back(block: np.ndarray) -> None:
        at = np.flatnonzero(block[0] > 0)
        before = block[0][at] - 1
        keep = wanted[before]
        at, before = at[keep], before[keep]
        target = symbols[before]
        order = np.argsort(target, kind="stable")
        at, before, target = at[order], before[order], target[order]
        edges = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else at
        found = np.zeros((2, len(at)), np.int64)
        found[0] = before
        targets = target[edges]
        if limit:
            previous = np.concatenate([[-1], at[:-1]])
            previous[edges] = -1
            shared = _range_minima(block[1], previous + 1, at)
            shared[edges] = np.minimum(shared[edges], since[targets])
            found[1] = np.minimum(shared + 1, limit)
            np.minimum(since, block[1].min(), out=since)
            ends = at[np.append(edges[1:], len(at)) - 1] if len(at) else at
            rest = np.append(np.minimum.accumulate(block[1][::-1])[::-1], _FAR)
            since[targets] = rest[ends + 1]
        for symbol, start, end in zip(targets.tolist(), edges.tolist(), [*edges[1:].tolist(), len(at)]):
            queue.push(symbol, found[:, start:end])

    for symbol in visits:
        last = None
        while (block := queue.pop(symbol)) is not None:
            if last is None:
                block[1, 0] = 0
            last = block[0, -1:]
            look_back(block)
            yield symbol, True, block
        for i, block in enumerate(seeds(symbol)):
            if i == 0:
                block[1, 0] = common_prefix(symbols, last, block[0, :1], limit)[0] if limit and last is not None else 0
            look_back(block)
            yield symbol, False, block


def _walk(symbols: np.ndarray, rising: np.ndarray, stars: np.ndarray, common: np.ndarray, limit: int,
          memory: int) -> Iterator[np.ndarray]:
    """All suffixes, greatest first, from the order of the star suffixes."""
    visits = np.unique(symbols)
    edges = np.searchsorted(symbols[stars], np.stack([visits, visits]), "left")
    edges[1] = np.searchsorted(symbols[stars], visits, "right")
    places = dict(zip(visits.tolist(), edges.T.tolist()))

    def sorted_stars(symbol: int) -> Iterator[np.ndarray]:
        start, end = places[symbol]
        for i in range(start, end, BLOCK):
            yield np.stack([stars[i:min(i + BLOCK, end)], common[i:min(i + BLOCK, end)]])

    falling, queue = SuffixQueue(memory), SuffixQueue(memory)
    queue.push(int(symbols[-1]), np.array([[len(symbols) - 1], [0]]))
    for symbol, queued, block in _induce(symbols, ~rising, queue, visits.tolist(), sorted_stars, limit):
        if queued:
            falling.push(symbol, block)

    def greatest_first(symbol: int) -> Iterator[np.ndarray]:
        carried = 0
        while (block := falling.pop_last(symbol)) is not None:
            yield np.stack([block[0, ::-1], np.append(carried, block[1, :0:-1])])
            carried = block[1, 0]

    for *_, block in _induce(symbols, rising, SuffixQueue(memory), visits[::-1].tolist(), greatest_first, limit):
        yield block


def _order_by_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` names, in memory."""
    rank, step = names, 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:len(key) - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ranked = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
        if ranked[-1] == len(key) - 1 or 2 * step >= depth:
            return order
        rank = np.empty_like(ranked)
        rank[order] = ranked
        step *= 2


def sorted_suffixes(symbols: np.ndarray, depth: int, with_common: bool = True, memory: int = QUEUE_BYTES,
                    small: int | None = None) -> Iterator[np.ndarray]:
    """Blocks of (position, common prefix with the suffix before it), greatest first, sorted by their first ``depth`` symbols.

    Common prefixes are exact below ``depth`` and ``depth`` from there on; the
    first of a block refers to the last of the block before it.
    """
    if not len(symbols):
        return
    limit, small = depth if with_common else 0, SMALL_TEXT if small is None else small
    rising = _rising(symbols)
    stars = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(stars) > 1:
        # Walking from stars sorted by one symbol sorts them by the stretch up to the next star.
        rough = stars[np.argsort(symbols[stars], kind="stable")]
        is_star = np.zeros(len(symbols), bool)
        is_star[stars] = True
        sorted_stretches = np.concatenate([block[0][is_star[block[0]]] for block in
                                           _walk(symbols, rising, rough, np.zeros_like(rough), 0, memory)])[::-1]
        length = np.zeros(len(symbols), np.int64)
        length[stars] = np.diff(np.append(stars, len(symbols) - 1)) + 1
        a, b = sorted_stretches[:-1], sorted_stretches[1:]
        differs = length[a] != length[b]
        alike = np.flatnonzero(~differs)
        differs[alike] = common_prefix(symbols, a[alike], b[alike], length[a[alike]]) < length[a[alike]]
        names = np.zeros(len(symbols), np.int64)
        names[sorted_stretches] = np.cumsum(np.concatenate([[0], differs]))
        names = names[stars]
        if len(names) <= small:
            order = _order_by_doubling(names, depth)
        else:
            order = np.concatenate([b[0] for b in sorted_suffixes(names, depth, False, memory, small)])[::-1]
        stars = stars[order]
    common = np.zeros(len(stars), np.int64)
    if limit and len(stars):
        common[1:] = common_prefix(symbols, stars[:-1], stars[1:], limit)
    yield from _walk(symbols, rising, stars, common, limit, memory)
