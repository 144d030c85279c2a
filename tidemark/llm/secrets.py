"""Find credentials in text: fixed patterns, and a conditional random field for what they miss.

The field is a linear chain over words with the tags outside, begin and inside.
Its features are the shape of a word, what its neighbours are (a word such as
"password" shortly before it, a mark that assigns, another key) and how much the
words around look like code; Viterbi decoding of the whole text gives the best tags.  It learns from the
patterns: the values they match are secrets, all other words are not.  The mark
that the patterns need and the length of long words are hidden in half of the examples, so the field carries
over to secrets introduced in other words, and to passwords in URLs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_rows
from tidemark.sources.storage import stored

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NAME = r"(password|passwd|secret|token|api_?key)"
#: kind, pattern, group whose length counts, least characters.
PATTERNS = (
    ("assign", re.compile(_NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_NAMES = re.compile(_NAME, re.I | re.A)
_MIXED = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]")
_CORE = re.compile(r"[A-Za-z0-9+/_.=-]+")
#: What a word is split after: a name with its mark, and what stands before a password in a URL.
_SPLIT = re.compile(rf"""{_NAME}["']?[:=]+(?=.)|://[^:@/]*:(?=[^@/]+@)""", re.I | re.A)
#: Words that the field learns from, with those around them.
_NOTABLE = re.compile(rf"{_MIXED.pattern}|{_NAME}|://[^:@/]*:[^@/]+@", re.I | re.A)

#: Documents with a match, and as many without, that the field learns from at most, and places taken from each.
TRAINING_DOCUMENTS = 400
TRAINING_PLACES = 20
CONTEXT = 12
#: Longer words are looked at anew each time, so that remembered ones need little memory.
REMEMBERED = 40
#: Words after a name among which its secret is expected.
REACH = 3
OUTSIDE, BEGIN, INSIDE = range(3)

SHAPES = ("letters", "name", "assigns", "number", "marks", "address", "simple", "keylike", "long", "longhex")
_SHAPE = {name: i for i, name in enumerate(SHAPES)}
_KEYS = _SHAPE["keylike"]
#: Features of each shape. Longer mixtures have those of shorter ones too, so what is learned from long secrets helps to find short ones.
_FEATURES = np.eye(len(SHAPES))
for _shorter in ("keylike", "long"):
    _FEATURES[_SHAPE[_shorter]:, _SHAPE[_shorter]] = 1
WIDTH = len(SHAPES) + 6


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all pattern matches, by start, then in the order of ``PATTERNS``."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def value_spans(text: str) -> list[tuple[int, int]]:
    """Places of what the patterns take for the secret itself, without its name."""
    return [m.span(group) for _, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]


def shape(word: str) -> int:
    """Index in ``SHAPES`` of a word, judged without surrounding quotes and marks."""
    core = max(_CORE.findall(word), key=len, default="")
    if (_NAMES.search(word) and len(word) < 24) or ("://" in word and word[-1] == ":"):
        return _SHAPE["name"]
    if not core or core in ("=", "-"):
        return _SHAPE["assigns" if word[-1] in "=:" else "marks"]
    if "@" in word or "://" in word:
        return _SHAPE["address"]
    digits = sum(c.isdigit() for c in core)
    if digits == len(core) or not any(c.isalpha() for c in core):
        return _SHAPE["number"]
    if not digits:
        return _SHAPE["letters"]
    # Room and order numbers have their letters on one side, keys have them all over.
    if len(core) < 8 or len(_MIXED.findall(core)) < 2:
        return _SHAPE["simple"]
    if len(core) < 16:
        return _SHAPE["keylike"]
    return _SHAPE["longhex" if re.fullmatch(r"[0-9a-fA-F]+", core) else "long"]


class Chain(NamedTuple):
    """Places (start, end) and features of the words of a text, one row per word."""

    places: np.ndarray
    rows: np.ndarray


def parts(word: str) -> list[tuple[int, int, int]]:
    """(start, end, twice the shape, plus 1 after a mark that assigns) of a word, split after names and before passwords in URLs."""
    cuts = [0]
    for split in _SPLIT.finditer(word):
        if split.end() > cuts[-1]:
            cuts.append(split.end())
            if split[0].startswith("://"):
                cuts.append(word.index("@", split.end()))
    return [(a, b, 2 * shape(word[a:b]) + (word[b - 1] in "=:")) for a, b in zip(cuts, [*cuts[1:], len(word)])]


def code(word: str) -> int:
    """Shape and mark of a word as in ``parts``, -1 if it is split."""
    found = parts(word)
    return found[0][2] if len(found) == 1 else -1


_remembered_code = lru_cache(1 << 17)(code)


def _plain(text: str, letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Words that surely have the shape "letters": no name, and at most one character that is no letter, nor a digit or one of ``:=@``."""
    lower = letters | 32
    other = (lower < 97) | (lower > 122)
    telling = ((letters >= 48) & (letters <= 57)) | (letters == 58) | (letters == 61) | (letters == 64) | (letters > 127)
    count = np.concatenate([[0], np.cumsum(other + 2 * telling)])
    odd = count[places[:, 1]] - count[places[:, 0]]
    plain = (odd <= 1) & (places[:, 1] - places[:, 0] > odd)
    data = text.encode("utf-8", "surrogatepass").lower()
    if any(name in data for name in (b"passw", b"secret", b"token", b"api")):
        named = np.array([m.start() for m in _NAMES.finditer(text)], np.int64)
        plain[np.searchsorted(places[:, 0], named, "right") - 1] = False
    return plain


def chain(text: str) -> Chain:
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.concatenate([[True], (letters == 32) | ((letters >= 9) & (letters <= 13)), [True]])
    places = np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)
    codes = np.full(len(places), 2 * _SHAPE["letters"])
    for i in np.flatnonzero(~_plain(text, letters, places)).tolist():
        word = text[places[i, 0]:places[i, 1]]
        codes[i] = _remembered_code(word) if len(word) <= REMEMBERED else code(word)
    if len(divided := np.flatnonzero(codes < 0)):
        pieces = [np.array(parts(text[a:b])) for a, b in places[divided]]
        sizes = np.ones(len(places), np.int64)
        sizes[divided] = [len(p) for p in pieces]
        firsts = (np.cumsum(sizes) - sizes)[divided]
        starts = places[divided, 0]
        places, codes = np.repeat(places, sizes, axis=0), np.repeat(codes, sizes)
        for first, start, piece in zip(firsts.tolist(), starts.tolist(), pieces):
            places[first:first + len(piece)] = start + piece[:, :2]
            codes[first:first + len(piece)] = piece[:, 2]
    shapes, marks = codes >> 1, codes & 1
    n, names = len(shapes), shapes == _SHAPE["name"]
    rows = np.zeros((n, WIDTH))
    if n:
        rows[:, :len(SHAPES)] = _FEATURES[shapes]
        for back in range(1, REACH + 1):
            rows[back:, -6] = np.maximum(rows[back:, -6], names[:-back])
        rows[1:, -5] = marks[:-1] & (names | (shapes == _SHAPE["assigns"]))[:-1]
        rows[1:, -4], rows[:-1, -3] = shapes[:-1] >= _KEYS, shapes[1:] >= _KEYS
        assigned = np.concatenate([[0], np.cumsum(names & marks)])
        left, right = np.maximum(np.arange(n) - CONTEXT, 0), np.minimum(np.arange(n) + CONTEXT + 1, n)
        rows[:, -2], rows[:, -1] = 1, np.minimum(1.0, 10 * (assigned[right] - assigned[left]) / (right - left))
    return Chain(places, rows)


class Field:
    """Linear-chain conditional random field over the three tags."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, chains: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> Field:
        """Maximise the penalised likelihood of (features, tags) pairs by gradient steps over all of them."""
        if not chains:
            return cls(np.zeros((WIDTH, 3)), np.zeros((3, 3)))
        longest, width = max(len(tags) for _, tags in chains), chains[0][0].shape[1]
        x = np.zeros((len(chains), longest, width))
        y = np.zeros((len(chains), longest), np.int64)
        real = np.zeros((len(chains), longest), bool)
        for i, (rows, tags) in enumerate(chains):
            x[i, : len(tags)], y[i, : len(tags)], real[i, : len(tags)] = rows, tags, True
        field = cls(np.zeros((width, 3)), np.zeros((3, 3)))
        truth = np.eye(3)[y] * real[..., None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        speed_w, speed_s = np.full((width, 3), 1e-8), np.full((3, 3), 1e-8)
        for _ in range(rounds):
            single, double = field._marginals(x, real)
            slope_w = np.einsum("ntf,nti->fi", x, truth - single) / len(chains) - decay * field.weights
            slope_s = (pairs - double) / len(chains) - decay * field.steps
            speed_w += slope_w**2
            speed_s += slope_s**2
            field.weights = field.weights + rate * slope_w / np.sqrt(speed_w)
            field.steps = field.steps + rate * slope_s / np.sqrt(speed_s)
        return field

    def _marginals(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tags of every word and expected tag pairs, by the forward-backward sums."""
        scores = np.where(real[..., None], x @ self.weights, 0.0)
        chains, length, _ = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(self.steps + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        double = np.exp(ahead[:, :-1, :, None] + self.steps + (scores + back)[:, 1:, None, :] - total[:, None, None, None])
        return single, (double * real[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """Best tags by Viterbi; a secret starts with BEGIN.

        Words that are outside whatever their neighbours are part the others
        into short stretches, each decoded on its own with the same result.
        """
        scores = rows @ self.weights
        tags = np.zeros(len(rows), np.int64)
        sure = self._surely_outside(scores)
        scores[sure, BEGIN:] = -np.inf
        edges = np.flatnonzero(np.diff(np.concatenate([[True], sure, [True]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2).tolist():
            part = slice(max(0, first - 1), last + 1)
            tags[part] = self._best_tags(scores[part])
        return tags

    def _surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Words for which any tags of a text get no worse if the word becomes OUTSIDE (and INSIDE after it BEGIN)."""
        steps = self.steps
        enter = (steps - steps[:, :1]).max(axis=0).clip(0)
        leave = (steps - steps[OUTSIDE])[:, :INSIDE].max(axis=1).clip(0)
        split = steps[:, INSIDE] - steps[OUTSIDE, BEGIN] + (steps[INSIDE] - steps[BEGIN]).max().clip(0)
        after = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], -np.inf)
        return np.all([scores[:, OUTSIDE] - scores[:, tag] >= enter[tag] + np.maximum(leave[tag], split[tag] + after)
                       for tag in (BEGIN, INSIDE)], axis=0)

    def _best_tags(self, scores: np.ndarray) -> np.ndarray:
        best, origin = scores[0].copy(), np.zeros((len(scores), 3), np.int64)
        best[INSIDE] = -np.inf
        steps = self.steps.copy()
        steps[OUTSIDE, INSIDE] = -np.inf
        for t in range(1, len(scores)):
            options = best[:, None] + steps
            origin[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = origin[t, tags[t]]
        return tags


def labelled_chains(text: str | None, context: int = CONTEXT) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training pairs from one text: the words around each notable one, tagged by the patterns."""
    words = chain(text or "")
    if not len(words.places):
        return []
    starts, ends = words.places.T
    inside, notable = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    for marked, spans in ((inside, value_spans(text)), (notable, [m.span() for m in _NOTABLE.finditer(text)])):
        for start, end in spans:
            marked |= (starts < end) & (ends > start)
    tags = np.where(inside, np.where(np.concatenate([[False], inside[:-1]]), INSIDE, BEGIN), OUTSIDE)
    out = []
    for i, centre in enumerate(np.flatnonzero(notable)[:TRAINING_PLACES]):
        part = slice(max(0, centre - context), centre + context + 1)
        rows = words.rows[part].copy()
        rows[:, -5] *= i % 2
        rows[:, _KEYS + 1:len(SHAPES)] *= i // 2 % 2
        out.append((rows, tags[part]))
    return out


def train_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field on at most ``2 * most`` documents chosen by a hash of their ids.

    Half of them hold a named or hexadecimal secret, half hold other notable
    words: names of secrets, or mixtures of letters and digits.  Of each document
    at most ``TRAINING_PLACES`` such words and their surroundings are used.
    """
    text = F.col(text_col)
    secret = text.rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|[0-9a-f]{24}")
    notable = f"(?i){_MIXED.pattern}|{_NAME}"
    mixed = stored(docs.where(text.rlike(notable)).select(F.col(id_col).alias("id"), secret.alias("secret")), "mixed")
    chosen = [mixed.where(F.col("secret") == side).orderBy(F.xxhash64("id"), "id").limit(most).select(F.col("id").alias(id_col))
              for side in (True, False)]
    around = F.regexp_extract_all(text, F.lit(rf"(?is).{{0,200}}(?:{_MIXED.pattern}|{_NAME}).{{0,200}}"), F.lit(0))
    samples = (docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col, "left_semi")
               .orderBy(id_col).select(F.concat_ws("\n", F.slice(around, 1, TRAINING_PLACES))))
    return Field.fit([pair for row in samples.collect() for pair in labelled_chains(row[0])])


def tagged_spans(text: str, field: Field) -> list[tuple[int, int]]:
    """(start, end) of the secrets that the field finds in the whole text, without surrounding marks."""
    words, spans = chain(text), []
    tags = field.decode(words.rows)
    for at in np.flatnonzero(tags == BEGIN).tolist():
        end = at
        while end + 1 < len(tags) and tags[end + 1] == INSIDE:
            end += 1
        left, right = int(words.places[at, 0]), int(words.places[end, 1])
        core = text[left:right]
        left += len(core) - len(core.lstrip("\"'`([{<,;:"))
        spans.append((left, left + len(text[left:right].rstrip("\"'`)]}>,;:.#*$%&|"))))
    return spans


def secret_spans(text: str | None, field: Field) -> tuple[list, list]:
    """(pattern spans, all spans) as (start, kind, end); tagged spans that touch a pattern's are left out."""
    text = text or ""
    base = pattern_spans(text)
    more = [(a, "tagged", b) for a, b in tagged_spans(text, field)
            if a < b and not any(a < end and start < b for start, _, end in base)]
    return base, sorted(base + more, key=lambda s: s[0]) if more else base


def find_secrets(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, a count per pattern, ``base`` and ``spans`` (``kind:start:end``, comma-joined).

    Places are code points, ends exclusive.  NULL and empty texts have no spans.
    """
    def scan(text):
        base, spans = secret_spans(text, field)
        kinds = [kind for _, kind, _ in base]
        shown = [",".join(f"{kind}:{start}:{end}" for start, kind, end in part) for part in (base, spans)]
        yield (*[kinds.count(kind) for kind, *_ in PATTERNS], *shown)

    added = {f"n_{kind}": "long" for kind, *_ in PATTERNS} | {"base": "string", "spans": "string"}
    return map_rows(docs, {id_col: id_col}, [F.col(text_col)], added, scan)
