"""Remove passages that recur across a corpus, wherever they start.

A passage recurs when a window of ``WINDOW_WORDS`` consecutive words also starts
somewhere else.  Hashing every window of every document and shuffling the lot
would move several times the corpus, so the search narrows in steps:

1. Each window names one short phrase inside it, the one with the smallest hash.
   Equal windows name equal phrases, and neighbours mostly share theirs, so
   about one phrase in fifteen words is counted.
2. Phrases are counted over the corpus by their hashes.  Those found only once
   are announced to the document shard that holds them; all others recur.  Every
   shard compiles its recurring phrases into an Aho-Corasick automaton and
   streams its documents through it.
3. Only windows around a located phrase are hashed and counted over the corpus.
   Those found only once are announced to their shard as well, which then cuts
   all the others.

What occurs once names its only place, so neither count needs a join, and a
passage that half of the corpus shares costs no task more than another.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import ARROW_TYPES, covered, map_rows, spaced_words, window_hashes
from tidemark.sources.storage import stored

WINDOW_WORDS = 35
PHRASE_WORDS = 8
#: Text bytes of the documents that share one automaton.
SHARD_BYTES = 4_000_000
#: Shards per task. The session's number of shuffle partitions is the least number of tasks.
TASK_SHARDS = 8
_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Smallest or largest value of every run of ``size`` values, by doubling the run."""
    done, out = 1, values
    while 2 * done <= size:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[: len(out) - (size - done)], out[size - done:]) if size > done else out


def _phrase_hashes(words: bytes, window: int, phrase: int):
    """(phrase hashes, smallest of each window, word starts, word ends); no hashes for a text below one window."""
    hashes, starts, ends = window_hashes(words, phrase)
    span = window - phrase + 1
    if len(starts) < window:
        return hashes[:0], hashes[:0], starts, ends
    return hashes, _sliding(hashes, span, np.minimum), starts, ends


def named_phrases(words: bytes, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS):
    """(hashes, first bytes, end bytes) of the phrases that the windows of a space-joined text name, one entry per place."""
    hashes, least, starts, ends = _phrase_hashes(words, window, phrase)
    if not len(hashes):
        return hashes.view(np.int64), starts[:0], ends[:0]
    pad = np.zeros(window - phrase, np.uint64)
    named = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), len(pad) + 1, np.maximum) == hashes)
    return hashes[named].view(np.int64), starts[named], ends[named + phrase - 1]


def suspect_windows(words: bytes, automaton, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS):
    """(first words, hashes) of the windows that name a phrase of the automaton."""
    hashes, least, starts, _ = _phrase_hashes(words, window, phrase)
    if not len(hashes) or not len(automaton):
        return hashes[:0].astype(np.int64), hashes[:0]
    found = [end - length for end, length in automaton.iter(f" {words.decode('latin-1')} ")]
    if not found:
        return hashes[:0].astype(np.int64), hashes[:0]
    located = np.full(len(hashes), _NONE)
    at = np.searchsorted(starts, np.array(found))
    located[at] = hashes[at]
    suspects = np.flatnonzero(_sliding(located, window - phrase + 1, np.minimum) == least)
    return suspects, window_hashes(words, window)[0][suspects]


def compile_phrases(phrases) -> ahocorasick.Automaton:
    """Automaton that yields (end, length of the phrase) for whole-word occurrences in a space-padded text."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", len(phrase) + 1)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def shard_suspects(texts: list[bytes], once: np.ndarray, window: int, phrase: int):
    """``suspect_windows`` of each text of a shard, given the hashes of phrases that occur only once."""
    once, recurring = np.sort(once), set()
    for words in texts:
        named, starts, ends = named_phrases(words, window, phrase)
        again = once[np.minimum(np.searchsorted(once, named), len(once) - 1)] != named if len(once) else named == named
        recurring.update(words[a:b].decode("latin-1") for a, b in zip(starts[again].tolist(), ends[again].tolist()))
    automaton = compile_phrases(sorted(recurring))
    return [suspect_windows(words, automaton, window, phrase) for words in texts]


def remove_recurring(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, with_text: bool = True) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed``, ``kept_sha256`` and, if asked for, ``kept_text``.

    Every word inside a recurring window goes; the kept words are joined by one
    space.  Windows are judged on the input.  NULL and empty texts have no
    words.  Repeated rows are separate documents, so each makes the other recur.
    Two different windows are confused with a chance of about one in 10**12 for
    a corpus of ten million suspect windows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    tasks = max(shards // TASK_SHARDS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
             .withColumn("shard", F.pmod("row", F.lit(shards)).cast("long")))
    by_shard = lambda table: table.repartition(tasks, "shard").groupBy("shard")
    named = map_rows(dealt, {"shard": "shard"}, [F.col("text")], {"phrases": "array<long>"},
                     lambda text: [(named_phrases(spaced_words(text), window, phrase)[0],)])
    once = stored(named.select("shard", F.explode("phrases").alias("value")).groupBy("value")
                  .agg(F.count("*").alias("n"), F.min("shard").alias("shard")).where("n = 1")
                  .select("shard", F.lit(None).cast("long").alias("row"), "value"), "phrases")

    def locate(key, phrases: pa.Table, texts: pa.Table) -> pa.Table:
        found = shard_suspects([spaced_words(t.as_py()) for t in texts["text"]], phrases["value"].to_numpy(), window, phrase)
        first, hashes = (np.concatenate([f[i] for f in found] or [np.zeros(0)]) for i in (0, 1))
        rows = np.repeat(texts["row"].to_numpy(), [len(f[0]) for f in found])
        return pa.table([pa.array(np.full(len(rows), key[0].as_py()), pa.int64()), pa.array(rows, pa.int64()),
                         pa.array(first.astype(np.int64)), pa.array(hashes.view(np.int64))],
                        names=["shard", "row", "first", "hash"])

    windows = (by_shard(once).cogroup(by_shard(dealt))
               .applyInArrow(locate, "shard long, row long, first long, hash long"))
    lone = (windows.groupBy("hash").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("shard", "row", "first")])
            .where("n = 1").select("shard", "row", F.col("first").alias("value")))

    def cut(key, notes: pa.Table, texts: pa.Table) -> pa.Table:
        lone_windows, lone_phrases = (notes.filter(f(notes["row"])) for f in (pc.is_valid, pc.is_null))
        spared: dict[int, list[int]] = {}
        for row, first in zip(lone_windows["row"].to_pylist(), lone_windows["value"].to_pylist()):
            spared.setdefault(row, []).append(first)
        words = [spaced_words(t.as_py()) for t in texts["text"]]
        columns: list[list] = [[], [], [], []]
        for row, text, (first, _) in zip(texts["row"].to_pylist(), words,
                                         shard_suspects(words, lone_phrases["value"].to_numpy(), window, phrase)):
            parts = text.split(b" ") if text else []
            gone = covered(np.setdiff1d(first, spared.get(row, [])), window, len(parts))
            left = b" ".join([parts[i] for i in np.flatnonzero(~gone).tolist()]) if gone.any() else text
            for column, value in zip(columns, (len(parts), int(gone.sum()), hashlib.sha256(left).hexdigest(),
                                               left.decode("utf-8", "surrogatepass") if with_text else None)):
                column.append(value)
        types = [ARROW_TYPES[t] for t in ("long", "long", "string", "string")]
        return pa.table([texts["id"], *[pa.array(c, t) for c, t in zip(columns, types)]],
                        names=[id_col, "n_words", "n_removed", "kept_sha256", "kept_text"])

    result = (by_shard(once.unionByName(lone)).cogroup(by_shard(dealt))
              .applyInArrow(cut, f"`{id_col}` {dealt.schema['id'].dataType.simpleString()}, n_words long, n_removed long, "
                                 "kept_sha256 string, kept_text string"))
    return result if with_text else result.drop("kept_text")
