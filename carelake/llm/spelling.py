"""Spelling variants: rare words one letter away from a much more frequent one.

Two words are near when one inserted, deleted or replaced letter turns one into the other. For each
word all its deletions and replacements are generated as hashes and looked up in Bloom filters of
the vocabulary, one for each word length. Only edits that a filter lets pass are spelled out and
joined with the vocabulary, which removes the false ones. An insertion is a deletion seen from the
other word, and a replacement is tried only towards the later letter, so each pair is found once.

Filters have a bounded size. A vocabulary that outgrows it is looked up in several passes, each with
the filters of one part of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import bloom
from carelake.llm.url_filter import LOWER, UPPER
from carelake.llm.wordhash import mix
from carelake.sources.storage import Scratch

#: Letters of the words, A-Z lower-cased, in code-point order.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]

LEAST_LETTERS = 7
LEAST_COUNT = 2

#: A word's form occurs at least so many times as often.
DOMINANCE = 10

#: Words whose filters are broadcast together.
PASS_WORDS = 8_000_000

#: Doublings that follow forms to the last: frequency grows tenfold with each form, so no chain of
#: them has more than 19.
FOLLOWS = 5

_CODES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 << 20)) | np.uint64(1)


def _places(n: int) -> np.ndarray:
    """A random odd factor for each place in a word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n: words of enough letters and occurrences over all texts.

    Words are runs of letters. In one of 31 runs, by a checksum of document and word, a letter is
    dropped, which supplies known misspellings at an even rate.
    """
    run = F.explode(F.regexp_extract_all(
        F.col("text"), F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}+"), F.lit(0)))
    sum_of = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
    at = (F.col("h") % F.char_length("run")).cast("int")
    dropped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return (docs.select("doc_id", run.alias("run"))
            .select("doc_id", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER))
                    .otherwise(F.col("run")).alias("run"))
            .select("run", sum_of.alias("h"))
            .select(F.when(F.col("h") % 31 == 0, dropped).otherwise(F.col("run")).alias("word"))
            .where(F.char_length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT))


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of one length together, with their letters as a table of numbers."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        own = [words[i] for i in np.flatnonzero(lengths == length)]
        yield own, np.frombuffer("".join(own).encode("latin-1"), np.uint8).reshape(-1, length)


def _key(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of words of a length from the sums of their letters' codes."""
    return mix(sums + np.uint64(length))


def word_keys(words: DataFrame) -> DataFrame:
    """length and key (a hash) of every word."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word").to_pylist()):
                length = letters.shape[1]
                keys = _key((_CODES[letters] * _places(length)).sum(1), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64))],
                    ["length", "key"])

    return words.select("word").mapInArrow(read, "length int, key long")


class Filters:
    """Bloom filters by word length for the words whose hash falls into one part of several."""

    def __init__(self, shards: dict[int, np.ndarray], part: int, parts: int):
        self._shards, self._part, self._parts = shards, np.uint64(part), np.uint64(parts)

    def hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Which words of a length may be in the vocabulary."""
        if length not in self._shards:
            return np.zeros(sums.shape, bool)
        keys = _key(sums.ravel(), length)
        found = bloom.holds(self._shards[length], keys)
        if self._parts > 1:
            found &= (keys >> np.uint64(32)) % self._parts == self._part
        return found.reshape(sums.shape)


def near_candidates(words: list[str], filters: Filters) -> Iterator[tuple[str, str]]:
    """Each word with its deletions and later replacements that the filters let pass."""
    later = np.array(LETTERS, np.uint8)
    for own, letters in _by_length(words):
        size, places = letters.shape[1], _places(letters.shape[1])
        codes = _CODES[letters]
        whole = codes * places
        ahead = np.cumsum(whole, 1) - whole
        moved = codes[:, 1:] * places[:-1]
        behind = np.zeros_like(codes)
        behind[:, :-1] = np.cumsum(moved[:, ::-1], 1)[:, ::-1]
        found = filters.hold(ahead + behind, size - 1)
        found[:, :-1] &= letters[:, :-1] != letters[:, 1:]  # of equal letters the last goes
        for i, at in zip(*(x.tolist() for x in np.nonzero(found))):
            yield own[i], own[i][:at] + own[i][at + 1:]
        total = whole.sum(1)
        for at in range(size):
            changed = (total - whole[:, at])[:, None] + _CODES[later] * places[at]
            found = filters.hold(changed, size) & (later > letters[:, at, None])
            for i, to in zip(*(x.tolist() for x in np.nonzero(found))):
                yield own[i], own[i][:at] + chr(later[to]) + own[i][at + 1:]


def near_pairs(words: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """word, n, other and other_n for every two near words, once in each direction.

    `words` has word and n, each word once.
    """
    spark = words.sparkSession
    keys = Scratch(spark).keep(word_keys(words), "keys")
    lengths = [r["length"] for r in keys.select("length").distinct().collect()]
    parts = max(1, -(-keys.count() // pass_words))
    candidates = None
    for part in range(parts):
        own = keys.where(F.shiftrightunsigned("key", 32) % parts == part)
        sent = spark.sparkContext.broadcast(Filters(
            {n: bloom.build(own.where(F.col("length") == n), "key") for n in lengths}, part, parts))

        def probe(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = dict(zip(*(batch.column(c).to_pylist() for c in ("word", "n"))))
                found = list(near_candidates(list(counts), sent.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in found], pa.string()),
                     pa.array([counts[w] for w, _ in found], pa.int64()),
                     pa.array([o for _, o in found], pa.string())], ["word", "n", "other"])

        probed = words.select("word", "n").mapInArrow(probe, "word string, n long, other string")
        candidates = probed if candidates is None else candidates.unionByName(probed)
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = Scratch(spark).keep(candidates.join(known, "other"), "pairs")
    return pairs.unionByName(pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
        F.col("n").alias("other_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last of the forms that lead on from each word (word, form)."""
    scratch = Scratch(forms.sparkSession)
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots_0")
    for turn in range(1, FOLLOWS + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"))
        roots = scratch.keep(roots, f"roots_{turn}")
    return roots


def group_variants(docs: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of the vocabulary.

    form is the most frequent near word (of equal ones the first in code-point order) where it
    occurs ten times as often as the word or more, else NULL; root follows forms to the last and is
    the word itself where there is none. NULL texts have no words.
    """
    scratch = Scratch(docs.sparkSession)
    words = scratch.keep(vocabulary(docs), "words")
    nearest = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top"))
    dominant = -F.col("top.n") >= DOMINANCE * F.col("n")
    listed = scratch.keep(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("top.word")).alias("form"),
        F.when(dominant, -F.col("top.n")).alias("form_n")), "listed")
    roots = follow_forms(listed.where("form is not null"))
    return listed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
