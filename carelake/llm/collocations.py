"""Collocations: phrases of two to four words that occur together more than their parts explain.

Only the longest windows are counted: each word with the three that follow it in its piece of text,
padded where the piece ends. A rollup over the four columns sums them up to all shorter phrases and
to the words of each language, as every phrase begins exactly one window.

Most windows are unique and can't hold a frequent phrase. Passes before count runs of two, three and
four words by hash, each only where the shorter runs in it are frequent, and a window is cut before
the word that makes it too rare. The frequent runs are looked up in a Bloom filter of bounded size,
which may let a rare one pass but never drops a frequent one, so the counts of all frequent phrases
stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm import bloom
from carelake.llm.vocabulary import Words, byte_set, read_words, text_blocks
from carelake.llm.wordhash import mix
from carelake.sources.storage import Scratch

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST = 4
LEAST_COUNT = 30

#: A phrase goes when a longer one has this many hundredths of its occurrences.
COVERED = 80

#: Shares of a language's phrases that are ranked apart first.
SHARES = 64

BLANKS = byte_set(b" \t")
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")

#: Bytes of text that are counted together; Spark adds up what the blocks of a task found.
BLOCK_BYTES = 1 << 22

COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.DictionaryArray]]:
    """Words of blocks of texts, with the language of each word."""
    for table, texts in text_blocks(batches, BLOCK_BYTES):
        words = read_words(texts, BLANKS, BREAKS)
        langs = table.column("lang").combine_chunks().dictionary_encode()
        ids = np.repeat(langs.indices.to_numpy(), np.diff(words.bounds))
        yield words, pa.DictionaryArray.from_arrays(pa.array(ids), langs.dictionary)


def _runs(words: Words, langs: pa.DictionaryArray, longest: int) -> Iterator[np.ndarray]:
    """For 2 up to `longest` words: a hash of each word with the next ones and the language.

    It is 0 where the piece ends before.
    """
    code = lambda values: np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64,
                                      len(values))
    own = code(words.distinct)[words.ids]
    found = mix(own + code(langs.dictionary)[langs.indices.to_numpy()])
    ended = np.zeros(len(own), bool)
    for ahead in range(1, longest):
        ended = ended | np.roll(words.breaks, 1 - ahead)
        found = mix(found + np.roll(own, -ahead))
        yield np.where(ended, np.uint64(0), found)


def frequent_runs(texts: DataFrame, least: int, size: int,
                  shorter: np.ndarray | None = None) -> DataFrame:
    """Hashes of the runs of `size` words that may occur `least` times in a language.

    `shorter` is the filter of the frequent runs of one word less.
    """
    kept = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in _read(batches):
            *parts, runs = _runs(words, langs, size)
            if parts:
                known = bloom.holds(kept.value, parts[-1])
                runs = runs[known & np.roll(known, -1)]
            runs, counts = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)],
                                             ["run", "n"])

    return (texts.mapInArrow(count, "run long, n long").where("run != 0")
            .groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("run"))


def find_frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """One filter of the frequent runs of all sizes."""
    scratch, known, filled = Scratch(texts.sparkSession), None, None
    for size in range(2, LONGEST + 1):
        found = scratch.keep(frequent_runs(texts, least, size, filled), f"runs{size}")
        known = known.unionByName(found) if known else found
        filled = bloom.build(known, "run")
    return filled


def count_windows(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, the words of each window and their number; missing words are empty."""
    kept = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in _read(batches):
            columns, inside = [words.ids], np.ones(len(words.ids), bool)
            for ahead, runs in enumerate(_runs(words, langs, LONGEST), 1):
                inside = inside & (runs != 0) & bloom.holds(kept.value, runs)
                columns.append(np.where(inside, np.roll(words.ids, -ahead), -1))
            table = pa.table([langs.indices, *map(pa.array, columns)], ["lang", *COLUMNS])
            found = table.group_by(table.column_names, use_threads=False).aggregate(
                [([], "count_all")])
            listed = pa.concat_arrays([words.distinct, pa.array([""])])
            texts_of = [listed.take(pa.array(np.where(ids < 0, len(listed) - 1, ids)))
                        for ids in (found.column(c).to_numpy() for c in COLUMNS)]
            lang = langs.dictionary.take(found.column("lang").combine_chunks())
            yield pa.RecordBatch.from_arrays(
                [lang, *texts_of, found.column("count_all").combine_chunks()],
                ["lang", *COLUMNS, "n"])

    schema = ", ".join(f"{c} string" for c in ["lang", *COLUMNS])
    return (texts.mapInArrow(count, f"{schema}, n long")
            .groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n")))


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, size (words) and f (occurrences) of all phrases that occur `least` times.

    The phrase of size 0 counts all words of a language, however few.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = (count_windows(texts, find_frequent_runs(texts, least)).rollup("lang", *COLUMNS)
              .agg(F.sum("n").alias("f")))
    size = sum((F.col(c).isNotNull().cast("int") for c in COLUMNS), F.lit(0))
    last = F.coalesce(*reversed(COLUMNS), F.lit("-"))
    return (totals.where(F.col("lang").isNotNull() & (last != ""))
            .select("lang", F.concat_ws(" ", *COLUMNS).alias("phrase"), size.alias("size"), "f")
            .where((F.col("f") >= least) | (F.col("size") == 0)))


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _weakest_cuts(counts: DataFrame) -> DataFrame:
    """Phrases with the cut at which their parts explain them best."""
    cuts = (counts.where("size > 1")
            .select("lang", "phrase", "size", F.col("f").alias("a"),
                    F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"head": _part(F.lit(1), F.col("cut")),
                          "tail": _part(F.col("cut") + 1, F.col("size") - F.col("cut"))}))
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    return (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
            .groupBy("lang", "phrase", "size", "a")
            .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "size", "a", "best.l", "best.r", "best.score"))


def _covers(counts: DataFrame) -> DataFrame:
    """The largest count of a longer phrase around each phrase inside one."""
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _part(at, n))))
    return (counts.where("size > 2").select("lang", "f", F.explode(spans).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("f").alias("around")))


def mine_collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The `top` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    `docs` has lang (NULL is `und`) and text (NULL is empty). a, l and r count the phrase and its
    two parts, n all words of the language; score is a's share of the mean of l and r, in millionths,
    at the cut where it is least. Phrases inside a longer one that is nearly as frequent are left out.
    Equal scores rank by count, then by phrase.
    """
    counts = Scratch(docs.sparkSession).keep(count_phrases(docs, least), "phrases")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each share hold the best of all, so no task ranks all phrases of a language
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    rank = lambda *of: F.row_number().over(Window.partitionBy("lang", *of).orderBy(*order))
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (_weakest_cuts(counts).join(_covers(counts), ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))
            .withColumn("rank", rank(share)).where(F.col("rank") <= top)
            .withColumn("rank", rank()).where(F.col("rank") <= top)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
