"""Benchmark decontamination: find passages of test items inside whole training documents.

Words are runs of letters and digits with A-Z lower-cased. A test item is cut into all its windows
of ten successive words (an item of fewer words is one window). Hashes of these windows, and of
the words that begin them, are constants of the plan: they grow with the benchmark alone, never
with the documents. Every position of a document whose word may begin a window is hashed and
looked up; each hit is then verified by comparing its words, and all words inside verified
occurrences are marked. Everything runs as built-in expressions in one scan of the documents; only
hits are shuffled, so a passage that many documents share costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import keep_columns
from carelake.llm.url_filter import LOWER, UPPER
from carelake.sources.storage import Scratch

WINDOW = 10

#: Everything that separates words: ASCII signs, blanks and control characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Windows that one pass over the documents looks for; a larger benchmark takes several passes.
PASS_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    lowered = F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(
        F.lower(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: item_id, size and the window's words joined by blanks."""
    size = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    return (benchmark.select(F.col("item_id"), words(F.col("text")).alias("w"))
            .where(F.size("w") > 0)
            .select("item_id", size.alias("size"), "w", F.explode(starts).alias("at"))
            .select("item_id", "size", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ")
                    .alias("window"))
            .distinct())


def _hits(w: Column, size: int, first: list[int], hashes: list[int]) -> Column:
    """Start, size and words of every window of a document that may be one of the items'."""
    window = lambda at: F.slice(w, at, size)
    starts = F.filter(F.transform(w, lambda x, i: F.when(F.xxhash64(x).isin(first), i + 1)),
                      lambda at: at <= F.size(w) - size + 1)
    near = F.filter(starts, lambda at: F.xxhash64(window(at)).isin(hashes))
    return F.transform(near, lambda at: F.struct(
        at.alias("at"), F.lit(size).alias("size"), F.array_join(window(at), " ").alias("window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       columns: list[str] | None = None,
                       pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """All rows of `docs` with n_words, hit_words and item_ids added.

    The other columns stay, or only those of `columns`, which spares writing the texts. Columns of
    the added names are replaced.

    hit_words holds the numbers (from 1) of the words inside verified occurrences, item_ids the
    items whose windows occur, both sorted and distinct. NULL texts have no words, items without
    words match nothing, and an item's NULL id isn't listed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    windows = scratch.keep(item_windows(benchmark, window), "windows")
    parts = -(-windows.count() // pass_windows)
    base = docs.drop(*ADDED)
    columns = columns or base.columns
    if parts > 1:  # each pass must see the same rows under the same numbers
        base = scratch.keep(base.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = [scratch.keep(_scan(base, own, columns if not part else []), f"hits_{part}")
             for part, own in enumerate(_parts(windows, parts))]
    return _verified(found, windows, columns)


#: Columns that `find_contamination` adds.
ADDED = ["n_words", "hit_words", "item_ids"]


def _parts(windows: DataFrame, parts: int) -> list[DataFrame]:
    """The windows in parts of about equal size; one part without any for an empty benchmark."""
    return [windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, parts))) == part)
            for part in range(max(1, parts))]


def _scan(base: DataFrame, windows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with their number of words and possible hits of these windows in `_hits`."""
    rows = windows.select("size", F.xxhash64(F.split("window", " ")).alias("whole"), F.xxhash64(
        F.element_at(F.split("window", " "), 1)).alias("first")).collect()
    known = {n: (sorted({r["first"] for r in rows if r["size"] == n}),
                 sorted({r["whole"] for r in rows if r["size"] == n}))
             for n in sorted({r["size"] for r in rows})}
    hits = [_hits(F.col("_w"), n, *known[n]) for n in known]
    none = F.array().cast("array<struct<at:int,size:int,window:string>>")
    row = F.col("_row") if "_row" in base.columns else F.monotonically_increasing_id()
    return base.withColumn("_w", words(F.col("text"))).select(
        *columns, row.alias("_row"), F.size("_w").cast("long").alias("n_words"),
        (F.concat(*hits) if hits else none).alias("_hits"))


def _verified(scanned: list[DataFrame], windows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the possible hits of all passes by what a comparison of the words confirms."""
    hits = reduce(DataFrame.union, [
        s.where(F.size("_hits") > 0).select("_row", F.explode("_hits").alias("h")) for s in scanned])
    found = hits.select("_row", "h.*").join(windows, ["size", "window"])
    marked = found.groupBy("_row").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("at", F.col("at") + F.col("size") - 1))))).alias("hit_words"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return scanned[0].join(marked, "_row", "left").select(
        *columns, "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every document."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark, columns=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns unchanged."""
    return keep_columns(docs, ADDED, lambda own: find_contamination(own, benchmark)
                        .where(F.size("hit_words") == 0))
