"""Near-duplicate documents: an exact Jaccard join of word shingles through signature trees.

Two documents link when their sets of five-word shingles overlap by four fifths of their union or
more. Documents with equal sets are reduced to one first, so copies cost nothing further. Groups of
documents that could link are then formed from minimum hashes (a linking pair is apart in all of
them with a probability below one in a billion), and every group is joined exactly.

The join sorts a group into a signature tree: a leaf is a document with a bitmap of its shingles,
and a node holds the combined bitmap and the range of sizes of the documents below. Two trees are
descended together, and a pair of nodes is dropped when the largest overlap that its bitmaps and
sizes allow is too small. Pairs that earlier links already connect are skipped, so a large group of
near copies needs little more than one comparison for each document.

A group too large for one task is dealt out to blocks at random, twice, which connects nearly all of
a group of near copies; what is left over then meets every block of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.wordhash import mix, shingle_set, word_hashes
from carelake.operators.graph import connected_components
from carelake.sources.storage import Scratch

#: A link needs OVERLAP hundredths of the union.
OVERLAP = 80
SHINGLE_WORDS = 5

#: Minimum hashes are compared in bands of ROWS: at the least overlap, a pair shares one of the
#: bands unless (1 - 0.8 ** 4) ** 40 strikes, 7e-10.
BANDS, ROWS = 40, 4

#: Shingles of the documents that one task joins at a time, and children of a tree node.
BLOCK_SHINGLES = 4_000_000
FANOUT = 8

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of minimum hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        part = np.multiply.outer(_FACTORS, shingles[at:at + 1024]).min(1)
        np.minimum(least, part, out=least)
    bands = mix(least).reshape(BANDS, ROWS)
    return mix((bands * _FACTORS[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that equal sets share, and the band keys of every row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, keys = [], [], [], []
            for words in word_hashes(batch.column("text").to_pylist()):
                own = shingle_set(words, SHINGLE_WORDS)
                sizes.append(len(own))
                a.append(own.sum(dtype=np.uint64))
                b.append(mix(own).sum(dtype=np.uint64))
                keys.append(_bands(own) if len(own) else np.zeros(BANDS, np.uint64))
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


class SignatureTree:
    """Documents in order of size, with combined bitmaps and sizes for each run of them."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        width = 1 << int(np.clip(np.ceil(np.log2(16 * sizes.max())), 10, 17))
        maps = np.zeros((len(sets), width // 64), np.uint64)
        for row, own in zip(maps, sets):
            bits = np.zeros(width, bool)
            bits[own & np.uint64(width - 1)] = True
            row[:] = np.packbits(bits).view(np.uint64)
        # excess: shingles of a document beyond the bits that they set
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(1))]
        while len(self.levels[-1][0]) > FANOUT:
            maps, low, high, excess = self.levels[-1]
            cuts = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts),
                                np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                                np.maximum.reduceat(excess, cuts)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a pair of documents that links."""
        maps, low, high, excess = self.levels[level]
        fit = (100 * high[a] >= OVERLAP * low[b]) & (100 * high[b] >= OVERLAP * low[a])
        a, b = a[fit], b[fit]
        most = np.bitwise_count(maps[a] & maps[b]).sum(1) + np.minimum(excess[a], excess[b])
        fit[fit] = most * (100 + OVERLAP) >= OVERLAP * (low[a] + low[b])
        return fit

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of documents that may link, by descending the tree against itself."""
        a, b = np.triu_indices(len(self.levels[-1][0]))
        queue = [(len(self.levels) - 1, a, b)]
        step = max(64, (1 << 21) // self.levels[0][0].shape[1])
        while queue:
            level, a, b = queue.pop()
            if len(a) > step:
                queue.append((level, a[step:], b[step:]))
                a, b = a[:step], b[:step]
            fit = self._possible(level, a, b)
            a, b = a[fit], b[fit]
            if not level:
                yield a[a < b], b[a < b]
            elif len(a):
                below = len(self.levels[level - 1][0])
                i, j = (x.ravel() for x in np.divmod(np.arange(FANOUT ** 2), FANOUT))
                a = (a[:, None] * FANOUT + i).ravel()
                b = (b[:, None] * FANOUT + j).ravel()
                real = (a <= b) & (b < below)
                queue.append((level - 1, a[real], b[real]))


def join_block(ids: np.ndarray, groups: np.ndarray,
               sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all documents of a block that link, directly or through others.

    `groups` are equal for documents that are known to be connected already.
    """
    _, first = np.unique(ids, return_index=True)
    order = sorted(first.tolist(), key=lambda i: (len(sets[i]), sets[i][0]))
    sets, ids = [sets[i] for i in order], ids[order]
    roots, links = np.unique(groups[order], return_inverse=True)[1], []
    if not roots.any():
        return links
    for a, b in SignatureTree(sets).pairs():
        while len(a):
            open_pairs = roots[a] != roots[b]
            a, b = a[open_pairs], b[open_pairs]
            for at, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
                shared = _overlap(sets[i], sets[j])
                if 100 * shared >= OVERLAP * (len(sets[i]) + len(sets[j]) - shared):
                    links.append((int(ids[i]), int(ids[j])))
                    roots[roots == roots[j]] = roots[i]
                    a, b = a[at + 1:], b[at + 1:]
                    break
            else:
                break
        if not (roots != roots[0]).any():
            break
    return links


def _join(dealt: DataFrame) -> DataFrame:
    """Links within each block; `dealt` has block, doc_id, known (its group so far) and text."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def links() -> pa.RecordBatch:
            ids, known, sets = zip(*held)
            found = join_block(np.array(ids), np.array(known), list(sets)) if held[1:] else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for block, doc_id, known, words in zip(*columns[:3], word_hashes(columns[3])):
                if held and block != current:
                    yield links()
                    held = []
                current = block
                held.append((doc_id, known, shingle_set(words, SHINGLE_WORDS)))
        if held:
            yield links()

    return (dealt.select("block", "doc_id", "known", "text").repartition("block")
            .sortWithinPartitions("block").mapInArrow(join, "src long, dst long"))


def _block(*parts: Column | str) -> Column:
    """A number for a block of documents (a 64-bit hash of what names it)."""
    return F.xxhash64(*parts)


def _candidates(prints: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """One document for each set, and those of them that may link, with their cell."""
    same = scratch.keep(prints.where("n_shingles > 0 and doc_id is not null")
                        .groupBy("n_shingles", "sum_a", "sum_b")
                        .agg(F.min("doc_id").alias("first")), "same")
    keys = (same.select(F.col("first").alias("doc_id")).join(prints, "doc_id")
            .select("doc_id", F.explode("bands").alias("band")).distinct())
    hubs = keys.groupBy("band").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("_last"))
    edges = (keys.join(hubs.where("dst < _last").drop("_last"), "band")
             .select(F.col("doc_id").alias("src"), "dst").where("src != dst").distinct())
    edges = scratch.keep(edges, "candidates")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    cells = connected_components(nodes, edges).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cell"))
    return same, cells


def similar_links(docs: DataFrame, prints: DataFrame, scratch: Scratch) -> tuple[DataFrame, ...]:
    """(same, links): one document for each set, and links that connect all near-duplicates."""
    same, cells = _candidates(prints, scratch)
    sized = cells.join(same.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id")
    totals = sized.groupBy("cell").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    members = scratch.keep(texts.join(sized.join(totals, "cell"), "doc_id"), "members")
    links = scratch.keep(_join(members.select(
        _block("cell", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block"), "doc_id",
        F.col("doc_id").alias("known"), "text")), "links_0")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return same, links
    again = _join(_with_known(large, links).select(
        _block("cell", F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks")).alias("block"),
        "doc_id", "known", "text"))
    links = scratch.keep(links.union(again), "links_1")
    return same, links.union(_leftover_links(_with_known(large, links), scratch))


def _with_known(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the smallest document that the links so far connect them with."""
    nodes = members.select(F.col("doc_id").alias("node"))
    own = connected_components(nodes, links.join(
        nodes.withColumnRenamed("node", "src").distinct(), "src", "left_semi"))
    return members.join(own.select(F.col("node").alias("doc_id"),
                                   F.col("component").alias("known")), "doc_id")


def _leftover_links(large: DataFrame, scratch: Scratch) -> DataFrame:
    """Links of what isn't connected with most of its cell, looked for in the whole cell."""
    sizes = large.groupBy("cell", "known").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("n_shingles").alias("s"))
    main = sizes.groupBy("cell").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    rest = (sizes.join(main, "cell").where("known != main").groupBy("cell", "main")
            .agg(F.ceil(F.sum("s") / BLOCK_SHINGLES).cast("int").alias("parts")))
    dealt = large.join(rest, "cell")
    part, block = F.pmod(F.xxhash64("doc_id"), "parts"), F.pmod(F.xxhash64("doc_id"), "blocks")
    span = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    probes = dealt.where("known != main").select("*", part.alias("p"), span("blocks").alias("b"))
    others = dealt.select("*", span("parts").alias("p"), block.alias("b"))
    return scratch.keep(_join(probes.unionByName(others).select(
        _block("cell", "p", "b").alias("block"), "doc_id", "known", "text")), "links_2")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    component_id is the smallest doc_id that links reach, the document's own included. A text of
    fewer than five words is one shingle as a whole; NULL texts and those without words have none
    and link with nothing. Rows that repeat an id count as one document; a NULL id links nothing.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.keep(fingerprints(docs), "prints")
    same, links = similar_links(docs, prints, scratch)
    groups = connected_components(same.select(F.col("first").alias("node")), links)
    named = scratch.keep(same.join(groups, same["first"] == groups["node"])
                         .select("n_shingles", "sum_a", "sum_b", "component"), "named")
    return prints.join(named, ["n_shingles", "sum_a", "sum_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id; all columns stay.

    Each row counts for itself, so of copies that repeat an id one stays, and a row whose id also
    names another text stays if its own text is unique. Rows without words all stay.
    """
    row = "_row"
    while row in docs.columns:
        row = f"_{row}"
    rows = Scratch(docs.sparkSession).keep(
        docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    texts = rows.select(F.col(row).alias("doc_id"), "text")
    groups = near_duplicate_groups(texts).select(F.col("doc_id").alias(row), "component_id")
    first = (rows.select(row, "doc_id").join(groups, row).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
             .select(F.col(f"first.{row}").alias(row)))
    return rows.join(first, row, "left_semi").select(*docs.columns)
