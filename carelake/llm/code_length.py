"""Language-model scores by prediction by partial matching over a trie of byte contexts.

The model predicts every byte of a text, A-Z lower-cased, from the bytes before it. It learns how
often each byte followed each context of up to five bytes in the training texts. A byte that never
followed the longest context is predicted by the next shorter one, after an escape whose probability
is estimated from the number of different bytes seen (half a count for each), and the bytes that the
longer context would have predicted are excluded there. Below the empty context all bytes are
equally likely. A sign that no text holds ends every text, so that the probabilities of all texts
add up to one.

Nothing that grows with the corpus is broadcast or collected. Texts are read in blocks of a bounded
size. Each block counts its distinct words and contexts and sends them once to be priced, packed by
the word's hash or the two bytes before the predicted one. What the blocks say of one part meets in one
task, where it is merged one block after another; so a task holds the distinct words or contexts of
one part, however many blocks there are. The shorter contexts have at most 65,536 counts in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.vocabulary import LOWER, byte_set, read_words, text_blocks, utf8
from carelake.llm.wordhash import mix
from carelake.sources.storage import Scratch

#: Bytes of context. A byte and its context fill ORDER + 1 bytes of a 64-bit number.
ORDER = 5

#: Bytes of text in a block: more share the price of a context, fewer take less memory.
BLOCK_BYTES = 1 << 25

#: Bytes of text whose contexts are counted together, and looked up together.
COUNT_BYTES = 1 << 21
LOOKUP_BYTES = 1 << 22

#: Parts of the vocabulary, and of the trie by the two bytes before the predicted one.
PARTS = 1024

#: Parts of the trie that a block merges and hands on together.
PARTS_AT_ONCE = 64

#: Bits of a context with its next byte, and the part for each two bytes before the next one.
PART_BITS = 8 * (ORDER + 1)
PART_OF = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PARTS)).astype(np.int64)

#: Bytes of words or contexts that wait at least to be merged into a part.
MERGE_BYTES = 1 << 23

BLANKS = byte_set(b"\t\n\x0b\x0c\r ")

#: A byte that UTF-8 never uses. It ends a text and stands before it.
END = b"\xff"


def byte_contexts(text: bytes) -> np.ndarray:
    """Every byte of a text and its end, each with the ORDER bytes before it as one number."""
    data = np.frombuffer(END * ORDER + text.translate(LOWER) + END, np.uint8)
    size = len(data) - ORDER
    found = np.zeros(size, np.int64)
    for at in range(ORDER + 1):
        found = found << 8 | data[at:at + size]
    return found


def _portions(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """First and last + 1 of a few texts at a time; a longer text is a portion of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, len(texts)


def _merged(steps: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct steps in order, with the sums of their counts."""
    order = np.argsort(steps, kind="stable")
    steps = steps[order]
    first = np.flatnonzero(np.diff(steps, prepend=-1))
    return steps[first], np.add.reduceat(n[order], first) if len(first) else n


def count_words(texts: list[bytes], learn: np.ndarray) -> tuple[list, list, list]:
    """Parts, their distinct words and how often the texts to learn from have them, packed.

    The empty word stands for the end of a text.
    """
    words = read_words(texts, BLANKS)
    used = words.ids[np.repeat(learn, np.diff(words.bounds))]
    counts = np.append(np.bincount(used, minlength=len(words.distinct)), learn.sum())
    listed = words.distinct.cast(pa.binary()).to_pylist() + [b""]
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, listed), np.uint64, len(listed))
    parts, places = _by_order(codes % np.uint64(PARTS))
    return (parts, [b"\n".join([listed[i] for i in at.tolist()]) for at in places],
            [counts[at].tobytes() for at in places])


def count_contexts(texts: list[bytes], learn: np.ndarray) -> Iterator[tuple]:
    """The distinct contexts with their next byte, and how often the texts to learn from have them.

    Yields lists of parts, of their steps and of their counts, for a few parts at a time.
    """
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for first, last in _portions(texts, COUNT_BYTES):
        marked = np.concatenate([byte_contexts(t) << 1 | int(own)
                                 for t, own in zip(texts[first:last], learn[first:last])])
        marked |= PART_OF[marked >> 9 & 0xFFFF] << PART_BITS + 1
        marked.sort()
        at = np.flatnonzero(np.diff(marked, prepend=-1))
        n = np.diff(at, append=len(marked)).astype(np.int32)
        marked = marked[at]
        counts.append(n * (marked & 1).astype(np.int32))
        keys.append(marked >> 1)
    ends = np.arange(0, PARTS + 1, PARTS_AT_ONCE) << PART_BITS
    cuts = [np.searchsorted(own, ends) for own in keys]
    for i in range(len(ends) - 1):
        pick = lambda columns: np.concatenate([v[at[i]:at[i + 1]] for v, at in zip(columns, cuts)])
        merged, n = _merged(pick(keys), pick(counts).astype(np.int64))
        parts, first = np.unique(merged >> PART_BITS, return_index=True)
        if len(parts):
            merged &= (1 << PART_BITS) - 1
            yield parts.tolist(), np.split(merged, first[1:]), np.split(n, first[1:])


def _numbers(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(packed, kind)


def _words(packed: bytes) -> pa.Array:
    return pa.array(packed.split(b"\n"), pa.binary())


def _by_order(parts: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The parts that occur, and the places of each."""
    order = np.argsort(parts, kind="stable")
    found, first = np.unique(parts[order], return_index=True)
    return found.tolist(), np.split(order, first)[1:]


def read_blocks(docs: DataFrame) -> DataFrame:
    """The texts of each block, packed, and its distinct words and contexts.

    `docs` has doc_id, learn (whether the text is for training) and text. A row holds either all texts
    of a block or one part of its words or contexts (`steps`) with their numbers in training texts
    (`counts`).
    """
    schema = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("part", pa.int64()),
                        ("words", pa.binary()), ("steps", pa.binary()), ("counts", pa.binary())])

    def rows(block: int, **columns: list) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns["block"] = [block] * size
        return pa.RecordBatch.from_pydict(
            {f.name: columns.get(f.name, [None] * size) for f in schema}, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for block, (table, texts) in enumerate(text_blocks(batches, BLOCK_BYTES), task):
            learn = table.column("learn").to_numpy()
            yield rows(block, texts=[_pack_table(table)])

            parts, words, counts = count_words(texts, learn)
            yield rows(block, part=parts, words=words, counts=counts)
            del words, counts
            for parts, steps, counts in count_contexts(texts, learn):
                yield rows(block, part=parts, steps=[v.tobytes() for v in steps],
                           counts=[v.tobytes() for v in counts])

    return docs.select("doc_id", "learn", "text").mapInArrow(
        read, "block long, texts binary, part long, words binary, steps binary, counts binary")


def _pack_table(table: pa.Table) -> bytes:
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return packed.getvalue().to_pybytes()


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each part in turn, where the first column is the part and rows are sorted by it."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, lambda row: row[0])


def _merge_steps(packed: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    steps, counts = (np.concatenate([_numbers(v) for v in column]) for column in zip(*packed))
    return tuple(column.tobytes() for column in _merged(steps, counts))


def _merge_words(packed: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    table = pa.table({"word": pa.concat_arrays([_words(words) for words, _ in packed]),
                      "n": np.concatenate([_numbers(counts) for _, counts in packed])})
    sums = table.group_by("word", use_threads=False).aggregate([("n", "sum")])
    return b"\n".join(sums.column("word").to_pylist()), sums.column("n_sum").to_numpy().tobytes()


def merge_parts(listed: DataFrame, key: str, merged: Callable,
                merge_bytes: int = MERGE_BYTES) -> DataFrame:
    """part, `key` (words or steps) and counts: each part once, from those of all blocks."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_part(batches):
            held, size = [], 0
            for _, keys, counts in rows:
                held.append((keys, counts))
                size += len(keys)
                if size > max(merge_bytes, 2 * len(held[0][0])):
                    held = [merged(held)]
                    size = len(held[0][0])
            keys, counts = merged(held)
            yield pa.RecordBatch.from_pydict({"part": [part], key: [keys], "counts": [counts]})

    return (listed.select("part", key, "counts").repartition("part").sortWithinPartitions("part")
            .mapInArrow(merge, f"part long, {key} binary, counts binary"))


def answer_blocks(merged: DataFrame, listed: DataFrame, key: str, reader: Callable) -> DataFrame:
    """of_block, `key` and found: a number for each word or context that a block has, packed.

    `reader` takes a merged part and returns the function that looks up the numbers.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_part(batches):
            _, _, keys, counts = next(rows)
            look_up = reader(keys, counts)
            for _, block, wanted, _ in rows:
                yield pa.RecordBatch.from_pydict({"of_block": [block], key: [wanted],
                                                  "found": [look_up(wanted).tobytes()]})

    # a merged part has no block, so it comes before the blocks that ask for its numbers
    return (merged.select("part", F.lit(None).cast("long").alias("block"), key, "counts")
            .unionByName(listed.select("part", "block", key), allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", "block")
            .mapInArrow(answer, f"of_block long, {key} binary, found binary"))


def word_counts(words: bytes, counts: bytes) -> Callable[[bytes], np.ndarray]:
    """Looks up how often words occur in training texts."""
    known, n = _words(words), _numbers(counts)
    return lambda wanted: n[pc.index_in(_words(wanted), value_set=known).to_numpy()]


class Level(NamedTuple):
    """Contexts of one length with their next byte, in order: counts of both and log10 prices."""

    steps: np.ndarray
    n: np.ndarray
    total: np.ndarray  # of the context
    kinds: np.ndarray  # different bytes seen after the context
    price: np.ndarray


def price_level(order: int, steps: np.ndarray, n: np.ndarray, shorter: Level | None) -> Level:
    """Prices for contexts of `order` bytes; `shorter` has those for contexts of one byte less."""
    context = np.cumsum(np.diff(steps >> 8, prepend=-1) != 0) - 1
    sums = lambda values: np.bincount(context, values)[context] if len(steps) else np.zeros(0)
    seen, total, kinds = n > 0, sums(n), sums(n > 0)
    with np.errstate(divide="ignore", invalid="ignore"):  # where np.where takes the other value
        if shorter is None:
            below, escaped = -np.log10(256), -np.log10(256 - kinds)
        else:
            at = np.searchsorted(shorter.steps, steps & (1 << 8 * order) - 1)
            _, short_n, short_total, short_kinds, below = (column[at] for column in shorter)
            left, kinds_left = short_total - sums(seen * short_n), short_kinds - kinds
            # the shorter context's price without its own escape, which the exclusion changes
            beyond = below - np.log10(short_kinds / 2 / short_total)
            escaped = np.where(short_n > 0, np.log10((short_n - 0.5) / left), np.where(
                kinds_left > 0, beyond + np.log10(kinds_left / 2 / left), beyond))
        price = np.where(seen, np.log10((n - 0.5) / total), np.where(
            total > 0, np.log10(kinds / 2 / total) + escaped, below))
    return Level(steps, n, total, kinds, price)


def price_short(trie: DataFrame) -> Level:
    """Prices for contexts of one byte, from the at most 65,536 sums of a merged trie."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16)
        for batch in batches:
            for steps, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums += np.bincount(_numbers(steps) & 0xFFFF, _numbers(counts), 1 << 16)
        own = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"step": own, "n": sums[own].astype(np.int64)})

    rows = (trie.select("steps", "counts").mapInArrow(shorten, "step long, n long")
            .groupBy("step").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(1 << 16, np.int64)
    n[rows.column("step").to_numpy()] = rows.column("n").to_numpy()
    single = price_level(0, np.arange(256), n.reshape(256, 256).sum(0), None)
    return price_level(1, np.arange(1 << 16), n, single)


def count_all(known: DataFrame) -> tuple[int, int]:
    """All words of the training texts, and the different ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [_numbers(v) for v in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_pydict({"words": [int(v.sum()) for v in n],
                                              "kinds": [int((v > 0).sum()) for v in n]})

    sums = known.select("counts").mapInArrow(count, "words long, kinds long").agg(
        F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0)))
    return tuple(sums.first())


def context_prices(short: Level) -> Callable:
    """Reads a part of the trie, to look up the log10 probability of bytes after their contexts."""
    def read(steps: bytes, counts: bytes) -> Callable[[bytes], np.ndarray]:
        steps, n, level = _numbers(steps), _numbers(counts), short
        for order in range(2, ORDER + 1):
            level = price_level(order, *_merged(steps & (1 << 8 * order + 8) - 1, n), level)
        return lambda wanted: level.price[np.searchsorted(steps, _numbers(wanted))]

    return read


def _add_up(texts: pa.Table, answers: pa.Table, train_tokens: int, distinct_words: int) -> pa.Table:
    """The scores of one block's texts from the numbers of its words and contexts."""
    texts = pa.ipc.open_stream(texts.column("texts")[0].as_py()).read_all()
    values = utf8(texts.column("text").combine_chunks())
    packed = answers.filter(pc.is_valid(answers.column("steps")))
    keys = pa.array(np.concatenate([_numbers(v) for v in packed.column("steps").to_pylist()]))
    cost = np.concatenate([_numbers(v, float) for v in packed.column("found").to_pylist()])
    score = np.zeros(len(values))
    for first, last in _portions(values, LOOKUP_BYTES):
        steps = [byte_contexts(t) for t in values[first:last]]
        found = pc.index_in(pa.array(np.concatenate(steps)), value_set=keys).to_numpy()
        score[first:last] = np.add.reduceat(cost[found], np.cumsum([0, *map(len, steps[:-1])]))

    words = read_words(values, BLANKS)
    packed = answers.filter(pc.is_valid(answers.column("words")))
    listed = pa.concat_arrays([_words(v) for v in packed.column("words").to_pylist()])
    n = np.concatenate([_numbers(v) for v in packed.column("found").to_pylist()])
    place = pc.index_in(words.distinct.cast(pa.binary()), value_set=listed).to_numpy()[words.ids]
    end = pc.index(listed, b"").as_py()

    def total(column: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(column[place])))[words.bounds]
        return np.diff(sums) + column[end]

    return pa.table({
        "doc_id": texts.column("doc_id"), "learn": texts.column("learn"),
        "n_tokens": np.diff(words.bounds) + 1, "n_known": total((n > 0).astype(int)),
        "base_score": total(np.log10((n + 0.5) / (train_tokens + 0.5 * (distinct_words + 1)))),
        "score": score})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the texts that `learn` picks.

    Returns one row for each row of `docs` (doc_id, text): doc_id, learn, n_tokens (words and one
    end), n_known (those that occur in training texts), train_tokens, base_score (by word
    frequencies, half a count added to each) and score (by byte contexts). NULL and empty texts
    have their end alone. Rows whose `learn` is NULL are scored and not learnt from.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    blocks = scratch.keep(read_blocks(texts), "blocks")
    words, steps = blocks.where("words is not null"), blocks.where("steps is not null")
    known = scratch.keep(merge_parts(words, "words", _merge_words), "words")
    trie = scratch.keep(merge_parts(steps, "steps", _merge_steps), "trie")
    train_tokens, distinct_words = count_all(known)
    short = docs.sparkSession.sparkContext.broadcast(price_short(trie))
    answers = answer_blocks(known, words, "words", word_counts).unionByName(
        answer_blocks(trie, steps, "steps", lambda *part: context_prices(short.value)(*part)),
        allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (blocks.where("texts is not null").select("block", "texts")
            .groupBy("block").cogroup(answers.groupBy("of_block"))
            .applyInArrow(lambda own, found: _add_up(own, found, train_tokens, distinct_words),
                          f"doc_id {kind}, learn boolean, n_tokens long, n_known long,"
                          " base_score double, score double")
            .withColumn("train_tokens", F.lit(train_tokens).cast("long")))


def held_out_scores(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Scores of all texts by a model that leaves out one fold of them (by a checksum of the id).

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Rows with a
    NULL id are in no fold: they are neither held out nor learnt from.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return score_texts(docs, fold != held_out).select(
        "doc_id", F.coalesce(~F.col("learn") & F.col("doc_id").isNotNull(), F.lit(False))
        .alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
