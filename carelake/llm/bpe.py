"""Byte-level BPE encoding and decoding of whole texts through a pair occurrence index.

A text is first split into words by the usual byte-level pattern (contractions, letters, numbers,
other signs, white space). The distinct words of a group of texts are then merged together: an
index maps every pair of neighbouring tokens to all its positions, the pairs that occur are
applied in ascending rank, each at all its positions, and every merge files the new neighbours
into the index. A word that was encoded before is looked up, also by later tasks of the same
Python worker, so a partition costs little more than its new words.

Encoding equals that of the vocabulary's own library without added special tokens; the text of a
special token becomes that token. Decoding returns the text exactly. NULL encodes like an empty
text, to no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from carelake.llm.wordhash import hash_spans

#: Characters of text that are encoded together, and distinct words that a worker remembers. Python
#: workers outlive their tasks and keep this memory, so both are small.
GROUP_CHARS = 1 << 19
REMEMBERED_WORDS = 500_000

LETTER, NUMBER, OTHER, SPACE, EDGE = range(5)


def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))[0]
        if category in "LNZ":
            kinds[code] = {"L": LETTER, "N": NUMBER, "Z": SPACE}[category]
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(NamedTuple):
    """The words of some texts: a slot of the encoder's word table and a start for each."""

    slots: np.ndarray
    starts: np.ndarray  # character position in its text
    bounds: np.ndarray  # text i has the words bounds[i] up to bounds[i + 1]


class Encoder:
    """A vocabulary with the words that it has encoded so far."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self._specials = {text.encode(): i for text, i in self.special.items()}
        self._byte_ids = np.array([ids[c] for c in sorted(letters, key=letters.get)])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self._merged = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        codes = np.array([a << 20 | b for a, b, _ in self._merged])
        self._pair_ranks = np.argsort(codes)
        self._pairs = codes[self._pair_ranks]
        self._kinds = _character_kinds()
        self._forget()

    def _forget(self) -> None:
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, or -1 where they never merge."""
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (left >= 0), self._pair_ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and how many each has, by one pass over the ranks."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        gaps = np.concatenate(([0], np.cumsum(sizes + 1)))
        symbols = np.full(gaps[-1] + 1, -1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[gaps] = False
        symbols[inside] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def file(at: np.ndarray) -> None:
            """Put the pairs that begin at these positions into the index."""
            ranks = self._rank(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            begins, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(at)]
            for rank, a, b in zip(ranks[begins].tolist(), begins, ends):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(queue, rank)
                places[rank].append(at[a:b])

        file(np.flatnonzero(inside))
        while queue:
            rank = heapq.heappop(queue)
            found = places.pop(rank)
            left, right, merged = self._merged[rank]
            at = found[0] if len(found) == 1 else np.concatenate(found)
            gone = after[at]
            at = at[(symbols[at] == left) & (symbols[gone] == right)]
            if len(found) > 1 or left == right:
                at = np.unique(at)
            if left == right and len(at) > 1:  # of overlapping pairs, every second one merges
                fresh = np.concatenate(([True], after[at[:-1]] != at[1:]))
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = merged, -2
            following = after[gone]
            after[at], before[following] = following, at
            ahead = before[at]
            file(np.concatenate((at, ahead[symbols[ahead] != merged])))
        ends = np.cumsum(symbols >= 0)[gaps]
        return symbols[symbols >= 0], np.diff(ends)

    def encode(self, texts: list[str]) -> Words:
        """Split the texts into words and encode those that are new."""
        if len(self._keys) > REMEMBERED_WORDS:
            self._forget()
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        raw = joined.encode("utf-8", "surrogatepass")
        starts, stops = self._split(joined, ends)
        if len(raw) == len(joined):
            first, last = starts, stops
        else:
            begins = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            begins = np.append(begins, len(raw))
            first, last = begins[starts], begins[stops]
        hashes = hash_spans(raw, first, last)
        keys, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        words = [raw[first[i]:last[i]] for i in where[new]]
        slots = np.empty(len(keys), np.int64)
        slots[known] = self._slots[at[known]]
        slots[new] = np.arange(len(self._keys), len(self._keys) + len(new))
        ids, sizes = self.merge([b"" if w in self._specials else w for w in words])
        for i, word in enumerate(words):
            if word in self._specials:
                ids = np.insert(ids, sizes[:i].sum(), self._specials[word])
                sizes[i] = 1
        self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
        self._bounds = np.concatenate((self._bounds, self._bounds[-1] + np.cumsum(sizes)))
        self._keys = np.insert(self._keys, at[new], keys[new])
        self._slots = np.insert(self._slots, at[new], slots[new])
        text_of = np.searchsorted(ends, starts)
        begin = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        bounds = np.searchsorted(starts, np.append(begin, len(joined)))
        return Words(slots[back], starts - begin[text_of], bounds)

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each text's tokens begin and end."""
        sizes = self._bounds[words.slots + 1] - self._bounds[words.slots]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self._bounds[words.slots] - ends[:-1], sizes) + np.arange(ends[-1])
        return self._ids[at], ends[words.bounds]

    def _split(self, joined: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end characters of the words; no word covers a position in `ends`."""
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._kinds[codes]
        kinds[ends] = EDGE
        extra = []
        for text in self.special:
            at = joined.find(text)
            while at >= 0:
                if not np.any(kinds[at:at + len(text)] == EDGE):
                    kinds[at:at + len(text)] = EDGE
                    extra.append((at, at + len(text)))
                at = joined.find(text, at + 1)
        n = len(codes)
        before = np.concatenate(([EDGE], kinds[:-1])).astype(np.uint8)
        after = np.concatenate((kinds[1:], [EDGE])).astype(np.uint8)
        space = kinds == SPACE
        after_blank = np.concatenate(([False], codes[:-1] == 32)) & (before == SPACE)
        start = (kinds != before) & ~after_blank
        start |= space & (after != SPACE) & (after != EDGE)  # the last one before a word
        for at in np.flatnonzero((codes == 39) & start & (after == LETTER)):
            tail = joined[at + 1:at + 3]
            size = 1 if tail[:1] in "stmd" else 2 if tail in ("re", "ve", "ll") else 0
            if size:
                start[at + 1] = False
                if at + 1 + size < n:
                    start[at + 1 + size] |= kinds[at + 1 + size] == LETTER
        start |= (kinds == EDGE) & (before != EDGE)
        bounds = np.flatnonzero(start)
        stops = np.append(bounds[1:], n)
        inside = kinds[bounds] != EDGE
        bounds, stops = bounds[inside], stops[inside]
        if extra:
            bounds = np.concatenate((bounds, [a for a, _ in extra]))
            stops = np.concatenate((stops, [b for _, b in extra]))
            order = np.argsort(bounds)
            bounds, stops = bounds[order], stops[order]
        return bounds, stops

    def decode(self, tokens: list[int]) -> str:
        """The text of some tokens; bytes that aren't valid UTF-8 become replacement marks."""
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


_encoders: dict[bytes, Encoder] = {}


def worker_encoder(vocabulary: bytes) -> Encoder:
    """The encoder that this Python process keeps for a vocabulary."""
    key = hashlib.sha256(vocabulary).digest()
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def text_groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in groups of a bounded size (one long text may be a group alone)."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file (a few megabytes), read once where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


def _with_column(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text",
                     ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column; all other columns stay.

    NULL and empty texts have an empty array. An existing column `ids` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = docs.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(text).to_pylist()):
                tokens, bounds = encoder.tokens(encoder.encode(group))
                part = batch.slice(at, len(group))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                             pa.array(tokens, pa.int32()))],
                    [*part.schema.names, ids])
                at += len(group)

    return kept.mapInArrow(encode, _with_column(kept, ids, ArrayType(IntegerType())))


def decode_documents(docs: DataFrame, vocabulary_path: str, ids: str = "ids",
                     text: str = "text") -> DataFrame:
    """Add the text that the token ids stand for; NULL ids decode to an empty text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = docs.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            texts = [encoder.decode(x or []) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text])

    return kept.mapInArrow(decode, _with_column(kept, text, StringType()))


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every text and return only digests of both results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text in UTF-8), both in lower-case hex, one row for each input row.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        decimals = {i: b"%d" % i for i in encoder.token_bytes}
        for batch in batches:
            at = 0
            for group in text_groups(batch.column("text").to_pylist()):
                tokens, bounds = encoder.tokens(encoder.encode(group))
                ids_digests, text_digests = [], []
                for a, b in zip(bounds, bounds[1:]):
                    own = tokens[a:b].tolist()
                    ids_digests.append(_digest(b",".join(map(decimals.__getitem__, own))))
                    text_digests.append(_digest(encoder.decode(own).encode("utf-8")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(group)), pa.array(np.diff(bounds)),
                     pa.array(ids_digests), pa.array(text_digests)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(group)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string")
