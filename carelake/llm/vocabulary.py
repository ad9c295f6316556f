"""The words of many texts as numbers, found with numpy and Arrow instead of a loop over words.

Words are runs of bytes between separators, with A-Z lower-cased. The texts are read in pieces of
about a megabyte, so the arrays stay small however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that are split together.
PIECE = 1 << 20

#: Rows whose texts are copied from a batch together.
FEW_ROWS = 256

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def byte_set(signs: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(signs)] = True
    return table


class Words(NamedTuple):
    """The words of some texts in order."""

    distinct: pa.StringArray
    ids: np.ndarray  # position in `distinct` of every word
    bounds: np.ndarray  # text i has the words bounds[i] up to bounds[i + 1]
    breaks: np.ndarray  # whether one of the breaking signs stands between a word and the next


def read_words(texts: list[bytes], blanks: np.ndarray, breaking: np.ndarray | None = None) -> Words:
    """Split UTF-8 texts at blanks and, where given, at breaking signs. Texts end with a break."""
    breaking = np.zeros(256, bool) if breaking is None else breaking
    found, counts, breaks = [], [], []
    for piece in _pieces(texts):
        ends = np.cumsum([len(t) + 1 for t in piece])
        data = np.frombuffer(b"\n".join(piece).translate(LOWER) + b"\n", np.uint8)
        stops = breaking[data]
        stops[ends - 1] = True
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~(blanks[data] | stops)
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(last - first))).astype(np.int32)
        letters = data[inside[1:-1].view(bool)]
        found.append(pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets),
                                                 pa.py_buffer(letters)))
        counts.append(np.diff(np.searchsorted(first, ends), prepend=0))
        stops = np.concatenate(([0], np.cumsum(stops)))
        breaks.append(stops[np.append(first[1:], len(data))] > stops[last] if len(first) else
                      np.zeros(0, bool))
    encoded = pa.chunked_array(found, pa.string()).dictionary_encode().combine_chunks()
    bounds = np.cumsum(np.concatenate(([0], *counts)))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds,
                 np.concatenate([np.zeros(0, bool), *breaks]))


def _pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > PIECE:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece


def utf8(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8; NULL is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def text_blocks(batches: Iterator[pa.RecordBatch], size: int,
                text: str = "text") -> Iterator[tuple[pa.Table, list[bytes]]]:
    """Rows with their texts, in blocks of about `size` bytes; a longer text is one of its own."""
    held, texts, filled = [], [], 0
    for batch in (b.slice(at, FEW_ROWS) for b in batches for at in range(0, len(b), FEW_ROWS)):
        own, at = utf8(batch.column(text)), 0
        for i, value in enumerate(own):
            if filled and filled + len(value) > size:
                held.append(batch.slice(at, i - at))
                yield pa.Table.from_batches(held), texts
                held, texts, filled, at = [], [], 0, i
            texts.append(value)
            filled += len(value) + 1
        held.append(batch.slice(at))
    if texts:
        yield pa.Table.from_batches(held), texts
