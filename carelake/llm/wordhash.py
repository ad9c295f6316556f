"""Vectorised word and shingle hashing of whole texts with numpy.

Texts are hashed in pieces of a quarter of a megabyte, so the arrays stay small however long one text or
how large one batch is. A word's hash depends on its bytes alone (A-Z lower-cased), never on its
place, so it is equal across tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed together.
PIECE = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_LANES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_places = np.zeros(0, np.uint64)

#: Separators between words: blank and the ASCII white-space controls.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """Random odd factors for the first n places of a word."""
    global _places
    if len(_places) < n:
        _places = mix(np.arange(1, max(n, 4096) + 1, dtype=np.uint64)) | np.uint64(1)
    return _places[:n]


def hash_words(
    data: bytes, separators: np.ndarray = BLANKS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of every word in UTF-8 data."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~separators[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    return _hash_spans(_BYTE, raw, starts, ends), starts, ends


def _hash_spans(
    codes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum over the bytes of a word of byte code x factor of its place, mixed with the length.

    The factors are independent, so two different words share a hash only by a chance of about
    2**-63, however regular they are.
    """
    sizes = ends - starts
    if not len(sizes):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    terms = codes[raw[np.repeat(starts, sizes) + place]] * _factors(int(sizes.max()))[place]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
    return mix(sums[firsts + sizes] - sums[firsts] + sizes.astype(np.uint64))


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, cased: bool = True
) -> np.ndarray:
    """Hash of each given byte range (in order of start); `cased` tells A-Z from a-z."""
    raw, found = np.frombuffer(data, np.uint8), []
    codes = _CASED if cased else _BYTE
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        low, high = starts[at], ends[stop - 1]
        found.append(_hash_spans(codes, raw[low:high], starts[at:stop] - low, ends[at:stop] - low))
        at = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def pieces(texts: list[str | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of texts as (first, last + 1, joined UTF-8 bytes, start byte of each text)."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        part = (text or "").encode("utf-8", "surrogatepass") + b" "
        if parts and size + len(part) > PIECE:
            yield first, i, b"".join(parts), np.cumsum([0, *map(len, parts)])
            first, parts, size = i, [], 0
        parts.append(part)
        size += len(part)
    if parts:
        yield first, len(texts), b"".join(parts), np.cumsum([0, *map(len, parts)])


def word_hashes(
    texts: list[str | None], separators: np.ndarray = BLANKS
) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; an empty array for NULL or blank text."""
    for first, last, data, begins in pieces(texts):
        codes, starts, _ = hash_words(data, separators)
        bounds = np.searchsorted(starts, begins)
        for i in range(last - first):
            yield codes[bounds[i] : bounds[i + 1]]


def shingle_set(words: np.ndarray, k: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of k words; a shorter text is one run as a whole."""
    if not len(words):
        return words
    k = min(k, len(words))
    total = np.zeros(len(words) - k + 1, np.uint64)
    for j in range(k):
        total += words[j : j + len(total)] * _LANES[j]
    total = np.sort(mix(total + np.uint64(k)))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
