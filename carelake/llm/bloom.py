"""Blocked Bloom filters of bounded size, built by Spark and probed with numpy.

A key sets five bits of one 64-bit block, so a probe reads one number. The filter never misses a key
that it holds; other keys pass by chance, more often the fuller it is. As it is a first sieve for
an exact step, its size only decides how much work that step has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the largest filter (32 MB), and blocks for each key below that.
MOST_BLOCKS = 1 << 22
BLOCKS_PER_KEY = 0.5

#: Where a key's five bit numbers begin.
SHIFTS = range(30, 60, 6)


def _bits(keys: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(keys), np.uint64)
    for at in SHIFTS:
        bits |= np.uint64(1) << (keys >> np.uint64(at) & np.uint64(63))
    return bits


def block_count(keys: int) -> int:
    """A power of two that suits so many keys, within the bound."""
    return min(MOST_BLOCKS, 1 << int(np.ceil(np.log2(max(64, keys * BLOCKS_PER_KEY)))))


def build(keys: DataFrame, key: str) -> np.ndarray:
    """The filter of a column of well-mixed 64-bit hashes; at most MOST_BLOCKS rows are collected."""
    size = block_count(keys.count())
    bits = [F.expr(f"shiftleft(1L, int(shiftrightunsigned({key}, {at}) & 63))") for at in SHIFTS]
    rows = (keys.groupBy(F.col(key).bitwiseAND(size - 1).cast("int").alias("block"))
            .agg(F.bit_or(reduce(Column.bitwiseOR, bits)).alias("bits")).toArrow())
    blocks = np.zeros(size, np.uint64)
    blocks[rows.column("block").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return blocks


def holds(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter."""
    bits = _bits(keys)
    return blocks[keys & np.uint64(len(blocks) - 1)] & bits == bits
