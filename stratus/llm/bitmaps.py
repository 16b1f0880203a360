"""Bitmaps of fixed size that tell tasks which hashes may be in a table, whatever the table's size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of a bitmap's bits (8 MB). A table of millions of hashes lets a few per cent of others through.
BITS = 26


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each value that the first bits of the hashes (a long column key) take."""
    at = F.shiftrightunsigned("key", 64 - BITS).alias("at")
    words = hashes.select(at).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table: true for all that are, and for few others."""
    at = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
