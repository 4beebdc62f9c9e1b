"""A membership filter of fixed size: which 64-bit values may be in a table.

Each value sets one bit.  The filter never misses a value; others pass with the
share of bits set, and callers join the survivors with the table itself.  Its
size does not depend on the table, so it is safe to broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # 4 MB


def bitmap(values: DataFrame, column: str | Column) -> np.ndarray:
    """Bits of the hashes in ``column`` (well-mixed ``bigint``), gathered as at most 2**19 words."""
    h = F.col(column) if isinstance(column, str) else column
    word = F.shiftrightunsigned(h, 64 - BITS + 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"),
                          F.shiftrightunsigned(h, 64 - BITS).bitwiseAND(F.lit(63)).cast("int"))
    out = np.zeros(1 << (BITS - 6), np.uint64)
    rows = values.where(h.isNotNull()).groupBy(word.alias("w")).agg(F.bit_or(bit).alias("b")).toPandas()
    out[rows["w"].to_numpy(np.int64)] = rows["b"].to_numpy(np.int64).view(np.uint64)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each ``uint64`` hash may be in the table."""
    at = hashes >> np.uint64(64 - BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
