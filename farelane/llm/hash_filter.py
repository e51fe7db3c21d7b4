"""A filter of fixed size for 64-bit hashes, to drop most rows before an exact join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^24 bits are 2 MB, whatever the number of hashes. More hashes only let more
#: rows through to the join that follows.
FILTER_BITS = 24


def hash_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """2^``bits`` bits, in 64-bit words, for the values of ``column``; no more words than that reach the driver."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only where an unsigned 64-bit hash is certainly not among the filter's values."""
    slot = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
