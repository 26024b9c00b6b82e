"""Filters of fixed size that tell which rows a later join may need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter. More values let more other rows through, never fewer of those asked for.
FILTER_BITS = 1 << 23


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter for the hashes in the only column of ``hashes``: one bit for each, modulo its size."""
    name = hashes.columns[0]
    word = F.floor(F.pmod(F.col(name), F.lit(bits)) / 64).cast("int").alias("word")
    bit = F.expr(f"shiftleft(1L, cast(pmod({name}, 64) as int))")
    words = hashes.where(F.col(name).isNotNull()).groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    filled = np.zeros(bits // 64, np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    return filled.view(np.uint64)


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``held`` lets each hash through."""
    place = np.mod(hashes, 64 * len(held))
    return (held[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1) == 1
