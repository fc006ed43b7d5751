"""Bitmap of fixed size over 64-bit hashes, for sifting rows inside Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a bitmap: 4 MB.  More hashes than it holds well only let more rows through.
BITMAP_BITS = 1 << 25


def build_bitmap(hashes: DataFrame, hash_col: str = "hash") -> np.ndarray:
    """Set bits for all hashes, built by Spark; the driver receives at most ``BITMAP_BITS / 64`` numbers."""
    bit = hashes.select(F.pmod(hash_col, F.lit(BITMAP_BITS)).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    table, bitmap = words.toArrow(), np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bitmap; none that is gets lost."""
    bit = hashes.view(np.int64) % BITMAP_BITS
    return (bitmap[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) != 0
