"""Bitmaps of a fixed size that say which hashes may belong to a set too large to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 8 * 4096  # bits of one row of Spark's bitmap aggregates


def collect_bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bytes of a bitmap with ``2 ** bits`` bits, set at the low bits of each hash (``hash`` bigint).

    Whatever the number of hashes, the driver gets the bitmap alone.
    """
    slot = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1)) + 1  # Spark numbers buckets and bits from 1
    rows = (hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    size = _BUCKET_BITS // 8
    out = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, found in rows:
        out[(bucket - 1) * size:bucket * size] = np.frombuffer(found, np.uint8)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (uint64) may be in the set; always true for those that are."""
    slot = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
