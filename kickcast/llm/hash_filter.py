"""A size-bounded bitmap filter (a single-hash Bloom filter) with no false negatives and few false positives.

It is only a prefilter for an exact step. Saturating it raises the false-positive rate but does not change results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28


def build(hashes: DataFrame, bits_per_key: int = 1024) -> Broadcast:
    """Build and broadcast a bitmap filter of at most 32 MB from a single-column DataFrame of hashes."""
    n_bits = min(MAX_BITS, 64 << (hashes.count() * bits_per_key // 64).bit_length())
    bit_positions = hashes.select(
        F.col(hashes.columns[0]).bitwiseAND(n_bits - 1).cast("int").alias("bit")
    )
    slot_masks = (
        bit_positions.groupBy(F.expr("bit >> 6 as slot"))
        .agg(F.expr("bit_or(1L << (bit & 63)) as bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def probe_bitmap(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit ``hashes`` that pass the filter."""
    return np.flatnonzero(
        bitmap.value[hashes >> 6 & len(bitmap.value) - 1] >> (hashes & 63) & 1
    )
