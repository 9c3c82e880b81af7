"""Deterministic, bounded-size sampling that is independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_id(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hashes. The result has a broadcast hint, so keep rows narrow."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1)
    # Without this prefilter, every task would send its local top-k rows to the single task that applies the limit.
    candidates_df = df.where(
        key_hash <= 2.0**63 * (2 * size + 100) / max(df.count(), 1)
    )
    return F.broadcast(candidates_df.orderBy(key_hash, key).limit(size))
