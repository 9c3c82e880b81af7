"""Join helpers for skewed keys.

Adaptive query execution (AQE) handles skew in a plain lookup join. These helpers cover the cases that it misses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.session import materialize, spread, get_task_count

# Assumes narrow rows, which keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Salts are hash-partitioned, so each task needs many of them to balance the load.
_SALTS_PER_TASK = 32


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group ``aggregates`` back to ``df``.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would skip the shuffle, so a rebalance hint forces one.
    """
    return df.join(aggregates.hint("rebalance"), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *salt_by: Column | str
) -> DataFrame:
    """Inner-join ``left`` and ``right`` on salted ``keys`` to balance a join with high fan-out.

    The salt is a hash of the ``salt_by`` expressions, so ``left`` rows with the same key and ``salt_by`` values
    are co-located. ``right`` rows are replicated only for the salts that occur with their key, so a rare key
    needs few copies while a hot key is distributed across all tasks.
    """
    n_salts = _SALTS_PER_TASK * get_task_count(left.sparkSession)
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(n_salts)))
    join_keys = [*keys, "_salt"]
    replicated = right.join(salted.select(*join_keys).distinct(), list(keys))
    return (
        spread(salted, *join_keys)
        .join(spread(replicated, *join_keys).hint("merge"), join_keys)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
