"""Generate synthetic text and test DataFrames whose extra columns collide with operators' internal column names."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASHING_NAMES = """bucket count word words token tokens size score label labels start stop place row part rank host
    path spans n_words n_tokens token_ids component_id item_id turns norm leaves keep toxic _row _cut"""
# These two words have the same unkeyed 64-bit hash.
HASH_COLLISION_PAIR = ("abcdefgh77y7z9zz", "sg3odoi5r1c2l6ia")
_SYLLABLES = "ka lo mi né ru sa ti vo üb zen dra pel".split()
_COMMON_WORDS = "the of and to in a is for".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a reproducible mix of synthetic words and common stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{i}"
        ] * rng.randint(0, 1)
    return words


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CLASHING_NAMES.split()
            if name not in df.columns
        }
    )


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
