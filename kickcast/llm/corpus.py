"""Helpers for reading corpus tables, deduplicating documents by key and materializing intermediate tables."""

import json
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm.arrays import BATCH_BYTES
from kickcast.session import enable_skew_joins, new_scratch_path

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_spark_for_text(spark: SparkSession) -> None:
    """Enable skew join handling and small Arrow batches, without overriding explicit session settings."""
    enable_skew_joins(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``directory``."""
    configure_spark_for_text(spark)
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass the folder of the vocabularies, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def deduplicate_by_key(
    df: DataFrame, key_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate on ``key_column``, for operators whose results reference rows by key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_column`` value is kept.
    The duplicate check reads only the key column, so a table with unique keys is not shuffled.
    """
    keyed_df = df.where(F.col(key_column).isNotNull())
    if (
        keyed_df.groupBy(key_column)
        .agg(F.count("*").alias("_rows"))
        .where("_rows > 1")
        .isEmpty()
    ):
        return keyed_df
    max_row = F.max_by(
        F.struct("*"), F.struct(content_column, F.to_json(F.struct("*")))
    )
    return keyed_df.groupBy(key_column).agg(max_row.alias("_row")).select("_row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Configure the session for text, then select ``doc_id`` and ``text``, treating null text as empty."""
    configure_spark_for_text(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a partition count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the smallest multiple of the core count that keeps partitions within ``max_partition_size``."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(total_size / max_partition_size / n_cores))


def large_literal(value: list, data_type: str) -> Column:
    """Build a large literal that is sent as a single JSON string and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared scratch directory using :func:`write_and_reload`."""
    return write_and_reload(df, new_scratch_path(df.sparkSession, label))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Downstream stages can then survive executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(
            **{"compression": "zstd", "parquet.block.size": 16 << 20}
        ).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
