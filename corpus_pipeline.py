"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the columns of ``docs``, including extra ones. Stages drop rows with a null id and keep one row per id. Null
or empty texts are never treated as duplicates and produce no token ids. Texts are not truncated, and empty input gives
empty output. Among identical texts, the smallest id is kept. Only ``doc_id`` and ``text`` are required. If present,
``source`` and ``lang`` identify a document's site, and ``n_chars`` is updated when the text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm import bpe, decontamination, jaccard, quality, substrings
from kickcast.llm.corpus import read_table, resolve_tokenizer_path
from kickcast.llm.queries import RANKS_FILE
from kickcast.llm.stages import run_stages
from kickcast.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be low quality or toxic."""
    host, path = (
        F.col(name) if name in docs.columns else F.lit(None)
        for name in ("source", "lang")
    )
    return quality.filter_by_quality(
        docs, read_table(spark, sf_dir, "labels"), host, path
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return jaccard.deduplicate_by_component(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and drop documents that lose all their words."""
    cleaned_df = substrings.remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned_df.where(~is_changed | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` and ``n_tokens`` for each document."""
    encoded_df = bpe.encode(docs, bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in ``work_dir``.

    ``work_dir`` defaults to a new path in the shared scratch directory. Pass the ``work_dir`` of an interrupted run
    to resume after its last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_dir or new_scratch_path(spark, "pipeline")
    )
