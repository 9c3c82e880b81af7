"""Queries that run each operator on a directory of corpus tables. Every public function takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm import (
    bpe,
    decontamination,
    licenses,
    neighbours,
    pii,
    quality,
    substrings,
    token_files,
    whitening,
)
from kickcast.llm.collocations import mine_collocations
from kickcast.llm.corpus import large_literal, read_table, resolve_tokenizer_path
from kickcast.llm.jaccard import JaccardJoin
from kickcast.llm.pii_rules import BASE_RULES
from kickcast.session import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with end-of-document id 0, read them back and return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, tokenizer_path, end_id=0, match_special_tokens=True
    )
    tokens_df = token_files.read_tokens(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which documents to keep. They have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning each document's removed word count and a hash of the rest, single-spaced."""
    deduped_df = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain an exact or edited copy of a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a base span hash, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return pii.find_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases per language, with their count ``a``, both parts' counts and the word total."""
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_total": "n",
    }
    phrases_df = mine_collocations(read_table(spark, data_dir, "documents"))
    return phrases_df.withColumnsRenamed(column_aliases).select(
        "lang", "rank", "phrase", *column_aliases.values(), "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 32 whitened components, using a 1/64 grid, and the overall whitening error.

    At tens of millions of rows, ``deviation`` overflows 64 bits and becomes null; ``wide_deviation`` keeps the value.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors, grid=whitening.Grid(scale=64, offset=1_000_000))
    components_df = model.apply(vectors).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return components_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        large_literal(model.explained.tolist(), "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )
