"""Prepare training text: apply one operator to Parquet tables and write its result as Parquet."""

import argparse
from argparse import Namespace as Arguments
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    licenses,
    pii,
    quality,
    substrings,
    token_files,
    warc,
)
from kickcast.llm.collocations import MAX_PHRASES_PER_LANGUAGE, mine_collocations
from kickcast.llm.frequent_phrases import MiningSettings
from kickcast.llm.neighbours import nearest_neighbours
from kickcast.llm.whitening import N_COMPONENTS, Grid, Moments
from kickcast.session import build_session, work_folder

OPTIONS = {
    "documents": {"help": "table with doc_id and text"},
    "labels": {"help": "table with doc_id, quality and toxic"},
    "benchmark": {"help": "table with item_id and text"},
    "conversations": {"help": "table with conv_id, turn, role and text"},
    "vectors": {"help": "table with vec_id and embedding"},
    "queries": {"help": "table of the vectors whose neighbours are wanted"},
    "ranks": {"help": "vocabulary as a .tiktoken file"},
    "tokenizer": {"help": "vocabulary as a JSON file of the tokenizers library"},
    "token_dir": {"help": "new folder for the token files"},
    "arc_dir": {"help": "folder of ARC files"},
    "warc_dir": {"help": "folder for the WARC files"},
    "output": {"help": "new folder for the resulting table"},
    "--host": {"default": "source", "help": "SQL expression for a document's host"},
    "--path": {"default": "''", "help": "SQL expression for its section of that host"},
    "--shingle-words": {"type": int, "default": jaccard.SHINGLE_WORDS},
    "--threshold": {
        "type": float,
        "default": jaccard.THRESHOLD,
        "help": "least Jaccard similarity of near copies",
    },
    "--window-words": {
        "type": int,
        "default": substrings.WINDOW_WORDS,
        "help": "shortest repeat that is cut",
    },
    "--min-similarity": {"type": float, "default": decontamination.MIN_SIMILARITY},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "token id that ends each document",
    },
    "--count": {"type": int, "default": 20, "help": "neighbours per query"},
    "--min-probability": {
        "type": float,
        "default": pii.THRESHOLD,
        "help": "from which a proposed span is redacted",
    },
    "--min-count": {
        "type": int,
        "default": MiningSettings().min_count,
        "help": "least occurrences of a phrase",
    },
    "--max-words": {
        "type": int,
        "default": MiningSettings().max_words,
        "help": "longest phrase",
    },
    "--per-language": {
        "type": int,
        "default": MAX_PHRASES_PER_LANGUAGE,
        "help": "phrases to list for each language",
    },
    "--components": {
        "type": int,
        "default": N_COMPONENTS,
        "help": "dimensions to keep",
    },
    "--model": {
        "help": "output of train-redactor; default: train on the documents themselves"
    },
    "--moments": {
        "help": "output of vector-moments; default: those of the vectors themselves"
    },
    "--add-to": {
        "help": "stored moments of earlier vectors, which are then not read again"
    },
}


def filter_quality(spark: SparkSession, args: Arguments) -> DataFrame:
    """Filter out low-quality and toxic documents."""
    docs, labels = map(spark.read.parquet, (args.documents, args.labels))
    return quality.filter_by_quality(docs, labels, F.expr(args.host), F.expr(args.path))


def drop_copies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    docs = spark.read.parquet(args.documents)
    return jaccard.deduplicate_by_component(
        docs, shingle_words=args.shingle_words, threshold=args.threshold
    )


def cut_repeats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove long repeated spans from the texts."""
    return substrings.remove_repeated_spans(
        spark.read.parquet(args.documents), args.window_words
    )


def decontaminate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs, benchmark = map(spark.read.parquet, (args.documents, args.benchmark))
    return decontamination.drop_contaminated(
        docs, benchmark, min_similarity=args.min_similarity
    )


def scan_licenses(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the licences that each document names or quotes."""
    return licenses.scan_licenses(spark.read.parquet(args.documents))


def tokenize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Encode each document as token ids."""
    return bpe.encode(spark.read.parquet(args.documents), bpe.read_ranks(args.ranks))


def write_tokens(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write compressed token files, read them back, and list each document's start offset."""
    token_files.write_tokens(
        spark.read.parquet(args.documents), args.token_dir, args.tokenizer, args.end_id
    )
    return token_files.read_tokens(spark, args.token_dir, packed=True).select(
        "doc_id", "start", "n_tokens"
    )


def format_chats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build one training example per assistant turn."""
    return chat.expand_examples(spark.read.parquet(args.conversations))


def convert_arc(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert ARC files to WARC, and count the records, revisits and errors in each file."""
    return warc.convert_arc(spark, args.arc_dir, args.warc_dir)


def neighbours(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the vectors with the largest inner product for each query."""
    return nearest_neighbours(
        *map(spark.read.parquet, (args.vectors, args.queries)), args.count
    )


def train_redactor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a PII detection model on a corpus so that later texts can be redacted consistently."""
    return pii.model_to_dataframe(spark, pii.train(spark.read.parquet(args.documents)))


def redact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace PII in the texts with placeholder tags."""
    model = pii.read_model(spark.read.parquet(args.model)) if args.model else None
    return pii.redact(spark.read.parquet(args.documents), model, args.min_probability)


def collocations(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the top-scoring collocations for each language."""
    settings = MiningSettings(args.min_count, args.max_words)
    return mine_collocations(
        spark.read.parquet(args.documents), args.per_language, settings
    )


def vector_moments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the vector moments needed for whitening, using exact sums."""
    stored_moments = (
        Moments.from_table(spark.read.parquet(args.add_to)) if args.add_to else None
    )
    moments = Moments.of(
        spark.read.parquet(args.vectors),
        stored_moments.grid if stored_moments else Grid(),
    )
    return (stored_moments + moments if stored_moments else moments).to_table(spark)


def whiten_vectors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Project vectors onto the leading principal components, each scaled to unit variance."""
    vectors = spark.read.parquet(args.vectors)
    moments = (
        Moments.from_table(spark.read.parquet(args.moments))
        if args.moments
        else Moments.of(vectors)
    )
    return moments.whitening(args.components).apply(vectors)


COMMANDS = {
    filter_quality: ("documents", "labels", "--host", "--path"),
    drop_copies: ("documents", "--shingle-words", "--threshold"),
    cut_repeats: ("documents", "--window-words"),
    decontaminate: ("documents", "benchmark", "--min-similarity"),
    scan_licenses: ("documents",),
    tokenize: ("documents", "ranks"),
    write_tokens: ("documents", "tokenizer", "token_dir", "--end-id"),
    format_chats: ("conversations",),
    convert_arc: ("arc_dir", "warc_dir"),
    neighbours: ("vectors", "queries", "--count"),
    train_redactor: ("documents",),
    redact: ("documents", "--min-probability", "--model"),
    collocations: ("documents", "--min-count", "--max-words", "--per-language"),
    vector_moments: ("vectors", "--add-to"),
    whiten_vectors: ("vectors", "--components", "--moments"),
}


def parse(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m kickcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "output"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and write its result as Parquet."""
    args, spark = parse(argv), build_session()
    with work_folder(spark):
        args.run(spark, args).write.parquet(args.output)
