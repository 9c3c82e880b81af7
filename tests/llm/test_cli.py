"""Tests that each CLI command runs its operator and writes the result."""

import pytest

from kickcast.llm import cli, queries
from kickcast.llm.corpus import resolve_tokenizer_path
from kickcast.llm.whitening import whiten
from tests.support import data_dir

TABLES = ("documents", "labels", "benchmark", "conversations", "embeddings")
# Maps each command line to a column expected in its output.
COMMAND_LINES = {
    "filter-quality {documents} {labels} --path lang": "text",
    "drop-copies {documents} --threshold 0.8": "text",
    "cut-repeats {documents} --window-words 50": "n_removed",
    "decontaminate {documents} {benchmark}": "text",
    "scan-licenses {documents}": "labels",
    "tokenize {documents} {ranks}": "token_ids",
    "write-tokens {documents} {tokenizer} {work}/tokens --end-id 0": "start",
    "format-chats {conversations}": "formatted",
    "convert-arc {work}/arc {work}/warc": "n_records",
    "neighbours {embeddings} {embeddings} --count 2": "score",
    "redact {documents} --min-probability 0.8": "text",
    "collocations {documents} --min-count 20 --max-words 3": "phrase",
    "whiten-vectors {embeddings} --components 4": "whitened",
}
# Synthetic test data.
ARC_FILE = b"filedesc://one.arc 192.0.2.1 20080101000000 text/plain 9\n1 0 test\n\n"


@pytest.mark.parametrize(
    ("line", "column"),
    COMMAND_LINES.items(),
    ids=[line.split()[0] for line in COMMAND_LINES],
)
def test_command_writes_output(spark, tmp_path, monkeypatch, line, column):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(ARC_FILE)
    paths = {name: f"{data_dir('sf0.001')}/{name}.parquet" for name in TABLES}
    paths |= {
        "ranks": resolve_tokenizer_path(queries.RANKS_FILE),
        "tokenizer": resolve_tokenizer_path(queries.TOKENIZER_FILE),
    }
    cli.main(
        [
            *(arg.format(work=tmp_path, **paths) for arg in line.split()),
            f"{tmp_path}/result",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/result").select(column).isEmpty()


def test_whitening_with_incremental_moments_matches_full_fit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    embeddings_path = f"{data_dir('sf0.001')}/embeddings.parquet"
    vectors = spark.read.parquet(embeddings_path)
    vectors.selectExpr("*", "vec_id % 2 AS half").write.partitionBy("half").parquet(
        f"{tmp_path}/in"
    )
    for line in (
        "vector-moments {work}/in/half=0 {work}/first",
        "vector-moments {work}/in/half=1 {work}/both --add-to {work}/first",
        "whiten-vectors {embeddings} {work}/result --moments {work}/both",
    ):
        cli.main(
            [
                arg.format(work=tmp_path, embeddings=embeddings_path)
                for arg in line.split()
            ]
        )
    assert sorted(spark.read.parquet(f"{tmp_path}/result").collect()) == sorted(
        whiten(vectors).collect()
    )
