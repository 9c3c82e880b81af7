"""Test the corpus pipeline, validating each stage against the output of the previous stage."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickcast.llm import bpe, queries
from kickcast.llm.corpus import read_table, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.test_bpe import expected_ids
from tests.llm.texts import table
from tests.support import data_dir

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    *[(3, "hello", "en", None, None)] * 2,
    (4, "HELLO", None, "a", 5),
    (5, "again " * 200_000, "en", "a", 0),
    (None, "no id", "en", "a", 5),
]


def read_texts(table_name):
    arrow_table = pq.read_table(f"{data_dir('sf0.01')}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    tokens = sorted(corpus_pipeline.run(spark, input_dir, str(tmp_path)).collect())
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}-*") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == read_table(spark, input_dir, "documents").dtypes
        for df in outputs[:-1]
    )
    filtered, deduplicated, trimmed, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in outputs[:-1]
    )

    labels = (
        read_table(spark, input_dir, "labels")
        .toPandas()
        .assign(kept=lambda pdf: pdf.doc_id.isin(filtered))
    )
    assert labels.query("quality == 1 and toxic == 0").kept.mean() > 0.98
    assert labels.query("quality == 0").kept.mean() < 0.05
    assert set(deduplicated) == set(
        brute_force.components(
            filtered, brute_force.find_jaccard_pairs(filtered)
        ).values()
    )
    expected_words = {
        doc_id: words
        for doc_id, words in brute_force.words_outside_repeats(deduplicated).items()
        if words
    }
    assert {
        doc_id: brute_force.split_words(text) for doc_id, text in trimmed.items()
    } == expected_words
    assert outputs[2].where("n_chars != length(text)").isEmpty()
    benchmark_items = read_texts("benchmark").values()
    contaminated_ids = {
        doc_id
        for doc_id, text in trimmed.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids and trimmed.keys() - decontaminated.keys() == contaminated_ids
    )
    token_ids = expected_ids(
        bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE)),
        [decontaminated[doc_id] for doc_id in sorted(decontaminated)],
    )
    assert tokens == [
        (doc_id, ids, len(ids))
        for doc_id, ids in zip(sorted(decontaminated), token_ids)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_all_stages_handle_edge_case_input(spark, tmp_path, rows):
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": ([(None, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, None)], "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        table(spark, *rows_and_schema).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [(1, [], 0), (2, [], 0), (3, [31373], 1)] if rows else []
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == expected


def test_substring_dedup_returns_sha256_of_retained_words(spark):
    retained_words = brute_force.words_outside_repeats(read_texts("documents"))
    digests = dict(
        queries.substring_dedup(spark, data_dir("sf0.01"))
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert digests == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in retained_words.items()
    }


def test_stages_require_only_doc_id_and_text_columns(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    for stage in (
        corpus_pipeline.filter_quality,
        corpus_pipeline.cut_repeated_passages,
    ):
        result_df = stage(spark, docs, data_dir("sf0.001"))
        assert (
            result_df.columns == docs.columns and 0 < result_df.count() <= docs.count()
        )
