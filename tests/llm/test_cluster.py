"""Tests for corpus jobs that store intermediate tables, on a cluster whose shared directory is a mounted volume."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickcast.llm import queries
from tests.llm.texts import generate_words

IDS = list(range(40))
ROW_COUNTS = {
    corpus_pipeline.run: 40,
    queries.token_file_round_trip: 40,
    queries.nearest_embeddings: 2 * 20,
    queries.near_duplicate_components: 40,
    queries.quality_verdicts: 40,
    queries.license_scan: 40,
    queries.substring_dedup: 40,
    queries.benchmark_contamination: 40,
    queries.personal_data_spans: 40,
    queries.phrase_collocations: 1,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a directory of synthetic tables, with clean documents that share one bigram and random embeddings."""
    texts = [" ".join(generate_words(seed, 60)) + ". new york" * 3 for seed in IDS]
    n = len(IDS)
    tables = {
        "documents": {
            "doc_id": IDS,
            "text": texts,
            "lang": ["en"] * n,
            "source": ["a"] * n,
        },
        "labels": {"doc_id": IDS, "quality": [1] * n, "toxic": [0] * n},
        "benchmark": {"item_id": [1], "text": [" ".join(generate_words(n, 30))]},
        "embeddings": {
            "vec_id": IDS,
            "embedding": list(
                np.random.default_rng(0).standard_normal((n, 8), np.float32)
            ),
        },
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(("job", "n_rows"), list(ROW_COUNTS.items()))
def test_job_requires_only_checkpoint_directory(cluster, folder, job, n_rows):
    assert job(cluster, folder).toArrow().num_rows == n_rows
