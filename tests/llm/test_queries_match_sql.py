"""Compare the exact corpus queries with their reference SQL on the test documents plus edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickcast.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \v\n",
    "One two",
    "one\tTWO ",
    "É",
    "é",
    "echo " * 36,
    "MIT-license; general public\nLICENSE",
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.license_scan, queries_sql.LICENSE_BASE_PHRASES),
        (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS),
    ],
    ids=["near duplicates", "substrings", "licences", "collocations"],
)
def test_query_matches_reference_sql(spark, tmp_path, query, sql):
    base_table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    edge_cases = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    documents = pa.concat_tables(
        [base_table, pa.Table.from_pylist(edge_cases, base_table.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        expected = connection.register("documents", documents).sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, str(tmp_path)).select(*expected.column_names), expected
    )
