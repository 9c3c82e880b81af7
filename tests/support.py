"""Test helpers for order-independent row comparison, DuckDB queries over Parquet tables, and fault injection."""

import os
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from dataclasses import replace
from itertools import chain, repeat
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from kickcast.sources import filesystem
from kickcast.sources.store import Commit
from kickcast.sources.tables import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire job."""


def crash_before_commit(after: int = 0) -> AbstractContextManager:
    """Allow ``after`` commits to succeed, then crash just before the next commit's files become visible."""
    side_effects = chain([mock.DEFAULT] * after, repeat(SimulatedCrash))
    return mock.patch.object(
        filesystem,
        "create_marker",
        wraps=filesystem.create_marker,
        side_effect=side_effects,
    )


def inject_concurrent_job(
    concurrent_job: Callable[[], object],
) -> AbstractContextManager:
    """Run ``concurrent_job`` to completion just before the next commit is published."""
    original_land = Commit.land
    pending_jobs = [concurrent_job]

    def commit_after_concurrent_job(commit: Commit) -> None:
        if pending_jobs:
            pending_jobs.pop()()
        original_land(commit)

    return mock.patch.object(Commit, "land", commit_after_concurrent_job)


def force_batch_replay(store_dir: Path, batch_id: int) -> None:
    """Force a micro-batch replay by simulating a crash between the job's commit and Spark's checkpoint commit."""
    for commit_file in list(store_dir.glob(f"_stream-*/commits/*{batch_id}*")):
        commit_file.unlink()


def corrupt_files(paths: Iterable[Path]) -> int:
    """Overwrite the files with zeros so that any reader fails, and return the number of files."""
    return len([path.write_bytes(bytes(path.stat().st_size)) for path in paths])


def file_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local Spark session has read from files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(row[column_name] for row in df.select(column_name).collect())


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``input_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            # Load through Arrow: Parquet statistics exclude NaN, and DuckDB would rely on them in a direct scan.
            connection.from_arrow(pq.read_table(f"{input_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            is_close = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
            is_equal = is_close & (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in {actual.slice(mismatches[0], 1).to_pylist()} "
            f"against {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
