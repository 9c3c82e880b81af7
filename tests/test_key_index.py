"""Test that index lookups return exact results and that I/O scales with the requested keys, not table size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kickcast.sources import key_index
from kickcast.sources.prediction_log import PREDICTIONS, GuardedLog
from kickcast.sources.store import MERGE_FAN_IN, Store, Table, save
from tests.builders import fixture, make_input_df
from tests.support import column, file_bytes_read, corrupt_files


def test_lookup_returns_latest_rows_and_skips_unrelated_files(
    spark, tmp_path, monkeypatch, index_everything
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 100)
    table = Table(
        "state",
        "id bigint, name string, value int",
        key=("id",),
        cluster_by=("id",),
        indexed_by=("name",),
    )
    store = Store(spark, tmp_path / "a store")
    for i in range(MERGE_FAN_IN + 1):
        batch_df = spark.range(0, 1000, i + 1).selectExpr(
            "id", "concat('n', id div 2) AS name", f"{i} AS value"
        )
        save(spark, store.folder, table, batch_df)
    files = list(Path(store.folder).rglob("*.parquet"))
    unrelated_files = [
        path
        for path in files
        if not {"n3", "n250"} & set(pq.ParquetFile(path).read()["name"].to_pylist())
    ]
    assert corrupt_files(unrelated_files) > len(files) / 2

    keys_df = spark.createDataFrame(
        [("n3",), ("n3",), ("n250",), ("unknown",), (None,)], "name string"
    )
    assert sorted(store.lookup(table, keys_df).drop("name").collect()) == [
        (6, 5),
        (7, 0),
        (500, 4),
        (501, 2),
    ]
    assert column(store.find(table, name="n3", value=0), "id") == [7]
    assert store.lookup(table, keys_df.limit(0)).isEmpty()


def test_bytes_read_for_scattered_ids_do_not_scale_with_log_size(spark, tmp_path):
    def make_predictions_df(start: int, stop: int):
        ids_df = spark.range(start, stop).select(
            F.xxhash64("id").alias("prediction_id")
        )
        constant_exprs = (
            "1L AS run_id",
            "1L AS match_id",
            "TIMESTAMP_NTZ '2020-01-01' AS created_at",
        )
        return PREDICTIONS.conform(
            PREDICTIONS.pad(ids_df.selectExpr("*", *constant_exprs))
        )

    bytes_read = []
    for log_size in (300_000, 3_000_000):
        store = Store(spark, tmp_path / str(log_size))
        save(spark, store.folder, PREDICTIONS, make_predictions_df(0, log_size))
        log = GuardedLog(make_input_df(spark, "fixtures", [fixture(1, 1, 2)]), store)
        bytes_before = file_bytes_read(spark)
        log.apply(make_predictions_df(-5000, 50))
        bytes_read.append(
            (store.index_bytes_read.value, file_bytes_read(spark) - bytes_before)
        )
        assert column(log.read(), "n_predictions") == [log_size + 5000]
    (small_index_bytes, small_file_bytes), (large_index_bytes, large_file_bytes) = (
        bytes_read
    )
    assert large_file_bytes == pytest.approx(small_file_bytes, rel=0.02)
    assert 0 < large_index_bytes < min(1.2 * small_index_bytes, 5050 * 40)
