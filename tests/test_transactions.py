"""Test concurrent writes, snapshot isolation and snapshot expiration."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Barrier

import pytest

from kickcast import cli
from kickcast.errors import ConflictError
from kickcast.session import new_scratch_path, work_folder
from kickcast.sources import filesystem
from kickcast.sources.store import MERGE_FAN_IN, Store, Table, save
from kickcast.streaming.blend_drift import LiveDrift
from tests.builders import make_input_df, prediction
from tests.support import (
    SimulatedCrash,
    column,
    inject_concurrent_job,
    crash_before_commit,
)

LOG = Table("log", "id bigint")
OTHER = Table("other", "id bigint")


def test_exactly_one_concurrent_writer_creates_marker(spark, tmp_path):
    barrier = Barrier(8)

    def try_create_markers(writer_id: int) -> list[int]:
        created_ids = []
        for marker_id in range(20):
            barrier.wait()
            try:
                filesystem.create_marker(
                    spark, f"{tmp_path}/{marker_id}", str(writer_id)
                )
            except FileExistsError:
                continue
            created_ids.append(marker_id)
        assert all(
            filesystem.read_marker(spark, f"{tmp_path}/{marker_id}") == str(writer_id)
            for marker_id in created_ids
        )
        return created_ids

    with ThreadPoolExecutor(8) as pool:
        assert sorted(
            marker_id
            for created_ids in pool.map(try_create_markers, range(8))
            for marker_id in created_ids
        ) == list(range(20))
    assert len(list(tmp_path.iterdir())) == 20


def test_transaction_conflicts_only_on_tables_it_read_or_wrote(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as txn:
        txn.write(LOG, spark.range(1))
        save(spark, tmp_path, OTHER, spark.range(1))
    with pytest.raises(ConflictError, match="other"), store.commit() as txn:
        txn.write(LOG, txn.read(OTHER))
        save(spark, tmp_path, OTHER, spark.range(1, 2))
    assert (column(store.read(LOG), "id"), column(store.read(OTHER), "id")) == (
        [0],
        [0, 1],
    )


def test_conflicting_transaction_is_retried_on_latest_snapshot(spark, tmp_path):
    store = Store(spark, tmp_path)
    observed_counts = []

    def append_count(txn):
        observed_counts.append(txn.read(LOG).count())
        if len(observed_counts) < 3:
            save(spark, tmp_path, LOG, spark.range(-1, 0))
        txn.write(LOG, spark.range(observed_counts[-1], observed_counts[-1] + 1))

    store.transact(append_count)
    assert observed_counts == [0, 1, 2] and column(store.read(LOG), "id") == [-1, -1, 2]


def test_deleting_expired_directories_does_not_affect_active_reader_or_writer(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    with pytest.raises(SimulatedCrash), crash_before_commit():
        save(spark, tmp_path, LOG, spark.range(100))
    for i in range(MERGE_FAN_IN):
        save(spark, tmp_path, LOG, spark.range(i, i + 1))
    assert store.expire(timedelta(hours=1)) == [] and column(
        store.snapshot(2).read(LOG), "id"
    ) == [0, 1]

    snapshot = store.snapshot()
    with store.commit() as active_txn:
        active_txn.write(LOG, spark.range(-1, 0))
        args = cli.parse(["expire", "--store-dir", store.folder, "--keep-days", "0"])
        expired_dirs = column(args.run(spark, args), "folder")
        for expired_dir in expired_dirs:
            shutil.rmtree(expired_dir)
    assert len(expired_dirs) == 1 + MERGE_FAN_IN
    assert column(snapshot.read(LOG), "id") == list(range(MERGE_FAN_IN))
    assert column(store.read(LOG), "id") == list(range(-1, MERGE_FAN_IN))
    with pytest.raises(LookupError):
        store.snapshot(2)


def test_commit_fails_if_staged_directory_has_expired(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ConflictError, match="expired"), store.commit() as slow_txn:
        slow_txn.write(LOG, spark.range(1))
        save(spark, tmp_path, OTHER, spark.range(1))
        assert store.expire(timedelta(0)) == [
            f"{store.folder}/log/folder={slow_txn.id}"
        ]
    assert not store.has(LOG)


def test_work_folder_cleans_up_only_its_own_intermediate_tables(spark):
    def write_scratch_table() -> str:
        spark.range(1).write.parquet(path := new_scratch_path(spark, "table"))
        return path

    outer_path = write_scratch_table()
    with work_folder(spark):
        inner_path = write_scratch_table()
    assert [
        filesystem.exists(spark, path)
        for path in (outer_path, inner_path, write_scratch_table())
    ] == [True, False, True]


def test_drift_pairs_are_joined_across_concurrent_writers(spark, tmp_path):
    job = LiveDrift(Store(spark, tmp_path))
    with inject_concurrent_job(
        lambda: job.apply(
            make_input_df(
                spark, "predictions", [prediction(1, 1, model_variant="blend")]
            )
        )
    ):
        job.apply(make_input_df(spark, "predictions", [prediction(2, 1)]))
    assert job.read().select("n_pairs", "n_unpaired").collect() == [(1, 0)]
