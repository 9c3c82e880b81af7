"""Helpers for reading a folder as a stream and processing its micro-batches.

Each batch is one commit. After a restart, Spark may redeliver the last batch: either applying it is idempotent, or its
batch id is committed with its rows and the repeat is skipped. A job therefore resumes without lost or duplicate rows.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kickcast.errors import DataError
from kickcast.session import materialize, get_task_count
from kickcast.sources import filesystem
from kickcast.sources.store import Commit, Store

# RocksDB keeps state on executor disks, and changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
REPLAY_BATCHES = 3

BatchJob = Callable[[DataFrame], None]

_LOST_CHECKPOINT_MESSAGE = (
    "a job in {} has lost its checkpoint; follow the feed into a new store"
)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(
    df: DataFrame, arrival_col: str, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write ``df`` to ``folder``, range-partitioned by ``arrival_col``, and read it back as a stream."""
    files_per_batch = -(-get_task_count(df.sparkSession) // n_batches)
    df.repartitionByRange(n_batches * files_per_batch, arrival_col).write.parquet(
        folder
    )
    return read_parquet_stream(df.sparkSession, folder, df.schema, files_per_batch)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches. Each row is wrapped in a struct named after its stream."""
    wrapped = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a batch of :func:`multiplex_streams`."""
    return batch.where(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def start(
    stream: DataFrame,
    apply_batch: BatchJob,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process each batch of ``stream``, at a trigger interval such as ``"1 minute"`` or else until caught up."""
    return _start_query(
        stream, lambda batch, _: apply_batch(batch), checkpoint_dir, interval
    )


def start_exactly_once(
    stream: DataFrame,
    store: Store,
    job_name: str,
    write_batch: Callable[[Commit, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but commit each batch of a stateful ``stream`` to the store exactly once.

    The checkpoint is kept inside the store, because the state and the tables must stay consistent with each other.
    """
    spark, (checkpoint_dir, progress_key) = (
        store.spark,
        _get_checkpoint_and_progress_key(store, job_name),
    )

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        # Spark saves the state only if the batch is computed, so materialize even a batch that will be skipped.
        batch, query_id = materialize(batch), spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )

        def commit_batch(commit: Commit) -> None:
            stored_query_id, last_batch_id = commit.note(progress_key) or (query_id, -1)
            if stored_query_id != query_id:
                raise DataError(_LOST_CHECKPOINT_MESSAGE.format(store.folder))
            if batch_id > last_batch_id:
                write_batch(commit, batch)
                commit.set_note(progress_key, (query_id, batch_id))

        store.transact(commit_batch)

    # Each shuffle partition has its own state store, and adaptive query execution cannot coalesce idle ones.
    with _with_default_settings(
        spark,
        STATE_DEFAULTS | {"spark.sql.shuffle.partitions": str(get_task_count(spark))},
    ):
        return _start_query(stream, apply_once, checkpoint_dir, interval)


def restart_from_state(commit: Commit, job_name: str) -> DataFrame | None:
    """Return the state a stopped job will resume from, if any, so that ``commit`` can rebuild the job's tables.

    If Spark will redeliver a batch already committed to the store, progress is rewound so that it is reprocessed.
    """
    checkpoint_dir, progress_key = _get_checkpoint_and_progress_key(commit, job_name)
    if not commit.note(progress_key):
        return None
    query_id, batch_id = commit.note(progress_key)
    if not filesystem.exists(commit.spark, f"{checkpoint_dir}/offsets/{batch_id}"):
        raise DataError(_LOST_CHECKPOINT_MESSAGE.format(commit.folder))
    if not filesystem.exists(commit.spark, f"{checkpoint_dir}/commits/{batch_id}"):
        batch_id -= 1
    commit.set_note(progress_key, (query_id, batch_id) if batch_id >= 0 else None)
    return (
        commit.spark.read.format("statestore").load(checkpoint_dir, batchId=batch_id)
        if batch_id >= 0
        else None
    )


def process_available(
    stream: DataFrame, apply_batch: BatchJob, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the checkpoint, then return."""
    start(stream, apply_batch, checkpoint_dir).awaitTermination()


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream started in this context keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_checkpoint_and_progress_key(store: Store, job_name: str) -> tuple[str, str]:
    return f"{store.folder}/_stream-{job_name}", f"progress of {job_name}"


def _start_query(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
