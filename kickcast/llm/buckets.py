"""Group large numbers of small records by hash bucket.

Storing a per-word record as a Spark row costs several times the record's size. Instead, each task packs a bucket's
records into one row of binary columns, Spark groups those rows, and the receiving task reads each column as a single
NumPy array. Callers scale the bucket count with the corpus size, which keeps the bucket size constant.
When there are so many buckets that a task has few records for each, a two-stage shuffle keeps rows densely packed.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.hashing import mix64
from kickcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lean_memory,
    run_offsets,
    split_by_key_runs,
)
from kickcast.llm.corpus import choose_partition_count

Fields = Mapping[str, np.ndarray]

RECORDS_PER_BUCKET = 1_000_000
# Maximum number of packed rows per batch of records.
FAN_OUT = 2048
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 3


class RecordLayout:
    """Names and NumPy dtypes of packed fields. Different record types may each use a subset of the fields."""

    def __init__(self, **types: type):
        self.types = types
        self.schema = ", ".join(
            ["bucket int", "onward binary", *(f"{name} binary" for name in types)]
        )

    def pack(self, buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack records by bucket. Beyond ``FAN_OUT``, buckets share rows and ``onward`` holds each record's bucket."""
        if len(buckets) and int(buckets.max()) >= FAN_OUT:
            return self._rows(buckets % FAN_OUT, fields | {"onward": buckets})
        return self._rows(buckets, fields)

    def reduce(
        self,
        packed: DataFrame,
        n_buckets: int,
        reducer: Callable[[Fields], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group the ``packed`` rows by bucket and apply ``reducer`` to each bucket's unpacked fields."""

        def unpack_and_reduce(rows: pa.Table) -> pa.Table:
            with lean_memory():
                return pa.Table.from_batches(
                    [reducer(self._fields(pa.concat_batches(rows.to_batches())))]
                )

        n_tasks = _task_count(n_buckets)
        if n_buckets > FAN_OUT:
            salt = F.pmod(F.xxhash64(*self.types), F.lit(-(-n_buckets // FAN_OUT)))
            first_shuffle = packed.repartition(n_tasks, "bucket", salt)
            packed = first_shuffle.sortWithinPartitions(
                "bucket", *map(F.isnull, self.types)
            )
            packed = packed.mapInArrow(self._forward, self.schema)
        return (
            packed.repartition(n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(unpack_and_reduce, schema)
        )

    def _rows(self, buckets: np.ndarray, fields: Fields) -> pa.RecordBatch:
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        columns = {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)}
        for name, dtype in ({"onward": np.uint32} | self.types).items():
            if name in fields:
                columns[name] = to_binary_array(
                    fields[name].astype(dtype, copy=False)[order], offsets
                )
            else:
                columns[name] = pa.nulls(len(offsets) - 1, pa.binary())
        return pa.record_batch(columns)

    def _fields(self, rows: pa.RecordBatch) -> Fields:
        return {
            name: flatten_bytes(rows[name])[0].view(dtype)
            for name, dtype in self.types.items()
        }

    def _forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repack records that shared rows in the first shuffle by their destination bucket."""
        for batch in batches:
            for rows in split_by_key_runs(
                batch, *(column.is_null() for column in batch.columns)
            ):
                if rows["onward"].null_count:
                    yield rows
                else:
                    populated_fields = {
                        name: values
                        for name, values in self._fields(rows).items()
                        if len(values)
                    }
                    yield self._rows(
                        flatten_bytes(rows["onward"])[0].view(np.uint32),
                        populated_fields,
                    )


def choose_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count large enough to hold ``n_records`` and use every core."""
    return _BUCKETS_PER_TASK * choose_partition_count(
        spark, n_records, _BUCKETS_PER_TASK * RECORDS_PER_BUCKET
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )


def id_to_bucket(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each row id to a bucket."""
    return hash_to_bucket(mix64(ids.astype(np.uint64)), n_buckets)


def visit(
    build_df: DataFrame,
    probe_df: DataFrame,
    n_buckets: int,
    join_bucket: Callable[
        [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Call ``join_bucket`` for each ``bucket`` on both sides, buffering the build side and streaming the probe side.

    Unlike a cogroup, this holds only one side in memory, so a bucket may have any number of probe rows.
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = chain.from_iterable(
            split_by_key_runs(batch, batch["bucket"], batch["_visitor"])
            for batch in batches
        )
        for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
            build_batches = []
            for run in bucket_runs:
                if not run["_visitor"][0].as_py():
                    build_batches.append(run)
                elif build_batches:
                    yield from join_bucket(
                        pa.concat_batches(build_batches), chain([run], bucket_runs)
                    )

    combined = build_df.withColumn("_visitor", F.lit(0)).unionByName(
        probe_df.withColumn("_visitor", F.lit(1)), allowMissingColumns=True
    )
    partitioned = combined.repartition(_task_count(n_buckets), "bucket")
    return partitioned.sortWithinPartitions("bucket", "_visitor").mapInArrow(
        join_partition, schema
    )


def _task_count(n_buckets: int) -> int:
    return max(1, n_buckets // _BUCKETS_PER_TASK)
