"""An index from keys to the Parquet files that contain them, with lookup cost independent of directory size.

Keys are hashed into buckets. Each bucket is one file that starts with a blocked Bloom filter (Putze et al. 2007).
A lookup reads the single 32-byte block that the key hashes to. The block's few entries are read only on a filter
hit, to rule out false positives. Scattered keys therefore cost no more than adjacent ones. Parquet's own statistics
and Bloom filters cannot provide this: Spark evaluates them per file, and only for keys listed on the driver.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.hashing import mix64
from kickcast.sources import filesystem

KEYS_PER_BUCKET = 1_000_000
KEYS_PER_BLOCK = 16

# A key sets one bit in each word of its block. A block has ``count`` entries, starting at position ``first``.
_WORDS_PER_BLOCK = 6
BLOCK_DTYPE = np.dtype(
    [("bits", "<u4", _WORDS_PER_BLOCK), ("first", "<u4"), ("count", "<u4")]
)
ENTRY_DTYPE = np.dtype([("key", "<i8"), ("file", "<u4")])
_FILE_LIST_NAME = "files"


class IndexLayout(NamedTuple):
    """Index dimensions: bucket count, blocks per bucket and the fixed byte width of each file name."""

    n_buckets: int
    n_blocks: int
    name_bytes: int

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's block ID within its bucket."""
        return keys // self.n_buckets % self.n_blocks


def build(entries: DataFrame, folder_uri: str) -> IndexLayout:
    """Write an index of ``entries`` (64-bit hash ``key``, ``file`` name) to the fully qualified ``folder_uri``."""
    file_hash = F.xxhash64("file").alias("mark")
    files = (
        entries.groupBy("file").count().select("*", file_hash).toArrow().sort_by("mark")
    )
    file_names = np.array([name.encode() for name in files["file"].to_pylist()], bytes)
    file_hashes = files["mark"].to_numpy()
    n_rows = max(sum(files["count"].to_pylist()), 1)
    n_buckets = math.ceil(n_rows / KEYS_PER_BUCKET)
    shape = IndexLayout(
        n_buckets, math.ceil(n_rows / n_buckets / KEYS_PER_BLOCK), file_names.itemsize
    )
    filesystem.write_atomic(
        filesystem.get_task_filesystem(folder_uri),
        _FILE_LIST_NAME,
        file_names.tobytes(),
    )

    def write_bucket(rows: pa.Table) -> pa.Table:
        keys, bucket_file_hashes = (
            rows[name].drop_null().to_numpy() for name in ("key", "mark")
        )
        content = _serialize_bucket(
            shape, keys, file_hashes.searchsorted(bucket_file_hashes)
        )
        filesystem.write_atomic(
            filesystem.get_task_filesystem(folder_uri), str(rows["bucket"][0]), content
        )
        return rows.select(["bucket"]).slice(0, 1)

    all_buckets = entries.sparkSession.range(0, n_buckets, numPartitions=1).toDF(
        "bucket"
    )
    bucketed_entries = (
        entries.select("key", file_hash)
        .distinct()
        .withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    )
    buckets = bucketed_entries.unionByName(
        all_buckets, allowMissingColumns=True
    ).groupBy("bucket")
    buckets.applyInArrow(write_bucket, "bucket long").write.format("noop").mode(
        "append"
    ).save()
    return shape


def probe(
    keys: DataFrame, indexes: Sequence[tuple[str, IndexLayout]], bytes_read: Accumulator
) -> DataFrame:
    """Return each ``key`` found in ``indexes``, with the ``index`` position and the ``file`` ID within that index.

    Each task looks up the keys in its own partition, so no shuffle or collect is needed.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lookup_keys = np.unique(batch["key"].to_numpy())
            for index_id, (folder_uri, shape) in enumerate(indexes):
                fs = filesystem.get_task_filesystem(folder_uri)
                bucket_ids = lookup_keys % shape.n_buckets
                for bucket_id in np.unique(bucket_ids):
                    with fs.open_input_file(str(bucket_id)) as source:
                        entries, n_bytes = _search_bucket(
                            source, shape, lookup_keys[bucket_ids == bucket_id]
                        )
                    bytes_read.add(n_bytes)
                    columns = {
                        name: entries[name].astype(np.int64)
                        for name in ENTRY_DTYPE.names
                    }
                    yield pa.record_batch(
                        columns | {"index": np.full(len(entries), index_id)}
                    )

    return keys.mapInArrow(probe_partition, "key long, file long, index long")


def read_file_names(
    folder_uri: str, shape: IndexLayout, numbers: Sequence[int]
) -> list[str]:
    """Return the file names for the IDs in ``numbers`` without reading the index's full file list."""
    file_ids = np.unique(numbers)
    name_dtype = np.dtype(f"S{shape.name_bytes}")
    with filesystem.get_task_filesystem(folder_uri).open_input_file(
        _FILE_LIST_NAME
    ) as source:
        return [
            name.decode()
            for name in _read_ranges(source, 0, name_dtype, file_ids, file_ids + 1)
        ]


def _compute_bloom_masks(keys: np.ndarray) -> np.ndarray:
    bit_positions = mix64(keys.view(np.uint64))[:, None] >> np.arange(
        0, 5 * _WORDS_PER_BLOCK, 5, np.uint64
    ) & np.uint64(31)
    return np.uint32(1) << bit_positions.astype(np.uint32)


def _serialize_bucket(
    shape: IndexLayout, keys: np.ndarray, file_ids: np.ndarray
) -> bytes:
    block_ids = shape.blocks_of(keys)
    blocks = np.zeros(shape.n_blocks, BLOCK_DTYPE)
    entries = np.zeros(len(keys), ENTRY_DTYPE)
    np.bitwise_or.at(blocks["bits"], block_ids, _compute_bloom_masks(keys))
    blocks["count"] = np.bincount(block_ids, minlength=shape.n_blocks)
    blocks["first"] = blocks["count"].cumsum() - blocks["count"]
    entries["key"], entries["file"] = keys, file_ids
    return blocks.tobytes() + entries[np.argsort(block_ids)].tobytes()


def _search_bucket(
    source: pa.NativeFile, shape: IndexLayout, keys: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the bucket's entries matching ``keys`` and the number of bytes read."""
    block_ids, inverse = np.unique(shape.blocks_of(keys), return_inverse=True)
    blocks = _read_ranges(source, 0, BLOCK_DTYPE, block_ids, block_ids + 1)
    masks = _compute_bloom_masks(keys)
    hits = blocks[
        np.unique(inverse[(blocks["bits"][inverse] & masks == masks).all(axis=1)])
    ]
    entries = _read_ranges(
        source,
        shape.n_blocks * BLOCK_DTYPE.itemsize,
        ENTRY_DTYPE,
        hits["first"],
        hits["first"] + hits["count"],
    )
    return entries[np.isin(entries["key"], keys)], blocks.nbytes + entries.nbytes


def _read_ranges(
    source: pa.NativeFile,
    offset: int,
    kind: np.dtype,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Read ascending ranges of the records starting at byte ``offset``, coalescing adjacent ranges into one read."""
    ranges = zip(
        np.setdiff1d(starts, stops).tolist(), np.setdiff1d(stops, starts).tolist()
    )
    chunks = (
        source.read_at((stop - start) * kind.itemsize, offset + start * kind.itemsize)
        for start, stop in ranges
    )
    return np.frombuffer(b"".join(chunks), kind)
