"""Store token ids in entropy-coded files that Spark tasks can write and decode in parallel.

A folder contains ``shards/*.rans`` and a Parquet ``index`` table, written last, with one row per block. A shard is a
magic number followed by frames, each prefixed with its length and CRC-32. All numbers are little-endian.

* The first frame is the frequency table shared by the shard's blocks: the token ids, then their frequencies.
* Each subsequent frame is a block of complete documents: a header with a CRC-32 of the decoded ids, each document's
  id and length, the checkpoint (the state of every rANS lane) and the encoded words.

Blocks depend only on the frequency table, so any task can decode any block independently.
"""

import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickcast.llm import lexicon
from kickcast.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    flatten_bytes,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    split_by_key_runs,
)
from kickcast.llm.corpus import (
    choose_partition_count,
    materialize,
    count_text_bytes,
    select_texts,
)
from kickcast.llm.lexicon import RaggedArray, SegmentCache, find_segment_starts
from kickcast.llm.rans import FrequencyTable
from kickcast.operators.ordering import with_running_totals
from kickcast.sources import filesystem

SHARD_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 20
MAGIC = b"RANSTOK1"

_FRAME, _BLOCK = "<QI", "<III"
_FRAME_BYTES = struct.calcsize(_FRAME)
_BLOCK_BYTES = struct.calcsize(_BLOCK)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_SEGMENTS_PER_CALL = 128
_BLOCK_INDEX_DDL = "part int, block long, shard string, offset long, n_docs long, n_tokens long, first_id long, last_id long"


class CorruptTokenFile(ValueError):
    """Raised when a shard fails format or checksum validation."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    match_special_tokens: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each row, append ``end_id``, and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. The tokenizer does not add special tokens, pad or truncate.
    Special token strings in the input are encoded as plain text unless ``match_special_tokens`` is set. Null or empty
    text produces only the end id, and long documents get a larger block. Null document ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored; empty input gives an empty index.

    Each task attempt writes uniquely named shards and the index references only those from successful attempts,
    so task failures and retries are safe.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    if filesystem.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        definition = spark.sparkContext.broadcast(tokenizer_file.read())
    tokenize = partial(_tokenize, definition, match_special_tokens, end_id)
    write = partial(
        _write_shards,
        filesystem.qualify_path(spark, folder),
        shard_tokens,
        block_tokens,
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = (
        texts.repartitionByRange(
            choose_partition_count(spark, count_text_bytes(texts), lexicon.TASK_BYTES),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    blocks = materialize(
        sorted_texts.mapInArrow(
            lambda batches: write(tokenize(batches)), _BLOCK_INDEX_DDL
        ),
        "token-blocks",
    )
    blocks_with_totals = with_running_totals(
        blocks.withColumn("all", F.lit(0)),
        ["all"],
        ["part", "block"],
        {"tokens": F.col("n_tokens")},
        split=True,
    )
    index = blocks_with_totals.withColumnRenamed("tokens_before", "start").drop(
        "all", "part", "block", "tokens_total"
    )
    index.write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set. A corrupt
    frequency table or block raises :class:`CorruptTokenFile`.
    """
    index = spark.read.parquet(f"{folder}/index")
    n_partitions = choose_partition_count(
        spark, index.agg(F.sum("n_tokens")).first()[0] or 0, 2 * SHARD_TOKENS
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    blocks = index.repartitionByRange(n_partitions, "start").sortWithinPartitions(
        "start"
    )
    return blocks.mapInArrow(
        partial(_read_blocks, filesystem.qualify_path(spark, folder), packed), schema
    )


def _tokenize(
    definition: Broadcast,
    match_special_tokens: bool,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = _load_tokenizer(definition.value, match_special_tokens)

    def encode_each(texts: pa.Array) -> RaggedArray:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    token_bytes = _get_token_byte_lengths(tokenizer)
    cache = None
    for batch in rebatch_by_size(batches, "text"):
        if token_bytes is not None and (
            cache is None or cache.lexicon.size > lexicon.MEMORY_BYTES
        ):
            cache = SegmentCache(partial(_encode_segments, encode_each, token_bytes))
        ids, offsets = (cache or encode_each)(batch["text"])
        terminated_ids = to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield batch.drop_columns("text").append_column("token_ids", terminated_ids)


def _load_tokenizer(definition: str, match_special_tokens: bool) -> Tokenizer:
    """Load a tokenizer configured for a single-core task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = not match_special_tokens
    # Disable the model's word cache: the library never frees it, so workers would leak memory with every task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer might merge across segment boundaries."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }.items()
        <= pre_tokenizer_config.items()
        or any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens.values()
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _encode_segments(
    encode_each: Callable[[pa.Array], RaggedArray],
    token_bytes: np.ndarray,
    segments: pa.Array,
) -> RaggedArray:
    """Encode segments, concatenating those the tokenizer would split apart again to reduce the number of calls."""
    data, offsets = flatten_bytes(segments)
    is_chunk_boundary = ~np.isin(offsets, find_segment_starts(data))
    is_chunk_boundary[::_SEGMENTS_PER_CALL] = True
    ids, _ = encode_each(
        to_binary_array(data, offsets[is_chunk_boundary]).view(pa.string())
    )
    return ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)


def _write_shards(
    folder: str, shard_tokens: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shards() -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(
                    len(buffered_batch["token_ids"].values) for buffered_batch in buffer
                )
                >= shard_tokens
            ):
                buffer = [pa.concat_batches(buffer)]
                yield buffer.pop()
        if buffer:
            yield pa.concat_batches(buffer)

    fs = filesystem.get_task_filesystem(folder)
    n_blocks = 0
    for docs in iter_shards():
        partition_id, (ids, offsets) = docs["part"][0].as_py(), flatten_values(
            docs["token_ids"]
        )
        shard_path = f"shards/{partition_id:06d}-{n_blocks:06d}-{uuid.uuid4().hex}.rans"
        counts = np.zeros(ids.max() + 1, np.int64)
        np.add.at(counts, ids, 1)
        table = FrequencyTable.from_counts(counts)
        frames = [
            MAGIC,
            _pack_frame(table.symbols.astype("<u4"), table.frequencies.astype("<u4")),
        ]
        index_rows = []
        for block in split_by_key_runs(docs, offsets[:-1] // block_tokens):
            location = {
                "part": np.int32(partition_id),
                "block": n_blocks,
                "shard": shard_path,
                "offset": sum(map(len, frames)),
            }
            sizes = {
                "n_docs": len(block),
                "n_tokens": len(block["token_ids"].flatten()),
            }
            index_rows.append(
                location
                | sizes
                | {"first_id": block["doc_id"][0], "last_id": block["doc_id"][-1]}
            )
            frames.append(_encode_block(table, block))
            n_blocks += 1
        filesystem.write_atomic(fs, shard_path, b"".join(frames))
        yield pa.RecordBatch.from_pylist(index_rows)


def _pack_frame(*parts: bytes | np.ndarray) -> bytes:
    body = b"".join(
        part if isinstance(part, bytes) else part.tobytes() for part in parts
    )
    return struct.pack(_FRAME, len(body), zlib.crc32(body)) + body


def _read_frame(shard: pa.NativeFile, offset: int) -> bytes:
    size, checksum = struct.unpack(
        _FRAME, shard.read_at(_FRAME_BYTES, offset).ljust(_FRAME_BYTES, b"\xff")
    )
    if (
        size > shard.size()
        or zlib.crc32(body := shard.read_at(size, offset + _FRAME_BYTES)) != checksum
    ):
        raise CorruptTokenFile(f"the frame at byte {offset} is damaged")
    return body


def _encode_block(table: FrequencyTable, block: pa.RecordBatch) -> bytes:
    ids, offsets = flatten_values(block["token_ids"])
    fields = [
        block["doc_id"].fill_null(0),
        block["doc_id"].is_valid(),
        np.diff(offsets),
    ]
    states, encoded_words = table.encode(ids)
    header = struct.pack(_BLOCK, len(block), len(states), zlib.crc32(ids.astype("<u4")))
    return _pack_frame(
        header,
        np.rec.fromarrays(fields, _DOCUMENT_DTYPE),
        states.astype("<u8"),
        encoded_words.astype("<u4"),
    )


def _decode_block(table: FrequencyTable, body: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_docs, n_lanes, checksum = struct.unpack_from(_BLOCK, body)
    docs = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs, _BLOCK_BYTES)
    states = np.frombuffer(body, "<u8", n_lanes, _BLOCK_BYTES + docs.nbytes)
    encoded_words = np.frombuffer(
        body, "<u4", offset=_BLOCK_BYTES + docs.nbytes + states.nbytes
    )
    ids = table.decode(states, encoded_words, int(docs["n_tokens"].sum()))
    if zlib.crc32(ids) != checksum:
        raise CorruptTokenFile("a block decodes to other ids than were written")
    return docs, ids


def _read_blocks(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = filesystem.get_task_filesystem(folder)

    @lru_cache(maxsize=1)
    def load_frequency_table(shard_path: str) -> FrequencyTable:
        with fs.open_input_file(shard_path) as shard:
            if shard.read(len(MAGIC)) != MAGIC:
                raise CorruptTokenFile(f"{shard_path} is no token shard")
            return FrequencyTable(
                *np.frombuffer(_read_frame(shard, len(MAGIC)), "<u4").reshape(2, -1)
            )

    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(block["shard"]) as shard:
            docs, ids = _decode_block(
                load_frequency_table(block["shard"]),
                _read_frame(shard, block["offset"]),
            )
        offsets = lengths_to_offsets(docs["n_tokens"].astype(np.int64))
        yield pa.record_batch(
            {
                "doc_id": pa.array(docs["id"].copy(), mask=~docs["has_id"]),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": (
                    to_binary_array(ids, offsets)
                    if packed
                    else to_list_array(ids.astype(np.int32), offsets)
                ),
            }
        )
