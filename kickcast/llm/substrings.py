"""Exact deduplication of long substrings using fixed-block anchors.

Every window contains a complete block of half its length, aligned to a multiple of the block length. Only these
non-overlapping blocks are indexed, and every rolling window of block length probes the index with a four-byte hash.
A matched block is extended to a full window at every possible left and right offset. Extensions are compared by
grouping on their hash rather than pairwise, so a passage may have any number of copies. That hash uses a new random
key on every run to prevent adversarial collisions. Finally, overlapping repeated windows are merged into maximal
spans.
"""

import secrets
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.llm import words
from kickcast.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)
from kickcast.llm.buckets import (
    Fields,
    RecordLayout,
    choose_bucket_count,
    hash_to_bucket,
    id_to_bucket,
)
from kickcast.llm.corpus import (
    deduplicate_by_key,
    materialize,
    count_text_bytes,
    select_texts,
)

WINDOW_WORDS = 35

_BYTES_PER_WORD = 6
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, stop: int>>"
_POSITION_LAYOUT = RecordLayout(doc=np.int64, place=np.int32)
# Three record types: a position with its key, a key seen elsewhere, and a position already known to repeat.
# Anchor keys are short because a false positive only adds work. Window keys add 64 bits to those of the bucket hash.
_ANCHORS, _WINDOWS = (
    RecordLayout(
        key=key_dtype,
        doc=np.int64,
        place=np.int32,
        seen=key_dtype,
        known_doc=np.int64,
        known_place=np.int32,
    )
    for key_dtype in (np.uint32, np.uint64)
)


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``spans`` for each document with repeats: maximal zero-based word ranges with an exclusive ``stop``.

    A word is in a span if it is in a window that also occurs at another position, in any document. Words are split
    on ASCII whitespace and compared without normalization. ``doc_id`` must uniquely identify a row.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    texts = select_texts(docs)
    block_words = (window_words + 1) // 2
    n_buckets = choose_bucket_count(
        docs.sparkSession, count_text_bytes(texts) // _BYTES_PER_WORD
    )
    anchors_df = texts.mapInArrow(
        partial(_index_and_probe, block_words, n_buckets), _ANCHORS.schema
    )
    window_starts_df = materialize(
        _build_repeat_spans(_ANCHORS, anchors_df, n_buckets, 1 - block_words, 1),
        "anchor-hits",
    )
    extend_hits = partial(_extend_hits, window_words, n_buckets, secrets.randbits(128))
    windows_df = _join_spans(texts, window_starts_df, "inner").mapInArrow(
        extend_hits, _WINDOWS.schema
    )
    return materialize(
        _build_repeat_spans(_WINDOWS, windows_df, n_buckets, 0, window_words), "repeats"
    )


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove all :func:`find_repeated_spans` matches from ``text``; add ``n_words``, ``n_removed`` and ``spans``.

    Repeats are detected on the original input. Each span is removed with its trailing whitespace and other formatting
    is preserved, so null texts, empty texts and texts without repeats are unchanged. Texts may have any length. Null
    and duplicate ids are handled by :func:`deduplicate_by_key`. Other columns are preserved unless they collide with
    an added column or ``_cut``. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs.drop("n_words", "n_removed", "spans", "_cut"))
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return (
        _join_spans(docs, find_repeated_spans(docs, window_words), "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("_cut", remove_spans_udf("text", "spans"))
        .withColumns(
            {name: F.col("_cut")[name] for name in ("text", "n_words", "n_removed")}
        )
        .drop("_cut")
    )


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join ``spans`` to ``docs`` with a sort-merge hint to prevent a broadcast.

    Spans grow with the corpus and compress so well that Spark would underestimate their size.
    """
    return docs.join(spans.hint("merge"), "doc_id", how)


def _build_repeat_spans(
    layout: RecordLayout, records: DataFrame, n_buckets: int, start: int, stop: int
) -> DataFrame:
    """Merge, per document, the ranges from ``start`` to ``stop`` relative to each position with a duplicate key."""
    repeats_df = layout.reduce(
        records, n_buckets, partial(_find_repeats, n_buckets), _POSITION_LAYOUT.schema
    )
    return _POSITION_LAYOUT.reduce(
        repeats_df, n_buckets, partial(_merge_ranges, start, stop), _SPANS_SCHEMA
    )


def _index_and_probe(
    block_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.split(batch["text"])
        rows, positions, hashes = words.build_shingles(
            words.hashes(tokens), tokens.offsets, block_words
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        is_block = positions % block_words == 0
        yield from _pack_distinct(
            _ANCHORS, n_buckets, hashes, hashes, doc_ids, positions, is_block
        )


def _extend_hits(
    window_words: int, n_buckets: int, secret: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.split(batch["text"])
        rows, starts, stops = _flatten_spans(batch["spans"])
        counts = np.maximum(
            np.minimum(stops, np.diff(tokens.offsets)[rows] - window_words + 1)
            - starts,
            0,
        )
        rows, positions, hashes = (
            np.repeat(rows, counts),
            expand_ranges(starts, counts),
            words.compute_keyed_hashes(tokens, secret),
        )
        keys, bucket_hashes = (
            words.compute_rolling_hashes(hashes, window_words, seed)[
                tokens.offsets[rows] + positions
            ]
            for seed in (0, 1)
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        yield from _pack_distinct(
            _WINDOWS,
            n_buckets,
            keys,
            bucket_hashes,
            doc_ids,
            positions,
            np.ones(len(keys), bool),
        )


def _pack_distinct(
    layout: RecordLayout,
    n_buckets: int,
    keys: np.ndarray,
    bucket_hashes: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    is_candidate: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit each key once per batch. Positions that repeat within the batch are bucketed by document to avoid skew."""
    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = np.bincount(key_codes)
    is_unique = counts[key_codes] == 1
    representatives = np.empty(len(counts), np.int64)
    representatives[key_codes] = np.arange(len(key_codes))
    is_unresolved = is_candidate & is_unique
    unresolved = np.flatnonzero(is_unresolved)
    known = np.flatnonzero(is_candidate & ~is_unique)
    seen = representatives[~is_unresolved[representatives]]
    buckets = hash_to_bucket(bucket_hashes, n_buckets)
    yield layout.pack(
        buckets[unresolved],
        key=keys[unresolved],
        doc=doc_ids[unresolved],
        place=positions[unresolved],
    )
    yield layout.pack(buckets[seen], seen=keys[seen])
    yield layout.pack(
        id_to_bucket(doc_ids[known], n_buckets),
        known_doc=doc_ids[known],
        known_place=positions[known],
    )


def _find_repeats(n_buckets: int, fields: Fields) -> pa.RecordBatch:
    sorted_keys = np.sort(np.concatenate([fields["key"], fields["seen"]]))
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_repeated = np.asarray(pc.is_in(pa.array(fields["key"]), repeated_keys))
    doc_ids, positions = (
        np.concatenate([fields[name][is_repeated], fields[f"known_{name}"]])
        for name in ("doc", "place")
    )
    return _POSITION_LAYOUT.pack(
        id_to_bucket(doc_ids, n_buckets), doc=doc_ids, place=positions
    )


def _merge_ranges(start: int, stop: int, fields: Fields) -> pa.RecordBatch:
    order = np.lexsort((fields["place"], fields["doc"]))
    doc_ids = fields["doc"][order]
    positions = fields["place"][order]
    span_offsets = run_offsets(
        doc_ids, np.cumsum(np.diff(positions, prepend=0) > stop - start)
    )
    first_idx = span_offsets[:-1]
    last_idx = span_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [np.maximum(positions[first_idx] + start, 0), positions[last_idx] + stop],
        ["start", "stop"],
    )
    doc_offsets = run_offsets(doc_ids[first_idx])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_idx[doc_offsets[:-1]]],
            "spans": to_list_array(spans, doc_offsets),
        }
    )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch row index, start and stop of every span."""
    flat_spans = spans.flatten()
    return (
        spans.value_parent_indices().to_numpy(),
        flat_spans.field("start").to_numpy(),
        flat_spans.field("stop").to_numpy(),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in rebatch_by_size(
        [pa.record_batch({"text": texts, "spans": spans})], "text"
    ):
        tokens = words.split(batch["text"])
        text_offsets = flatten_bytes(batch["text"])[1]
        rows, starts, stops = _flatten_spans(batch["spans"])
        word_starts = np.append(tokens.starts, len(tokens.data))
        byte_starts = word_starts[tokens.offsets[rows] + starts]
        byte_lengths = (
            np.minimum(
                word_starts[tokens.offsets[rows] + stops], text_offsets[rows + 1]
            )
            - byte_starts
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        deduped_offsets = text_offsets - lengths_to_offsets(byte_lengths)[span_offsets]
        deduped_texts = to_binary_array(
            np.delete(tokens.data, expand_ranges(byte_starts, byte_lengths)),
            deduped_offsets,
        ).view(pa.string())
        columns = {
            "text": pc.if_else(batch["text"].is_valid(), deduped_texts, None),
            "n_words": np.diff(tokens.offsets),
            "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)
