"""Byte-level BPE that applies ranked merges to each distinct word using Spark's higher-order functions.

Encoding runs as three narrow transformations in one stage, so no text is shuffled. Each task dictionary-encodes the
words in its texts and emits a word only on its first occurrence; Spark folds the merges over those words; and the
task then assembles each text's token ids from those of its words. Decoding is a single column expression.
"""

import base64
import heapq
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Regex, normalizers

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
    large_literal,
    choose_partition_count,
    count_text_bytes,
    select_texts,
)
from kickcast.llm.lexicon import Lexicon, RaggedArray, SegmentCache, SequenceStore

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The fold is quadratic in word length, so longer words use an equivalent heap-based merge.
MAX_FOLDED_BYTES = 256

# Each pair of adjacent tokens is packed into a long. From high to low bits: merge rank, position, left id, right id.
_ID_BITS = 18
_POSITION_SHIFT = 2 * _ID_BITS
_RANK_SHIFT = _POSITION_SHIFT + (MAX_FOLDED_BYTES - 1).bit_length()
_SENTINEL_ID = (1 << _ID_BITS) - 1
_MAP_SLOTS = 16381
_BATCH_BYTES = 1 << 20

# Each row is either a new word (its bytes or precomputed token ids) or a text (its word ids, in "numbers").
_WORDS_AND_TEXTS_SCHEMA = pa.schema(
    {
        "generation": pa.int32(),
        "word": pa.list_(pa.int16()),
        "ids": pa.list_(pa.int32()),
        "doc_id": pa.int64(),
        "numbers": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def encode(
    docs: DataFrame, ranks: Ranks, memory_bytes: int = lexicon.MEMORY_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, encoding each match of ``SPLIT_PATTERN`` independently.

    There are no special tokens. Null or empty text yields no ids, and texts and words may be of any length. Rows
    are independent, so null and duplicate document ids pass through. Rank ties are resolved by merging the leftmost
    pair first. Other columns are ignored, and empty input produces empty output.
    """
    if (
        any(bytes([value]) not in ranks for value in range(256))
        or max(ranks.values()) >= _SENTINEL_ID
    ):
        raise ValueError(
            f"the vocabulary must rank every single byte, and all ranks must be below {_SENTINEL_ID}"
        )
    spark = docs.sparkSession
    texts = select_texts(docs)
    merges, unmerged = _build_merge_ranks(ranks)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    encode_words = partial(
        _dictionary_encode_words,
        _split_pattern(),
        broadcast_ranks,
        unmerged,
        memory_bytes,
    )
    byte_ids = large_literal(
        [ranks[bytes([value])] for value in range(256)], "array<bigint>"
    )
    merged_ids = _let(
        _build_rank_map(merges), partial(_fold_merges, F.col("word"), byte_ids)
    )
    return (
        texts.coalesce(
            choose_partition_count(spark, count_text_bytes(texts), lexicon.TASK_BYTES)
        )
        .mapInArrow(encode_words, from_arrow_schema(_WORDS_AND_TEXTS_SCHEMA))
        .select(
            "generation",
            F.coalesce("ids", merged_ids).alias("ids"),
            "doc_id",
            "numbers",
        )
        .mapInArrow(_assemble_token_ids, "doc_id long, token_ids array<int>")
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. A null array yields null; an unknown or null id raises an error."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    vocab = large_literal(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        "array<binary>",
    ).cast("array<string>")
    unknown_id_error = F.raise_error("a token id is not in the vocabulary")
    tokens = F.transform(
        token_ids, lambda rank: F.coalesce(F.get(vocab, rank), unknown_id_error)
    )
    return F.array_join(tokens, "").cast("binary")


@cache
def _split_pattern() -> str:
    """Restrict ``SPLIT_PATTERN`` to letters and numbers known to ``tokenizers``, as ``regex`` uses a newer Unicode."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    pattern = SPLIT_PATTERN
    for char_class, ascii_range in ((r"\p{L}", "a-zA-Z"), (r"\p{N}", "0-9")):
        class_chars = "".join(regex.findall(f"{char_class}+", all_chars))
        unknown_chars = normalizers.Replace(Regex(f"{char_class}+"), "").normalize_str(
            class_chars
        )
        excluded = np.frombuffer(unknown_chars.encode("utf-32-le"), "<u4")
        ranges = map(
            r"\U{:08x}-\U{:08x}".format,
            np.setdiff1d(excluded, excluded + 1),
            np.setdiff1d(excluded, excluded - 1),
        )
        if len(excluded):
            pattern = pattern.replace(
                char_class, f"[{ascii_range}[{char_class}--[{''.join(ranges)}]]]"
            )
    return pattern


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _build_merge_ranks(ranks: Ranks) -> tuple[dict[int, int], list[bytes]]:
    """Return the rank of each mergeable pair of token ids, and the tokens that no merge produces.

    Regardless of context, a token is always formed from the last two tokens left when merging its own bytes.
    """
    merges, unmerged = {}, []
    for token, rank in ranks.items():
        part_ids = _merge_by_heap(token, ranks)
        if len(part_ids) == 2:
            merges[part_ids[0] << _ID_BITS | part_ids[1]] = rank
        elif len(part_ids) > 2:
            unmerged.append(token)
    return merges, unmerged


def _build_rank_map(merges: Mapping[int, int]) -> Column:
    """Build a literal of merge ranks, bucketed by key into small maps because Spark map lookups are linear scans."""
    slots = [{} for _ in range(_MAP_SLOTS)]
    for key, rank in merges.items():
        slots[key % _MAP_SLOTS][key] = rank << _RANK_SHIFT
    return large_literal(slots, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )


def _fold_merges(word: Column, byte_ids: Column, rank_map: Column) -> Column:
    """Compute the token ids of a word given as an array of byte values.

    The accumulator is the array of packed pairs, with the last token paired with a sentinel. The minimum is the
    leftmost pair with the lowest rank. Each step removes it and writes its rank, the merged token's id, into both
    neighbouring pairs.
    """
    sentinel_rank = _SENTINEL_ID << _RANK_SHIFT
    ids_mask = (1 << _POSITION_SHIFT) - 1

    def with_rank(pair: Column) -> Column:
        key = pair.bitwiseAND(ids_mask)
        return pair.bitwiseOR(
            F.coalesce(rank_map[key % _MAP_SLOTS][key], F.lit(sentinel_rank))
        )

    def pack_byte_pair(value: Column, position: Column) -> Column:
        right = F.coalesce(byte_ids[F.get(word, position + 1)], F.lit(_SENTINEL_ID))
        left = F.shiftleft(byte_ids[value], _ID_BITS)
        return (
            F.shiftleft(position.cast("long"), _POSITION_SHIFT)
            .bitwiseOR(left)
            .bitwiseOR(right)
        )

    def merge_at(pairs: Column, merge_index: Column) -> Column:
        merged_id = F.shiftright(pairs[merge_index], _RANK_SHIFT)
        non_rank_mask = (1 << _RANK_SHIFT) - 1

        def with_merged_id(pair: Column, shift: int) -> Column:
            return with_rank(
                pair.bitwiseAND(non_rank_mask ^ _SENTINEL_ID << shift).bitwiseOR(
                    F.shiftleft(merged_id, shift)
                )
            )

        def update_pair(pair: Column, index: Column) -> Column:
            right_cases = F.when(index > merge_index, pair).when(
                index == merge_index, with_merged_id(pair, _ID_BITS)
            )
            return right_cases.when(
                index == merge_index - 1, with_merged_id(pair, 0)
            ).otherwise(pair)

        return F.transform(F.array_remove(pairs, pairs[merge_index]), update_pair)

    def merge_best_pair(pairs: Column, _: Column) -> Column:
        merge_index = (
            F.array_position(
                pairs, F.least(F.array_min(pairs), F.lit(sentinel_rank - 1))
            ).cast("int")
            - 1
        )
        return _let(
            merge_index,
            lambda index: F.when(index < 0, pairs).otherwise(merge_at(pairs, index)),
        )

    pairs = F.aggregate(
        word, F.transform(F.transform(word, pack_byte_pair), with_rank), merge_best_pair
    )
    return F.transform(
        pairs,
        lambda pair: F.shiftright(pair, _ID_BITS).bitwiseAND(_SENTINEL_ID).cast("int"),
    )


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the same merges as :func:`_fold_merges` in O(n log n), skipping any merge that spans the whole word."""
    size, heap = len(word), []
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    is_start = bytearray([1]) * size

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and (stop := next_start[next_start[start]]) <= size
            and stop - start < size
            and word[start:stop] in ranks
        ):
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if is_start[start] and next_start[next_start[start]] == stop:
            is_start[next_start[start]] = 0
            next_start[start], prev_start[stop] = stop, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        ranks[word[start : next_start[start]]]
        for start in range(size)
        if is_start[start]
    ]


def _dictionary_encode_words(
    pattern: str,
    ranks: Broadcast,
    unmerged: list[bytes],
    memory_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's new words, then its texts as word ids. Word ids restart at 0 in each generation."""
    find_words = regex.compile(pattern, regex.VERSION1).findall
    pending_words = []

    def encode_segments(dictionary: Lexicon, segments: pa.Array) -> RaggedArray:
        segment_words = list(
            map(
                find_words,
                segments.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            )
        )
        word_ids, new_words = dictionary.number(
            pa.array(list(chain.from_iterable(segment_words)), pa.large_string())
        )
        pending_words.append(new_words)
        return word_ids, lengths_to_offsets(
            np.fromiter(map(len, segment_words), np.int64, len(segment_words))
        )

    def build_batch(n_rows: int, **arrays: pa.Array) -> pa.RecordBatch:
        arrays["generation"] = np.full(n_rows, generation, np.int32)
        columns = [
            arrays.get(field.name, pa.nulls(n_rows, field.type))
            for field in _WORDS_AND_TEXTS_SCHEMA
        ]
        return pa.record_batch(columns, _WORDS_AND_TEXTS_SCHEMA)

    generation, word_lexicon, segment_cache = 0, Lexicon(), None
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        if word_lexicon.size > memory_bytes:
            generation, word_lexicon, segment_cache = generation + 1, Lexicon(), None
        # Re-splitting a segment is far cheaper than re-merging a word, so the segment cache is evicted sooner.
        if segment_cache is None or segment_cache.lexicon.size > memory_bytes // 4:
            segment_cache = SegmentCache(partial(encode_segments, word_lexicon))
        word_ids = to_binary_array(*segment_cache(batch["text"]))
        new_words = pending_words.pop()
        yield build_batch(
            len(new_words), **_prepare_word_columns(new_words, ranks, unmerged)
        )
        yield build_batch(len(batch), doc_id=batch["doc_id"], numbers=word_ids)


def _prepare_word_columns(
    words: pa.Array, ranks: Broadcast, unmerged: list[bytes]
) -> dict[str, pa.Array]:
    """Build byte arrays for the fold, and precompute ids for overlong words and tokens that no merge produces."""
    data, offsets = flatten_bytes(words)
    is_unmerged = pc.is_in(words, pa.array(unmerged, words.type)).to_numpy(
        zero_copy_only=False
    )
    ids = [None] * len(words)
    for index in np.flatnonzero(is_unmerged | (np.diff(offsets) > MAX_FOLDED_BYTES)):
        word = words[index].as_py()
        ids[index] = (
            [ranks.value[word]]
            if word in ranks.value
            else _merge_by_heap(word, ranks.value)
        )
    return {
        "word": to_list_array(data.astype(np.int16), offsets),
        "ids": pa.array(ids, pa.list_(pa.int32())),
    }


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word ids into token ids. Relies on the row order produced by :func:`_dictionary_encode_words`."""
    generation = None
    for batch in rebatch_by_size(batches, "numbers", _BATCH_BYTES):
        for run in split_by_key_runs(
            batch, batch["generation"], batch["numbers"].is_valid()
        ):
            if run["generation"][0].as_py() != generation:
                generation = run["generation"][0].as_py()
                word_tokens = SequenceStore()
            if run["numbers"].null_count:
                word_tokens.extend(*flatten_values(run["ids"]))
            else:
                data, offsets = flatten_bytes(run["numbers"])
                token_ids = to_list_array(
                    *word_tokens.spell(data.view(np.int32), offsets // 4)
                )
                yield pa.record_batch({"doc_id": run["doc_id"], "token_ids": token_ids})
