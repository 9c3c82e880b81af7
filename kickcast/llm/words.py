"""Vectorized tokenization and n-gram hashing for text batches, without allocating a Python object per word."""

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kickcast.functions.hashing import GOLDEN, mix64
from kickcast.llm.arrays import flatten_bytes, expand_ranges

# Lookup tables marking which byte values count as word characters.
NOT_WHITE_SPACE = bytes(value not in b" \t\n\v\f\r" for value in range(256))
ALPHANUMERIC = bytes(value >= 128 or chr(value).isalnum() for value in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """A tokenized batch: word byte ranges in ``data``, with ``offsets`` indexing each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Word n-grams, each with its batch row index, starting word position within that row, and hash."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def split(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Tokenize each text into maximal runs of the bytes flagged in ``word_bytes``."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    stops = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return Words(data, starts, stops, np.searchsorted(starts, text_offsets))


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize each text into lowercase alphanumeric words."""
    return split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "),
        ALPHANUMERIC,
    )


def hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    lengths = words.stops - words.starts
    result = mix64(
        lengths.astype(np.uint64) * GOLDEN
        ^ chunks[words.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        result[pending] = mix64(
            result[pending]
            ^ chunks[words.starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for index in pending:
        result[index] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[index] : words.stops[index]]
        )
    return result


def compute_keyed_hashes(words: Words, secret: int) -> np.ndarray:
    """Compute word hashes keyed by ``secret`` to resist crafted collisions when results rely on hashes alone.

    The length and each 4-byte chunk are multiplied by secret coefficients and summed (Lemire and Kaser 2014), so any
    two distinct words collide with probability below 2 ** -32 over the choice of secret.
    """
    (base, length_factor), *factors = np.random.default_rng(secret).integers(
        0, 2**64, (_LONG_WORD_BYTES // 8 + 1, 2), "u8"
    )
    chunks = np.ndarray(
        len(words.data),
        "<u8",
        np.concatenate([words.data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = words.stops - words.starts
    sums = base + lengths.astype(np.uint64) * length_factor
    pending = slice(None)
    for offset, (low_factor, high_factor) in zip(
        range(0, _LONG_WORD_BYTES, 8), factors
    ):
        remaining = lengths[pending] - offset
        chunk = (
            chunks[words.starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        sums[pending] += (chunk & _LOW_BYTES[4]) * low_factor + (
            chunk >> np.uint64(32)
        ) * high_factor
        pending = pending[remaining > 8] if offset else np.flatnonzero(remaining > 8)
    for index in pending:
        word = words.data[words.starts[index] : words.stops[index]]
        sums[index] = int.from_bytes(
            hashlib.blake2b(word, digest_size=8, key=base.tobytes()).digest()
        )
    return mix64(sums)


def compute_rolling_hashes(
    word_hashes: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeated doubling. Different seeds give independent hashes."""
    result = mix64(word_hashes + np.uint64(seed)) if seed else word_hashes
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        result = mix64(
            result[:-step] * GOLDEN + result[step:] + np.uint64(current_width)
        )
    return result


def build_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int, seed: int = 0
) -> Shingles:
    """Build all shingles of ``width`` words in order, without crossing text boundaries."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = expand_ranges(offsets[:-1], counts)
    return Shingles(
        rows,
        starts - offsets[rows],
        compute_rolling_hashes(word_hashes, width, seed)[starts],
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the updated row offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
