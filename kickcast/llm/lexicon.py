"""Per-task word cache, so that a tokenizer processes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kickcast.llm import words
from kickcast.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)

RaggedArray = tuple[np.ndarray, np.ndarray]

# Target text size per task. Cache misses become less frequent as a task processes more text.
TASK_BYTES = 160 << 20
# A task resets its cache once the cached words reach this many bytes.
MEMORY_BYTES = 24 << 20

_ASCII_SPACE = bytes(value in b" \t\n\v\f\r" for value in range(256))
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_LEADS = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Lexicon:
    """Assign sequential ids to byte strings in first-seen order. Lookups are by hash, followed by an equality check."""

    def __init__(self):
        self.known = pa.array([], pa.binary())
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int32)

    @property
    def size(self) -> int:
        """Size of the cached strings in bytes."""
        return self.known.nbytes

    def number(self, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the id of each value and the newly added values. All values must be non-empty."""
        encoded = values.cast(pa.binary()).dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        hashes = words.hashes(words.Words(data, offsets[:-1], offsets[1:], offsets))
        ids = np.zeros(len(hashes), np.int32)
        new_indices = np.arange(len(hashes))
        if len(self.known):
            ids = self.numbers.take(self.hashes.searchsorted(hashes), mode="clip")
            new_indices = np.flatnonzero(
                pc.not_equal(self.known.take(ids), encoded.dictionary)
            )
        ids[new_indices], new_values = len(self.known) + np.arange(
            len(new_indices)
        ), encoded.dictionary.take(new_indices)
        hash_order = new_indices[np.argsort(hashes[new_indices])]
        insert_positions = self.hashes.searchsorted(hashes[hash_order])
        self.hashes = np.insert(self.hashes, insert_positions, hashes[hash_order])
        self.numbers = np.insert(self.numbers, insert_positions, ids[hash_order])
        self.known = pa.concat_arrays([self.known, new_values], pa.system_memory_pool())
        return ids[encoded.indices.to_numpy()], new_values


class SequenceStore:
    """Append-only store of integer sequences, indexed by :class:`Lexicon` id."""

    def __init__(self):
        self.values = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append the sequences for the next consecutive ids."""
        self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.values)])
        self.values = np.concatenate([self.values, values.astype(np.int32)])

    def spell(self, ids: np.ndarray, row_offsets: np.ndarray) -> RaggedArray:
        """Expand each id to its stored sequence, and return the values with updated row offsets."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        return (
            self.values[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[row_offsets],
        )


class SegmentCache:
    """Encode whole texts, calling ``translate`` only for segments that are not yet cached.

    A segment ends where a run of whitespace begins. GPT-2-style byte-level tokenizers never merge across
    these boundaries, so concatenating the encoded segments is equivalent to encoding the whole text.
    """

    def __init__(self, translate: Callable[[pa.Array], RaggedArray]):
        self.translate = translate
        self.lexicon = Lexicon()
        self.spellings = SequenceStore()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = flatten_bytes(texts)
        boundaries = np.sort(np.concatenate([find_segment_starts(data), text_offsets]))
        boundaries = boundaries[run_offsets(boundaries)[:-1]]
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )
        segment_ids, new_segments = self.lexicon.number(segments)
        self.spellings.extend(*self.translate(new_segments))
        return self.spellings.spell(
            segment_ids, np.searchsorted(boundaries, text_offsets)
        )


def find_segment_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where ASCII whitespace follows a character that is definitely not whitespace."""
    is_space = np.frombuffer(data.tobytes().translate(_ASCII_SPACE), bool)
    positions = np.flatnonzero(is_space[1:] & (data[:-1] > ord(" "))) + 1
    return positions[
        (data[positions - 1] < 0x80) | ~np.isin(data[positions - 2], _WIDE_SPACE_LEADS)
    ]
