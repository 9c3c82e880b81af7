"""Static range asymmetric numeral systems (rANS, Duda 2013) with interleaved lanes (Giesen 2014).

Symbol i of a block belongs to lane i modulo the number of lanes. Each lane has a 64-bit state and all lanes share
one stream of 32-bit words, so a step advances every lane with a few vectorized operations.
"""

from functools import cached_property

import numpy as np

SCALE_BITS = 20
MAX_LANES = 4096
# Enough symbols per lane to make the overhead of its eight-byte state negligible.
_SYMBOLS_PER_LANE = 256

_SCALE = np.uint64(SCALE_BITS)
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class FrequencyTable:
    """Ascending ``symbols`` and their ``frequencies``, which sum to 2 ** SCALE_BITS."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols = symbols
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize ``counts``, indexed by symbol, so that every observed symbol has a frequency of at least 1."""
        symbols = np.flatnonzero(counts)
        n_free_slots = (1 << SCALE_BITS) - len(symbols)
        if n_free_slots < 0 or not len(symbols):
            raise ValueError(f"a table holds from 1 to {1 << SCALE_BITS} symbols")
        scaled_cdf = np.cumsum(counts[symbols]) * n_free_slots // counts.sum()
        return cls(symbols, np.diff(scaled_cdf, prepend=0) + 1)

    @cached_property
    def _entry_of_symbol(self) -> np.ndarray:
        return np.searchsorted(self.symbols, np.arange(self.symbols[-1] + 1))

    @cached_property
    def _entry_of_slot(self) -> np.ndarray:
        entries = np.arange(
            len(self.symbols), dtype=np.min_scalar_type(len(self.symbols))
        )
        return np.repeat(entries, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols``, returning the final lane states, where decoding starts, and the word stream."""
        n_lanes = min(MAX_LANES, len(symbols) // _SYMBOLS_PER_LANE + 1)
        all_states = np.full(n_lanes, _STATE_LOWER_BOUND)
        word_chunks = [np.zeros(0, np.uint32)]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            entries = self._entry_of_symbol.take(symbols[offset : offset + n_lanes])
            states = all_states[: len(entries)]
            frequencies = self.frequencies.take(entries)
            overflow_lanes = np.flatnonzero(
                states >= frequencies << np.uint64(63 - SCALE_BITS)
            )
            word_chunks.append(states[overflow_lanes].astype(np.uint32))
            states[overflow_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states[:] = (quotients << _SCALE) + remainders + self.starts.take(entries)
        return all_states, np.concatenate(word_chunks[::-1])

    def decode(
        self, lane_states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Invert :meth:`encode`. Raise unless all words are read and every lane ends in the encoder's initial state."""
        all_states = lane_states.copy()
        symbols = np.empty(n_symbols, "<u4")
        n_read = 0
        for offset in range(0, n_symbols, len(all_states)):
            states = all_states[: n_symbols - offset]
            slots = states & np.uint64((1 << SCALE_BITS) - 1)
            entries = self._entry_of_slot.take(slots.view(np.int64)).astype(np.int64)
            symbols[offset : offset + len(states)] = self.symbols.take(entries)
            states[:] = (
                self.frequencies.take(entries) * (states >> _SCALE)
                + slots
                - self.starts.take(entries)
            )
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[underflow_lanes] = (
                states[underflow_lanes] << _WORD_BITS
                | words[n_read : n_read + len(underflow_lanes)]
            )
            n_read += len(underflow_lanes)
        if n_read != len(words) or (all_states != _STATE_LOWER_BOUND).any():
            raise ValueError("the block was not encoded with this frequency table")
        return symbols
