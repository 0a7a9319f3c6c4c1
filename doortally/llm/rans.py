"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with vectorized, interleaved lanes (Giesen, 2014).

Symbol ``i`` is assigned to lane ``i % lanes``. Each lane has a 64-bit state, and all share one stream of 32-bit words.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from doortally.llm.arrays import lengths_to_offsets

PRECISION = 20
_SLOTS = 1 << PRECISION
# Renormalization keeps each state in [2**31, 2**63) between symbols.
_STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Quantized frequencies, indexed by symbol: the number of the ``2**PRECISION`` slots allocated to each."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that reserves one slot per observed symbol and allocates the rest in proportion to counts."""
        is_present = counts > 0
        if is_present.sum() > _SLOTS:
            raise ValueError(f"There are more than {_SLOTS} different symbols.")
        cumulative_slots = np.rint(
            lengths_to_offsets(counts)
            / max(counts.sum(), 1)
            * (_SLOTS - is_present.sum())
        )
        return cls((np.diff(cumulative_slots) + is_present).astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4").tobytes())

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return lengths_to_offsets(self.frequencies, np.uint64)

    @cached_property
    def _owners(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.intp))

    def encode(self, symbols: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states, which initialize the decoder, and words in decode order."""
        frequencies = self.frequencies[symbols]
        first_slots = self._first_slots[symbols]
        if not frequencies.all():
            raise ValueError("A symbol is not in the frequency table.")
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.zeros(0, np.uint32)]
        for start in reversed(range(0, len(symbols), lanes)):
            frequency = frequencies[start : start + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            state += (
                state // frequency * (_SLOTS - frequency)
                + first_slots[start : start + lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        states = states.astype(np.uint64)
        symbols = np.empty(num_symbols, "<u4")
        words_read = 0
        for start in range(0, num_symbols, len(states)):
            state = states[: num_symbols - start]
            slot = state & (_SLOTS - 1)
            symbols[start : start + len(state)] = symbol = self._owners[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                (state >> PRECISION) * self.frequencies[symbol]
                + slot
                - self._first_slots[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return symbols
