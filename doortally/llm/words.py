"""Word splitting and window hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from doortally.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    ranges,
    run_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at index ``offsets[t]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> "Words":
        """Split texts into words. Null texts have no words, and ``fold_case`` lowercases only ASCII A-Z."""
        data, text_offsets = get_bytes_and_offsets(texts)
        if fold_case:
            data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Each distinct word is hashed only once."""
        words = pack(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[words.indices]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, with per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def rolling_hashes(
        self,
        window_starts: np.ndarray,
        width: np.ndarray | int,
        base: np.uint64 = GOLDEN_GAMMA,
    ) -> np.ndarray:
        """Compute Rabin-Karp hashes, modulo 2**64, of the windows at ``window_starts``. ``base`` must be odd.

        A window's hash is a polynomial in ``base`` with the word hashes as coefficients. Subtracting two prefix sums
        is equivalent to rolling the hash word by word, takes constant time per window and can be vectorized.
        """
        base_inverse = np.uint64(pow(int(base), -1, 1 << 64))
        prefix_sums = lengths_to_offsets(
            self.hashes * np.cumprod(np.full(len(self.hashes), base_inverse)), np.uint64
        )
        window_ends = window_starts + width
        return mix64(
            (prefix_sums[window_ends] - prefix_sums[window_starts])
            * np.cumprod(np.full(len(self.hashes), base))[window_ends - 1]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle hashes, with offsets.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return self.rolling_hashes(
            ranges(self.offsets[:-1], counts), np.repeat(widths, counts)
        ), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, with offsets."""
        hashes, offsets = self.shingles(width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = run_offsets(hashes, offsets_to_segment_ids(offsets))[:-1]
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
