"""Document fingerprints using b-bit one-permutation MinHash with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017); and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    lit,
    shiftrightunsigned,
    when,
    zip_with,
)

from doortally.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_bytes,
    mix64,
    offsets_to_segment_ids,
)
from doortally.llm.blocks import hash_to_bucket
from doortally.llm.runtime import ship_library
from doortally.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits as arrays of longs. They are comparable only under equal settings.

    A fingerprint represents the set of a text's word shingles after ASCII case folding. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words all share one fingerprint, which is
    dissimilar to every other.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.bins, self.shingle_words) < 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words."
            )

    def add_to(self, df: DataFrame, **text_columns: Column | str) -> DataFrame:
        """Add a fingerprint column for each ``output_name=text_column`` argument. Defaults to ``fingerprint="text"``."""
        ship_library(df.sparkSession)

        @arrow_udf("array<long>")
        def fingerprint(column: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                pa.table({"text": column}).to_batches(), "text", _BATCH_BYTES
            )
            packed = np.concatenate([self.of_texts(batch["text"]) for batch in batches])
            offsets = np.arange(0, packed.size + 1, packed.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, packed.ravel().view(np.int64))

        return df.withColumns(
            {
                name: fingerprint(text)
                for name, text in (text_columns or {"fingerprint": "text"}).items()
            }
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two fingerprints, from 0 to 1. Returns null if either is null.

        The estimate is corrected for b-bit collisions, where bins with different minima match by chance.
        """
        low_bit_mask = int(
            np.array(sum(1 << bit for bit in range(0, 64, self.bits)), np.uint64).view(
                np.int64
            )
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), bit)
                for bit in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(
                    lit(low_bit_mask).cast("long")
                )
            )

        mismatch_count = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatch_count / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's fingerprint as a row of bit-packed 64-bit words."""
        hashes, offsets = Words.of(texts, fold_case=True).shingles(self.shingle_words)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            minima.ravel(),
            offsets_to_segment_ids(offsets) * np.int64(self.bins)
            + hash_to_bucket(hashes, self.bins),
            hashes,
        )
        minima[np.diff(offsets) == 0] = 0
        # Salt with the bin index so collisions stay independent when densification copies one minimum to many bins.
        rehashed = mix64(
            self._densified(minima)
            + np.arange(1, self.bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        low_bits = (rehashed & np.uint64((1 << self.bits) - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all texts."""
        densified, (rows, empty_bins) = minima.copy(), np.nonzero(minima == _EMPTY_BIN)
        probe_keys = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(self.bins, self.bins)
        for source_bins in np.argsort(probe_keys, axis=0):
            densified[rows, empty_bins] = candidates = minima[
                rows, source_bins[empty_bins]
            ]
            rows = rows[candidates == _EMPTY_BIN]
            empty_bins = empty_bins[candidates == _EMPTY_BIN]
        return densified
