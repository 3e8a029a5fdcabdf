"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' word shingles.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang, "One
permutation hashing", 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Only the lowest bits of each
bin are stored, and the estimate is corrected for chance collisions (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from nightyield.llm.batches import (
    TokenizedWords,
    to_list_array,
    mix64,
    map_text_slices,
    bounds_to_row_indices,
    shingle_ranges,
)

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Fingerprinting scheme. Fingerprints are comparable only under the same settings; the defaults use 128 bytes."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and bins times bits a multiple of 64"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's MinHash bins, bit-packed into an array of longs.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
        a single shingle. Null and blank texts share one fingerprint, which is dissimilar to all others.
        """
        return map_text_slices(text, self._pack, "array<long>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(low_bit_mask)
            )

        distance = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        return when(
            distance.isNotNull(),
            greatest(1 - distance / (self.bins * (1 - 0.5**self.bits)), lit(0.0)),
        )

    def _pack(self, texts: pa.LargeStringArray) -> pa.ListArray:
        words = TokenizedWords(texts)
        starts, ends, bounds = shingle_ranges(
            words.bounds[:-1], words.bounds[1:], self.shingle_words
        )
        hashes = words.hash(starts, ends)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY, np.uint64)
        np.minimum.at(
            min_hashes,
            bounds_to_row_indices(bounds) * self.bins
            + ((hashes >> 32) * self.bins >> 32).view(np.int64),
            hashes,
        )

        # Rehash with a per-bin salt, so that bins densified from the same hash have independent chance collisions.
        salted = mix64(
            self._densified(min_hashes.reshape(-1, self.bins))
            ^ mix64(np.arange(self.bins, dtype=np.uint64))
        )
        fields = (salted & ((1 << self.bits) - 1)).reshape(-1, 64 // self.bits)
        packed = np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        )
        return to_list_array(
            np.arange(len(texts) + 1) * (self.bins * self.bits // 64),
            packed.view(np.int64),
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        sort_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        np.fill_diagonal(sort_keys, 0)
        probes = sort_keys.argsort(
            axis=1
        )  # probes[bin, attempt] is the bin to try; each bin tries itself first
        probe_ranks = np.ascontiguousarray(
            probes.argsort(axis=1).T, np.min_scalar_type(self.bins - 1)
        )
        bin_indices = np.arange(self.bins)
        is_filled = min_hashes != _EMPTY
        for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
            min_hashes[row] = min_hashes[
                row, probes[bin_indices, probe_ranks[is_filled[row]].min(axis=0)]
            ]
        return min_hashes


def with_fingerprints(
    documents: DataFrame, scheme: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. All rows are kept, including duplicates.

    Texts are never truncated, and empty input gives an empty result.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint("text"))


def longs_to_hex(longs: Column | str) -> Column:
    """Encode an array of longs as a lowercase hex string, with 16 digits per element."""
    return lower(
        array_join(transform(longs, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
