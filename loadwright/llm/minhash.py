"""Word shingles and MinHash signatures using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    hash_words,
)


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets, MinHash signatures and LSH buckets.

    Two sets with Jaccard similarity s share no bucket with probability (1 - s^band_bins)^bands.
    With the defaults, that is about one in eight million at s = 0.8.
    """

    shingle_words: int = 5
    bands: int = 40
    band_bins: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text shorter than `shingle_words` yields one shingle, or none if it is null or has no
        words.
        """
        word_hashes, lengths = hash_words(texts)
        padded_starts = lengths_to_offsets(lengths + self.shingle_words)
        padded = np.zeros(padded_starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(padded_starts[:-1], lengths)] = word_hashes
        num_positions = padded_starts[-1]
        shifted = (
            padded[shift : shift + num_positions] for shift in range(self.shingle_words)
        )
        hashes = hash_rows(shifted, num_positions, self.seed)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + n])
            for start, n in zip(padded_starts, counts)
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the minimum hash in each equal-width bin of the hash range.

        An empty bin copies the first non-empty bin in its probe sequence, which is specific to the
        bin but shared by all sets (Shrivastava, "Optimal densification for fast and accurate
        minwise hashing", 2017). An empty set has an all-zero signature.
        """
        num_bins = self.bands * self.band_bins
        bin_lower_bounds = np.array(
            [2**64 * n // num_bins for n in range(num_bins)], np.uint64
        )
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        min_indices = (
            np.stack(
                [shingles.searchsorted(bin_lower_bounds) for shingles in shingle_sets]
            )
            + offsets[:-1, None]
        )
        is_filled = np.diff(min_indices, append=offsets[1:, None]) > 0
        min_hashes = np.zeros(is_filled.shape, np.uint64)
        min_hashes[is_filled] = np.concatenate(shingle_sets)[min_indices[is_filled]]

        rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for attempt in count():
            if not rows.size:
                return min_hashes
            probes = (
                hash_rows([bin_lower_bounds], num_bins, attempt) % np.uint64(num_bins)
            ).astype(np.intp)
            source_bins = probes[empty_bins]
            found = is_filled[rows, source_bins]
            min_hashes[rows[found], empty_bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's index and bin values."""
        banded = self.signatures(shingle_sets).reshape(-1, self.band_bins)
        band_indices = np.tile(np.arange(self.bands), len(shingle_sets))
        return (
            hash_rows([band_indices, *banded.T], len(banded))
            .view(np.int64)
            .reshape(len(shingle_sets), -1)
        )
