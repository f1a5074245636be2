"""Vectorized shingling, MinHash signatures and LSH banding for batches of texts."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import (
    lengths_to_offsets,
    changes,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)
from tremorlake.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of `bands * rows` bins. Two sets are candidates if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, max_bands: int = 32
    ) -> "Banding":
        """Return the most selective banding with a false negative rate of at most `miss_rate` at `threshold`."""
        candidates = [
            cls(_bands_needed(threshold**rows, miss_rate), rows)
            for rows in range(16, 0, -1)
        ]
        return next(
            (banding for banding in candidates if banding.bands <= max_bands),
            candidates[-1],
        )


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct 64-bit shingle hashes, stored as a flat array with per-text counts."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles after lowercasing A-Z.

        A text shorter than `width` words yields one shingle, and a text with no words yields none.
        """
        words = Words.of(texts, lower=True)
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_indices = lengths_to_run_ids(counts)
        hashes = words.run_hashes(
            concat_ranges(words.bounds[:-1], counts), widths[text_indices]
        )
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        is_distinct = changes(text_indices, hashes)
        return cls(
            hashes[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(texts)),
        )

    def signatures(self, bins: int) -> np.ndarray:
        """Compute one signature per set by one-permutation hashing with optimal densification (Shrivastava, 2017).

        Each shingle is hashed once into a single bin, which keeps its minimum hash. An empty bin copies the
        first non-empty bin in its own pseudorandom probe sequence, which is the same for every set.
        """
        min_hashes = np.full(len(self.counts) * bins, _EMPTY)
        np.minimum.at(
            min_hashes,
            lengths_to_run_ids(self.counts) * bins + self._spread(bins),
            self.hashes,
        )
        min_hashes = min_hashes.reshape(-1, bins)
        densified = min_hashes.copy()
        set_indices, empty_bins = np.nonzero(
            (min_hashes == _EMPTY) & (self.counts > 0)[:, None]
        )
        for probe_bins in _probe_orders(bins):
            if not len(set_indices):
                break
            densified[set_indices, empty_bins] = probed_hashes = min_hashes[
                set_indices, probe_bins[empty_bins]
            ]
            set_indices = set_indices[probed_hashes == _EMPTY]
            empty_bins = empty_bins[probed_hashes == _EMPTY]
        return densified

    def buckets(self, banding: Banding) -> np.ndarray:
        """Return the LSH bucket key for each band of each set's signature."""
        signatures = self.signatures(banding.bands * banding.rows)
        salted_hashes = mix64(
            signatures + mix64(np.arange(signatures.shape[1], dtype=np.uint64))
        )
        return salted_hashes.reshape(-1, banding.bands, banding.rows).sum(axis=2)

    def parities(self, bitmap_words: int) -> np.ndarray:
        """Return a parity bitmap of `64 * bitmap_words` bits per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes et al., 2020).
        """
        n_bits = 64 * bitmap_words
        flip_counts = np.zeros(len(self.counts) * n_bits, np.uint8)
        np.add.at(
            flip_counts,
            lengths_to_run_ids(self.counts) * n_bits + self._spread(n_bits),
            np.uint8(1),
        )
        return np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, bitmap_words)

    def _spread(self, size: int) -> np.ndarray:
        """Map each hash uniformly to an integer in [0, size)."""
        return ((self.hashes >> 32) * size >> 32).view(np.int64)


def _bands_needed(collision_prob: float, miss_rate: float) -> int:
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


@cache
def _probe_orders(bins: int) -> np.ndarray:
    """Return the densification probe table, where entry [a, b] is the bin that bin b probes on attempt a."""
    return np.argsort(
        mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins),
        axis=0,
    )
