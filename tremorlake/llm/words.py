"""Vectorized word tokenization and n-gram hashing, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
    mix64,
)

# Word character classes. Both match every non-ASCII byte, so they can be applied directly to UTF-8 bytes.
NON_SPACE = rb"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, char_class: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of `char_class` bytes, optionally lowercasing A-Z. Nulls yield no words."""
        data, byte_bounds = flatten_bytes(pc.ascii_lower(texts) if lower else texts)
        lookup = np.zeros(256, bool)
        lookup[list(b"".join(re.findall(char_class, bytes(range(256)))))] = True
        in_word = np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[byte_bounds] = False
        return cls(
            data,
            byte_bounds,
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize texts, lowercasing ASCII letters and treating ASCII punctuation as a separator."""
        return cls.of(texts, LOWER_ALPHANUMERIC, lower=True)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spellings(self) -> pa.Array:
        """Return all words as a binary array."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        return binary_array(self.data, offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces and return them as a binary array."""
        return pc.binary_join(
            list_array(self.spellings().cast(pa.binary()), self.counts), b" "
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
        return (
            pc.index_in(self.spellings(), value_set=vocabulary).fill_null(-1).to_numpy()
        )

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the text of each span of words. Spans may overlap."""
        view = self.data.data
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return pa.array([view[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed from its length and all of its 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_BASE
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        word_indices = np.repeat(long_words, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks - offsets.view(np.uint64) * _HASH_BASE),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def run_hashes(
        self, start_indices: np.ndarray, width: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram, at a cost independent of `width`."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + width] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the word hashes weighted by powers of the base, and the modular inverses of those powers."""
        powers, inverse_powers = (
            np.full(len(self.starts), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        return (
            np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * powers))),
            inverse_powers,
        )
