"""Document-level features that distinguish prose from low-quality text in any space-delimited language."""

import re

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import lengths_to_run_ids, reduce_runs, find_runs
from tremorlake.llm.words import Words

# Character classes, identified by the leading UTF-8 byte.
CHARACTER_KINDS = {
    "lower_share": rb"[a-z]",
    "upper_share": rb"[A-Z]",
    "digit_share": rb"[0-9]",
    "space_share": rb"\s",
    "punctuation_share": rb"""[.,;:'"()-]""",
    "exclamation_share": rb"[!?]",
    "symbol_share": rb"[#$%&*+/<=>@\[\\\]^_`{|}~\x00-\x08\x0E-\x1F\x7F]",
    "non_ascii_share": rb"[\xC0-\xFF]",
}

STATISTICS = (
    *CHARACTER_KINDS,
    *(
        "words",
        "mean_word_bytes",
        "longest_word_bytes",
        "short_word_share",
        "letterless_start_share",
    ),
    *(
        "distinct_word_share",
        "top_word_share",
        "distinct_triple_share",
        "top_triple_share",
    ),
    *(
        "lines",
        "words_per_line",
        "distinct_line_share",
        "top_line_share",
        "finished_line_share",
    ),
)

SHORT_WORD_BYTES = 3


def _build_byte_lookup(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([value]))) for value in range(256)])


_KIND_TABLES = np.array(
    [_build_byte_lookup(pattern) for pattern in CHARACTER_KINDS.values()], float
).T
_IS_LETTER = _build_byte_lookup(rb"[A-Za-z\x80-\xFF]")
_ENDS_SENTENCE = _build_byte_lookup(rb'[.?!"]')


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text, in `STATISTICS` order. Null or empty texts get all zeros."""
    words = Words.of(texts)
    lines = Words.of(texts, rb"[^\r\n]")
    word_lengths = words.ends - words.starts
    byte_bins = (
        np.repeat(256 * np.arange(len(texts)), np.diff(words.byte_bounds)) + words.data
    )
    char_class_counts = (
        np.bincount(byte_bins, minlength=256 * len(texts)).reshape(-1, 256)
        @ _KIND_TABLES
    )
    trigram_starts, trigram_counts = words.windows(3)
    columns = (
        char_class_counts / np.maximum(char_class_counts.sum(axis=1, keepdims=True), 1),
        words.counts,
        _mean_per_run(word_lengths, words.counts),
        reduce_runs(np.maximum, word_lengths, words.counts),
        _mean_per_run(word_lengths <= SHORT_WORD_BYTES, words.counts),
        _mean_per_run(~_IS_LETTER[words.data[words.starts]], words.counts),
        *_repetition_ratios(words.hashes, words.counts),
        *_repetition_ratios(words.run_hashes(trigram_starts, 3), trigram_counts),
        lines.counts,
        words.counts / np.maximum(lines.counts, 1),
        *_repetition_ratios(lines.hashes, lines.counts),
        _mean_per_run(_ENDS_SENTENCE[lines.data[lines.ends - 1]], lines.counts),
    )
    return np.column_stack(columns)


def _mean_per_run(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, values, counts) / np.maximum(counts, 1)


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the relative frequency of its most common item."""
    # Pack the text index and hash into one sort key; 40 hash bits are enough within a single text.
    keys = np.sort(lengths_to_run_ids(counts).view(np.uint64) << 40 | hashes >> 24)
    run_starts, frequencies = find_runs(keys)
    num_distinct = np.bincount(
        (keys[run_starts] >> 40).view(np.int64), minlength=len(counts)
    )
    return num_distinct / np.maximum(counts, 1), reduce_runs(
        np.maximum, frequencies, num_distinct
    ) / np.maximum(counts, 1)
