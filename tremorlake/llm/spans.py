"""Utilities for merging word spans and removing them from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    list_lengths,
    struct_array,
)
from tremorlake.llm.words import Words

# Zero-based word offsets within each text; the end is exclusive.
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

CUT_RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed {SPANS_SCHEMA}"


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge adjacent or overlapping ones within each text. Word offsets are global across texts."""
    order = np.argsort(starts, kind="stable")
    text_ids = text_ids[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    return text_ids[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_global_spans(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to global start and end word offsets across all texts."""
    text_offsets = np.repeat(words.bounds[:-1], list_lengths(spans))
    flat_spans = spans.flatten()
    return (
        flat_spans.field("start").to_numpy() + text_offsets,
        flat_spans.field("end").to_numpy() + text_offsets,
    )


def cut_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Remove the spans, preserving surrounding separators, and return the `CUT_RESULT_SCHEMA` columns."""
    text_ids, starts, ends = merge_spans(words.text_of(starts), starts, ends)
    data, byte_bounds = flatten_bytes(texts)
    byte_starts = words.starts[starts]
    byte_ends = words.ends[ends - 1]

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(np.int64)

    segment_lengths = np.diff(
        np.column_stack((byte_starts, byte_ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cleaned = binary_array(
        data[keep_mask],
        byte_bounds - lengths_to_offsets(sum_per_text(byte_ends - byte_starts)),
    )
    text_offsets = words.bounds[text_ids]
    return {
        "text": pc.if_else(
            texts.is_valid(), cleaned.cast(pa.binary()).view(pa.string()), None
        ),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(sum_per_text(ends - starts)),
        "removed": list_array(
            struct_array(start=starts - text_offsets, end=ends - text_offsets),
            sum_per_text(),
        ),
    }
