"""Posting list construction, one segment of texts at a time.

A catalog has about fifty n-grams per event, too many to shuffle and sort as individual rows.
Instead, each task inverts its texts in segments of bounded size and groups the ids that share a posting.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tremorlake.functions import text
from tremorlake.search.analyzers import Analyzer
from tremorlake.search.terms import FIELD_TOTAL_TERM
from tremorlake.session import ship_package

POSTING_LIST = "field_name string, term string, term_count int, field_length int, ids array<string>"

# A segment grows by TEXTS_PER_STEP texts at a time until its words reach SEGMENT_BYTES.
TEXTS_PER_STEP = 500
SEGMENT_BYTES = 3 * 2**20

# Longer lists are split across rows, because readers hold thousands of rows in memory at once.
IDS_PER_LIST = 256


def build_posting_lists(
    df: DataFrame, analyzer: Analyzer, fields: Sequence[str]
) -> DataFrame:
    """Build `POSTING_LIST` rows for `fields` without a shuffle, sorted by term within each segment."""

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _invert_segment(segment, analyzer) for segment in _iter_segments(batches)
        )

    ship_package(df.sparkSession.sparkContext)
    texts = df.unpivot("id", list(fields), "field_name", "text")
    tokenized = texts.selectExpr(
        "string(id) AS id", "field_name", f"{text.words('text')} AS words"
    )
    return tokenized.mapInArrow(invert_partition, POSTING_LIST)


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), TEXTS_PER_STEP):
            buffer.append(batch.slice(start, TEXTS_PER_STEP))
            buffered_bytes += buffer[-1]["words"].nbytes
            if buffered_bytes >= SEGMENT_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _invert_segment(texts: pa.RecordBatch, analyzer: Analyzer) -> pa.RecordBatch:
    words = texts["words"].flatten().dictionary_encode()
    # Every token also counts once towards its field total.
    term_lists = [
        word_terms and [FIELD_TOTAL_TERM, *word_terms]
        for word_terms in map(analyzer.terms_of, words.dictionary.to_pylist())
    ]
    terms = pa.array(term_lists, pa.list_(words.dictionary.type))
    vocabulary = terms.values.unique().sort()
    encoded = pa.ListArray.from_arrays(
        terms.offsets, pc.index_in(terms.values, vocabulary)
    ).take(words.indices)

    word_doc_idx = np.arange(len(texts)).repeat(
        texts["words"].value_lengths().fill_null(0).to_numpy()
    )
    terms_per_word = encoded.value_lengths().to_numpy()
    lengths = np.bincount(
        word_doc_idx[terms_per_word > 0], minlength=len(texts)
    ).astype(np.int32)
    fields = texts["field_name"].dictionary_encode().indices.to_numpy()
    # Sort so that texts with the same field and length are adjacent and can share posting lists.
    doc_order = np.lexsort((lengths, fields))
    texts = texts.drop_columns("words").take(doc_order)
    fields = fields[doc_order]
    lengths = lengths[doc_order]

    term_doc_idx = np.argsort(doc_order)[word_doc_idx].repeat(terms_per_word)
    pairs, counts = np.unique(
        encoded.flatten().to_numpy().astype(np.int64) << 32 | term_doc_idx,
        return_counts=True,
    )
    posting_order = np.argsort(pairs >> 32 << 32 | counts, kind="stable")
    pairs = pairs[posting_order]
    counts = counts[posting_order]
    term_idx = pairs >> 32
    doc_idx = pairs & 0xFFFFFFFF

    is_list_start = np.zeros(len(pairs), bool)
    is_list_start[::IDS_PER_LIST] = True
    for group_key in (term_idx, counts, fields[doc_idx], lengths[doc_idx]):
        is_list_start[1:] |= group_key[1:] != group_key[:-1]
    starts = np.flatnonzero(is_list_start)
    offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
    return pa.record_batch(
        {
            "field_name": texts["field_name"].take(doc_idx[starts]),
            "term": vocabulary.take(term_idx[starts]),
            "term_count": counts[starts].astype(np.int32),
            "field_length": lengths[doc_idx[starts]],
            "ids": pa.ListArray.from_arrays(offsets, texts["id"].take(doc_idx)),
        }
    )
