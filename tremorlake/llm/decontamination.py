"""Remove benchmark contamination from training documents.

Benchmark items are normalised and indexed in a suffix automaton, which is broadcast so documents can
be scanned without a shuffle. A benchmark too large for one automaton is split into size-limited
chunks, and each additional chunk costs one more pass over the documents.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tremorlake.llm.arrays import find_runs, struct_array
from tremorlake.llm.batches import batched_udf
from tremorlake.llm.corpus import merge_struct_fields
from tremorlake.llm.spans import (
    CUT_RESULT_SCHEMA,
    SPANS_SCHEMA,
    cut_spans,
    to_global_spans,
)
from tremorlake.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tremorlake.llm.words import Words
from tremorlake.operators.skew import salted_join
from tremorlake.sources.scratch import materialized

MIN_WORDS = 10

# Limit on benchmark text per automaton. An automaton uses about 80 times the memory of its text.
PART_CHARACTERS = 3_000_000


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = 1.0,
    max_chunk_chars: int = PART_CHARACTERS,
) -> DataFrame:
    """Remove passages matching `benchmark` (item_id, text) from the `text` column of `docs`.

    A match is a sequence of consecutive words from an item, ignoring ASCII case and punctuation, that has
    at least `min_words` words or covers `min_coverage` of the item. Adds n_words, n_removed, the `removed`
    spans and the sorted `item_ids`. Matching runs on the original text; the cleaned text is not rescanned.

    Texts are processed independently, so duplicate rows and rows with a null id are cleaned too. Null text
    stays null. Items without words match nothing; items with a null id are removed but not reported.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    sc = docs.sparkSession.sparkContext
    matchers = (
        sc.broadcast(_ContaminationMatcher(chunk, min_words, min_coverage))
        for chunk in _iter_benchmark_chunks(benchmark, max_chunk_chars)
    )
    keyed_df = docs.select(
        F.struct("*").alias("doc"),
        F.md5(F.ifnull("text", F.lit(""))).alias("digest"),
        "doc_id",
    )
    unmarked_df = keyed_df.selectExpr(
        "*",
        f"cast(null AS {SPANS_SCHEMA}) AS removed",
        "cast(null AS array<string>) AS item_ids",
    )

    matcher_bc = next(matchers)
    prior_matches_df = None
    for next_matcher_bc in matchers:
        matches_df = unmarked_df.select(
            "digest", _remove_contamination(matcher_bc).alias("found")
        ).filter("found.n_removed > 0")
        matches_df = matches_df.select(
            "digest", "found.removed", "found.item_ids"
        ).distinct()
        matcher_bc = next_matcher_bc
        prior_matches_df = materialized(
            matches_df.unionByName(prior_matches_df) if prior_matches_df else matches_df
        )
    if prior_matches_df is None:
        return merge_struct_fields(unmarked_df, _remove_contamination(matcher_bc))
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("removed", "item_ids")
    ]
    marked_df = salted_join(
        keyed_df,
        prior_matches_df.groupBy("digest").agg(*agg_exprs),
        "digest",
        "doc_id",
        "left",
    )
    return merge_struct_fields(marked_df, _remove_contamination(matcher_bc))


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_chunk_chars: int
) -> Iterator[list[Row]]:
    """Yield the items in one or more chunks, holding only one chunk and one partition in memory at a time."""
    items_df = benchmark.selectExpr("string(item_id) AS name", "text").filter(
        "text != ''"
    )
    chunk, chunk_chars = [], 0
    for item in items_df.toLocalIterator():
        if chunk and chunk_chars + len(item.text) > max_chunk_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append(item)
        chunk_chars += len(item.text)
    yield chunk


def _remove_contamination(matcher_bc: Broadcast) -> Column:
    """Build a column that cleans `doc.text`, merging new matches with those in `removed` and `item_ids`."""

    def clean_batch(
        texts: pa.Array, prior_spans: pa.ListArray, prior_ids: pa.ListArray
    ) -> pa.StructArray:
        words = Words.normalised(texts)
        spans, matched_ids = matcher_bc.value.leaks(words)
        result = cut_spans(
            texts, words, *np.hstack((spans, to_global_spans(words, prior_spans)))
        )
        item_ids = [
            sorted(ids.union(prior or ()) - {None})
            for ids, prior in zip(matched_ids, prior_ids.to_pylist())
        ]
        return struct_array(
            **result, item_ids=pa.array(item_ids, pa.list_(pa.string()))
        )

    return batched_udf(
        clean_batch,
        f"{CUT_RESULT_SCHEMA}, item_ids array<string>",
        "doc.text",
        "removed",
        "item_ids",
    )


class _ContaminationMatcher:
    """Suffix automaton over benchmark items, with a bigram prefilter to skip text that cannot match."""

    def __init__(self, items: Sequence[Row], min_words: int, min_coverage: float):
        words = Words.normalised(pa.array([item.text for item in items], pa.string()))
        self._vocabulary = words.spellings().unique()
        word_ids = words.numbers_in(self._vocabulary)
        entries = [
            BenchmarkItem(
                item.name,
                item_words.tolist(),
                min(min_words, math.ceil(min_coverage * len(item_words))),
            )
            for item, item_words in zip(items, np.split(word_ids, words.bounds[1:-1]))
            if len(item_words)
        ]
        self._automaton = SuffixAutomaton(entries)
        self._shortest = min((entry.window for entry in entries), default=min_words)
        self._pairs = np.append(
            np.unique(self._pair_keys(word_ids[:-1], word_ids[1:])),
            np.iinfo(np.int64).max,
        )

    def leaks(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """Return a (2, n) array of match starts and ends, and the ids of the items matched in each text."""
        word_ids = words.numbers_in(self._vocabulary)
        starts, lengths = self._possible_stretches(word_ids, words.bounds)
        spans = []
        item_ids = [set() for _ in words.counts]
        for text_idx, offset, length in zip(
            words.text_of(starts).tolist(), starts.tolist(), lengths.tolist()
        ):
            for start, end, matched_ids in self._automaton.windows_in(
                word_ids[offset : offset + length].tolist()
            ):
                spans.append((offset + start, offset + end))
                item_ids[text_idx] |= matched_ids
        return np.array(spans, np.int64).reshape(-1, 2).T, item_ids

    def _possible_stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of candidate spans.

        A match cannot contain a bigram that is absent from the benchmark, which rules out most text.
        """
        in_vocab = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigram_keys = self._pair_keys(word_ids[in_vocab], word_ids[in_vocab + 1])
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[in_vocab + 1] = (
            self._pairs[np.searchsorted(self._pairs, bigram_keys)] != bigram_keys
        )
        is_boundary[offsets] = True
        starts, lengths = find_runs(np.cumsum(is_boundary[:-1]))
        is_candidate = (lengths >= self._shortest) & (word_ids[starts] >= 0)
        return starts[is_candidate], lengths[is_candidate]

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * len(self._vocabulary) + right_ids
