"""Test substring deduplication against a brute-force enumeration of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
    scattered,
)
from tremorlake.llm import phrases, substring_dedup
from tremorlake.llm.corpus import select_keyed_texts
from tremorlake.llm.substring_dedup import drop_repeated_passages, find_duplicate_spans
from tremorlake.llm.words import Words


def tokenize(text):
    return tuple((text or "").encode().split())


def find_duplicate_window_starts(rows, window):
    """For each row, return the start positions of windows that also occur in a document with a smaller ID."""
    min_doc_ids, ngrams_by_row = {}, []
    for doc_id, text in rows:
        words = tokenize(text) if doc_id is not None else ()
        ngrams_by_row.append(
            [
                b" ".join(words[start : start + window])
                for start in range(len(words) - window + 1)
            ]
        )
        for ngram in ngrams_by_row[-1]:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return [
        [n for n, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id]
        for (doc_id, _), ngrams in zip(rows, ngrams_by_row)
    ]


def expected_removed_positions(rows, window):
    return [
        {n for start in starts for n in range(start, start + window)}
        for starts in find_duplicate_window_starts(rows, window)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", max_size=25).map(" ".join)),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_small_automata_find_all_duplicate_windows(unsorted_rows, window):
    rows = sorted(unsorted_rows)
    words = Words.of(pa.array([text for _, text in rows]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "AUTOMATON_WORDS", 20)
        patch.setattr(phrases, "MAX_PHRASE_WINDOWS", 7)
        duplicate_mask = phrases.mark_duplicate_windows(
            words, np.array([doc_id for doc_id, _ in rows]), window
        )
    starts = [
        np.flatnonzero(doc_mask).tolist()
        for doc_mask in np.split(duplicate_mask, words.bounds[1:-1])
    ]
    assert starts == find_duplicate_window_starts(rows, window)


@pytest.mark.parametrize("window, holders_per_shard", [(9, 16), (12, 128)])
def test_finds_all_duplicates_across_salted_shards(spark, window, holders_per_shard):
    rng = random.Random(window)

    def generate_noise():
        return " ".join(rng.choices("abc", k=rng.randint(0, 25)))

    rows = [
        (
            doc_id,
            f"{generate_noise()} {generate_text(doc_id % 3, rng.randint(0, 20))}\n{generate_noise()}",
        )
        for doc_id in range(300)
    ]
    with scattered(spark, partitions=8, rows_per_batch=40):
        spans = find_duplicate_spans(
            corpus(spark, rows + rows[:20]), window, holders_per_shard
        ).collect()
    actual = {
        row.doc_id: {
            position for start, end in row.spans for position in range(start, end)
        }
        for row in spans
    }
    assert actual == {
        doc_id: removed
        for (doc_id, _), removed in zip(rows, expected_removed_positions(rows, window))
        if removed
    }


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    docs_df = corpus(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {generate_text(0, 60)}")
            for doc_id in range(1, 2_000)
        ],
    )
    routed_df = substring_dedup._route_to_shards(
        select_keyed_texts(docs_df).withColumn("start", F.lit(0).cast("long")),
        50,
        16,
        128,
    )
    assert routed_df.groupBy("shard").count().agg(F.max("count")).first()[0] < 250


def test_handles_edge_case_documents(spark):
    rows = edge_case_documents() + [
        (1_000, f"new {generate_text(903, 200_000)}"),
        (1, "ha " * 5_000),
        (2, "ha\n" * 50 + "HA"),
    ]
    rows += [
        (3, generate_text(904, 49)),
        (4, f"{generate_text(4, 60)} {generate_text(4, 60)}"),
    ]
    expected = Counter(
        (
            doc_id,
            tuple(word for n, word in enumerate(tokenize(text)) if n not in removed),
            len(tokenize(text)),
            len(removed),
        )
        for (doc_id, text), removed in zip(rows, expected_removed_positions(rows, 50))
    )
    result = drop_repeated_passages(corpus(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, tokenize(row.text), row.n_words, row.n_removed)
            for row in result
        )
        == expected
    )
    assert all((row.doc_id, row.text) in rows for row in result if not row.n_removed)


def test_empty_table_and_conflicting_columns(spark):
    assert drop_repeated_passages(corpus(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        corpus(
            spark, [(1, generate_text(1, 50)), (2, f"A:\n{generate_text(1, 50)}\tZ")]
        )
    )
    result_df = drop_repeated_passages(docs_df.selectExpr("*", "'old' AS removed"))
    assert_columns_preserved(result_df, docs_df)
    assert collect_multiset(result_df, "text") == Counter(
        [(generate_text(1, 50),), ("A:\n\tZ",)]
    )
