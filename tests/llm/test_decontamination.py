"""Test decontamination against a brute-force reference. The benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
)
from tremorlake.llm.decontamination import PART_CHARACTERS, decontaminate
from tremorlake.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tremorlake.llm.words import LOWER_ALPHANUMERIC


def tokenize(text):
    return tuple(re.findall(LOWER_ALPHANUMERIC + b"+", (text or "").encode().lower()))


def occurrences(items, words):
    ngram_index = {}
    for item_id, item_words, width in items:
        for start in range(len(item_words) - width + 1):
            ngram_index.setdefault(item_words[start : start + width], set()).add(
                item_id
            )
    spans = (
        (start, start + width)
        for width in set(map(len, ngram_index))
        for start in range(len(words) - width + 1)
    )
    return {
        (start, end, item_id)
        for start, end in spans
        for item_id in ngram_index.get(words[start:end], ())
    }


def brute_force(rows, benchmark, min_words=10, min_coverage=1.0):
    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in benchmark if tokenize(text)
    ]
    items = [
        (item_id, item_words, min(min_words, math.ceil(min_coverage * len(item_words))))
        for item_id, item_words in tokenized_items
    ]
    for doc_id, text in rows:
        matches = occurrences(items, words := tokenize(text))
        matched_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        )
        yield doc_id, remaining_words, len(words), len(matched_positions), tuple(
            sorted({str(item_id) for *_, item_id in matches if item_id is not None})
        )


def outcome(result):
    return Counter(
        (r.doc_id, tokenize(r.text), r.n_words, r.n_removed, tuple(r.item_ids))
        for r in result.collect()
    )


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12).map(tuple)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5), SEQUENCES, SEQUENCES
)
def test_automaton_finds_all_matching_ngrams_and_item_ids(item_specs, prefix, suffix):
    items = [
        BenchmarkItem(item_id, words, min(width, len(words)))
        for item_id, (words, width) in enumerate(item_specs)
    ]
    words = (*prefix, 3, *suffix)
    actual = {
        (start, end, item_id)
        for start, end, item_ids in SuffixAutomaton(items).windows_in(words)
        for item_id in item_ids
    }
    assert actual == occurrences(items, words)


@pytest.mark.parametrize(
    "min_words, min_coverage, part", [(6, 1.0, PART_CHARACTERS), (7, 0.6, 150)]
)
def test_overlapping_items_with_single_or_multiple_automata(
    spark, min_words, min_coverage, part
):
    rng = random.Random(min_words)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    benchmark = [
        (item_id, make_random_text(rng.randint(4, 20))) for item_id in range(14)
    ]
    rows = [(doc_id, make_random_text(rng.randint(0, 80))) for doc_id in range(150)] * 2
    result = decontaminate(
        corpus(spark, rows),
        corpus(spark, benchmark, "item_id"),
        min_words,
        min_coverage,
        part,
    )
    assert outcome(result) == Counter(
        brute_force(rows, benchmark, min_words, min_coverage)
    )


def test_edge_case_rows_and_items_match_brute_force(spark):
    tail = " ".join(generate_text(903, 200_000).split()[-12:])
    benchmark = [
        (1, tail),
        (1, tail),
        (10, tail),
        (2, None),
        (3, "?!"),
        (4, "🌋"),
        (None, generate_text(904, 30)),
    ]
    result = decontaminate(
        corpus(spark, edge_case_documents()), corpus(spark, benchmark, "item_id")
    )
    assert outcome(result) == Counter(brute_force(edge_case_documents(), benchmark))


def test_passage_removal_preserves_surrounding_text(spark):
    docs = corpus(
        spark,
        [(1, "Quiz:\n  Which ROCK, is it?  Done."), (2, None), (3, "Which  rock?")],
    )
    result = decontaminate(docs, corpus(spark, [(7, "which rock is it")], "item_id"))
    assert collect_multiset(result, "text") == Counter(
        [("Quiz:\n  ?  Done.",), (None,), ("Which  rock?",)]
    )


def test_empty_tables_and_conflicting_columns(spark):
    assert (
        decontaminate(corpus(spark, []), corpus(spark, [(1, "a")], "item_id")).collect()
        == []
    )
    docs = with_conflicting_columns(corpus(spark, edge_case_documents()))
    result = decontaminate(
        docs.selectExpr("*", "'old' AS removed", "'old' AS item_ids"),
        corpus(spark, [], "item_id"),
    )
    assert_columns_preserved(result, docs)
    assert collect_multiset(result, "doc_id", "text") == Counter(edge_case_documents())
