"""Test vectorised word splitting and hashing against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorlake.llm.spans import cut_spans
from tremorlake.llm.words import LOWER_ALPHANUMERIC, Words

TEXTS = st.lists(st.none() | st.text("aAb9é地 \n\t\x1c\x00_-", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_python_split_and_regex(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    encoded_texts = [(text or "").encode() for text in texts]
    assert Words.of(column).joined().to_pylist() == [
        b" ".join(text.split()) for text in encoded_texts
    ]
    expected = [
        b" ".join(re.findall(LOWER_ALPHANUMERIC + b"+", text.lower()))
        for text in encoded_texts
    ]
    assert Words.normalised(column).joined().to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "a",
                "a\0",
                "b" * 8,
                "b" * 9,
                "b" * 16,
                "b" * 8 + "c" * 8,
                "c" * 8 + "b" * 8,
            ]
        )
    )
)
def test_ngram_hashes_match_iff_ngrams_are_equal(tokens):
    words = Words.of(pa.array([" ".join(tokens), "\n".join(tokens[1:])]))
    starts = words.windows(3)[0]
    all_tokens = tokens + tokens[1:]
    pairs = {
        (tuple(all_tokens[start : start + 3]), ngram_hash)
        for start, ngram_hash in zip(starts, words.run_hashes(starts, 3))
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    texts = pa.array(["a  b c\nd e", None, "f g, h"])
    result = cut_spans(
        texts, Words.of(texts), np.array([4, 1, 2, 5]), np.array([5, 3, 3, 7])
    )
    assert result["text"].to_pylist() == ["a  \nd ", None, " h"]
    assert result["n_removed"].to_pylist() == [3, 0, 2]
    removed = [
        [tuple(span.values()) for span in spans]
        for spans in result["removed"].to_pylist()
    ]
    assert removed == [[(1, 3), (4, 5)], [], [(0, 2)]]
