"""Test the backtracking BPE encoder against tiktoken and check encode/decode round trips."""

import cProfile
import gc
import hashlib
import random
import weakref
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
)
from tremorlake.llm import backtracking, bpe, queries
from tremorlake.llm.bpe import Tokenizer, decode_documents, encode_documents
from tremorlake.llm.pieces import SPLIT_PATTERN, split_pieces

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXTS = st.lists(
    st.text("'''stremvldS   \n\t\u00a0\u3000\x1c1²é地🌋.!", max_size=20), max_size=5
)


@settings(deadline=None, database=None, max_examples=1_000)
@given(EDGE_CASE_TEXTS)
def test_split_pieces_matches_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts, pa.string()))
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_code_point_classification_matches_tiktoken():
    # In this vocabulary only "a" and "1" merge with the next byte, so the ids reveal piece boundaries.
    tokens = (*BYTES, *(prefix + byte for prefix in (b"a", b"1") for byte in BYTES))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"a{character}.1{character}\n" for character in characters)
    assert Tokenizer(tokens).encode(
        pa.array([text])
    ).flatten().to_numpy().tolist() == encoding.encode_ordinary(text)


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=4) | EDGE_CASE_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_with_small_caches_match_tiktoken(seed, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PAIRS", 8)
    monkeypatch.setattr(bpe, "KNOWN_PIECES_BYTES", 2_000)
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)
    )
    tokens = (*BYTES, *merged_tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)]
    tokenizer = Tokenizer(tokens)
    for batch in (texts, texts[::-1]):
        assert tokenizer.encode(pa.array(batch)).to_pylist() == list(
            map(encoding.encode_ordinary, batch)
        )


def test_edge_case_rows_round_trip_through_spark(spark, tokenizer, expected_ids):
    rows = edge_case_documents() + [(1, "<|endoftext|>")]
    docs = with_conflicting_columns(corpus(spark, rows))
    result = decode_documents(
        encode_documents(docs.selectExpr("*", "'old' AS token_ids"), tokenizer),
        tokenizer,
    )
    assert_columns_preserved(result, docs)
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded))
        for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(expected_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        encode_documents(corpus(spark, []), tokenizer, decode_again=True).collect()
        == []
    )


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array(
        [[64], None, [], [64, -1], [10**6], [None], [65]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(ids).to_pylist() == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"b",
    ]


def test_cache_is_freed_with_tokenizer_when_gc_is_disabled():
    tokenizer = Tokenizer((*BYTES, b"ab"))
    tokenizer.encode(pa.array(["abab"]))
    cache_ref = weakref.ref(tokenizer._encoded)
    gc.disable()
    try:
        del tokenizer
        assert cache_ref() is None
    finally:
        gc.enable()


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        Tokenizer((b"a", b"b", b"ab"))


def test_round_trip_digests_on_sample_documents(spark, data_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = (
        queries.read_parquet_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(queries.bpe_round_trip(spark, data_dir), "*") == Counter(
        build_expected_row(*row) for row in rows
    )


def test_encoding_of_unique_words_is_vectorized(tokenizer, expected_ids):
    # Synthetic words built from random letters in several Unicode scripts.
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("etaoinshré地жQ", k=9)) for _ in range(200))
        for _ in range(100)
    ]
    tokenizer.encode(pa.array(["ready"]))
    with cProfile.Profile() as profile:
        ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert sum(entry.callcount for entry in profile.getstats()) < 2 * 200 * 100

    texts_with_long_piece = [texts[0].upper(), "ab" * 3_000, texts[1].upper()]
    assert tokenizer.encode(pa.array(texts_with_long_piece)).to_pylist() == list(
        map(expected_ids, texts_with_long_piece)
    )


@pytest.mark.parametrize("min_pieces", [1, 10**6], ids=["in bulk", "singly"])
def test_vectorized_and_scalar_encoding_match_tiktoken(monkeypatch, min_pieces):
    monkeypatch.setattr(backtracking, "MIN_PIECES_PER_STEP", min_pieces)
    for rng in map(random.Random, range(40)):
        tokens = [
            *BYTES,
            *dict.fromkeys(
                bytes(rng.choices(b"aabc", k=rng.randint(2, 5))) for _ in range(70)
            ),
        ]
        rng.shuffle(tokens)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        encoding = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        texts = ["".join(rng.choices("aabc", k=rng.randint(0, 40))) for _ in range(200)]
        ids = Tokenizer((*tokens, b"")).encode(pa.array(texts))
        assert ids.to_pylist() == list(map(encoding.encode_ordinary, texts))
