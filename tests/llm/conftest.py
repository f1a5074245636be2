"""Fixtures that build our tokenizer and a tiktoken reference encoder from the vocabulary in TOKENIZER_DIR."""

import pytest
import tiktoken

from tremorlake.llm.bpe import Tokenizer
from tremorlake.llm.pieces import SPLIT_PATTERN
from tremorlake.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer.read(spark, VOCABULARY)


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
