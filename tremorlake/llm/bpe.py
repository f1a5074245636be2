"""Linear-time byte-level BPE using longest-match backtracking.

BPE produces the unique tokenization of a piece in which all adjacent tokens are compatible, meaning
that encoding their concatenated bytes returns the same two tokens. The encoder therefore picks the
longest token compatible with the previous one and backtracks at dead ends, which it never revisits.
Uncached pieces in a batch are encoded together; only the few stragglers are encoded individually.
"""

import base64
import os
from array import array
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    list_lengths,
    struct_array,
)
from tremorlake.llm.backtracking import BulkBacktracker, merge_steps
from tremorlake.llm.batches import batched_udf
from tremorlake.llm.corpus import with_result_columns
from tremorlake.llm.pieces import split_pieces

# Per-worker cache limits for encoded pieces and token pair compatibility checks.
KNOWN_PIECES_BYTES = 12 * 2**20
KNOWN_PAIRS = 500_000

# Every slice scans the whole piece cache, so use larger slices than the default.
SLICE_BYTES = 2**22


@dataclass
class Tokenizer:
    """BPE tokenizer whose token ids are also merge ranks: lower ranks merge first, leftmost on a tie.

    Only the tokens are serialized to executors; each worker builds its own automaton and caches once.
    """

    tokens: tuple[bytes, ...]

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.tokens,)

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Tokenizer":
        """Load a file of "base64-token rank" lines from any Spark-readable folder (default: local TOKENIZER_DIR)."""
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        fields = (
            spark.read.format("binaryFile")
            .load(f"{folder}/{name}")
            .first()["content"]
            .split()
        )
        tokens_by_rank = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]))
        )
        return cls(
            tuple(
                tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls yield empty lists; special tokens are treated as plain text."""
        pieces, offsets = split_pieces(texts)
        data, byte_offsets = flatten_bytes(self._encoded.ids_of(pieces))
        return list_array(data.view(np.int32), np.diff(byte_offsets[offsets]) // 4)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, byte_offsets = flatten_bytes(self._spellings.take(masked_ids))
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(
                offsets, np.flatnonzero(np.diff(byte_offsets) == 0), side="right"
            )
            - 1
        ] = False
        return pc.if_else(
            is_valid, binary_array(data, byte_offsets[offsets]).cast(pa.binary()), None
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def _encoded(self) -> "_KnownPieces":
        return _KnownPieces(_Backtracker(self.tokens).encode)


class _KnownPieces:
    """Cache of token ids by piece. Arrow storage uses a quarter of a dict's memory and allows bulk lookups."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed int32 bytes."""
        pieces = pieces.dictionary_encode()
        # Build the hash table on the input pieces, which are fewer, and probe it with the cached ones.
        indices = np.full(len(pieces.dictionary) + 1, -1)
        indices[
            pc.index_in(self._pieces, value_set=pieces.dictionary).fill_null(-1)
        ] = np.arange(len(self._pieces))
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached = pieces.dictionary.take(misses)
        cached = pa.concat_arrays([self._pieces, uncached])
        ids = pa.concat_arrays([self._ids, self._encode(uncached)])
        self._pieces, self._ids = cached, ids
        # Evict the newer half, since frequent pieces tend to be cached early.
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > KNOWN_PIECES_BYTES
        ):
            self._pieces, self._ids = (
                cached[: len(self._pieces) // 2],
                ids[: len(self._pieces) // 2],
            )
        return ids.take(indices[:-1]).take(pieces.indices)


class _CompatiblePairs(dict):
    """Cache of whether two tokens can be adjacent, keyed by `left_id * vocab_size + right_id`."""

    def __init__(self, tokens: Sequence[bytes], ranks: Mapping[bytes, int]):
        self._tokens, self._ranks = tokens, ranks

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        left, right = (
            self._tokens[token_id] for token_id in divmod(pair_key, len(self._tokens))
        )
        *_, (parts, _) = merge_steps(left + right, self._ranks)
        return self.setdefault(pair_key, parts == [left, right])


class _Backtracker:
    """Piece encoder that runs in bulk, with a per-piece fallback for any left unfinished."""

    def __init__(self, tokens: Sequence[bytes]):
        self._size = len(tokens)
        self._longest_token = max(map(len, tokens))
        self._bulk = BulkBacktracker(tokens, KNOWN_PAIRS)
        self._ranks = self._bulk.ranks
        self._compatible = _CompatiblePairs(tokens, self._ranks)

        # Tokens reachable by BPE merges, decoded as Latin-1 so each automaton character is one byte.
        mergeable = {
            t.decode("latin-1"): rank
            for t, rank in self._ranks.items()
            if self._bulk.mergeable[rank]
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Map each prefix in the automaton to the (id, length) of the tokens it starts with, longest first.
        self._openings = {"": ()}
        for token in mergeable:
            self._automaton.add_word(token)
            for prefix in accumulate(token):
                if prefix not in self._openings:
                    exact_match = (
                        ((mergeable[prefix], len(prefix)),)
                        if prefix in mergeable
                        else ()
                    )
                    self._openings[prefix] = exact_match + self._openings[prefix[:-1]]

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed int32 bytes."""
        ids, unfinished = self._bulk.encode(pieces)
        fallback_ids = [
            self._encode_one(piece).tobytes()
            for piece in pieces.take(unfinished).to_pylist()
        ]
        indices = np.arange(len(ids))
        indices[unfinished] = len(ids) + np.arange(len(fallback_ids))
        return pa.concat_arrays([ids, pa.array(fallback_ids, pa.large_binary())]).take(
            indices
        )

    def _encode_one(self, piece: bytes) -> array:
        """Encode one piece. A piece in the vocabulary maps to that token, even if merges cannot produce it."""
        if piece in self._ranks:
            return array("i", [self._ranks[piece]])
        text = piece.decode("latin-1")
        piece_len = len(piece)
        max_len = self._longest_token
        vocab_size = self._size
        longest_prefix = self._automaton.longest_prefix
        prefix_tokens = self._openings
        compatible = self._compatible
        token_ids = array("i")
        stack = []
        dead_ends = set()
        position = 0
        candidates = iter(prefix_tokens[text[: longest_prefix(text[:max_len])]])
        while True:
            for token_id, length in candidates:
                end = position + length
                if end not in dead_ends and (
                    not position or compatible[token_ids[-1] * vocab_size + token_id]
                ):
                    token_ids.append(token_id)
                    if end == piece_len:
                        return token_ids
                    stack.append((position, candidates))
                    position, window = end, text[end : end + max_len]
                    candidates = iter(
                        prefix_tokens.get(window)
                        or prefix_tokens[window[: longest_prefix(window)]]
                    )
                    break
            else:
                dead_ends.add(position)
                token_ids.pop()
                position, candidates = stack.pop()


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Add `token_ids` to `docs`, plus the round-tripped bytes as `decoded` if `decode_again` is set.

    Rows are processed independently in one pass with no shuffle. Null or empty text yields no tokens.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return struct_array(
            token_ids=ids,
            **({"decoded": tokenizer_bc.value.decode(ids)} if decode_again else {}),
        )

    result_schema = (
        "token_ids array<int>, decoded binary"
        if decode_again
        else "token_ids array<int>"
    )
    return with_result_columns(
        docs, batched_udf(encode, result_schema, "text", slice_bytes=SLICE_BYTES)
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null for null or unknown ids."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return encoded.withColumn(
        "decoded",
        batched_udf(lambda ids: tokenizer_bc.value.decode(ids), "binary", "token_ids"),
    )
