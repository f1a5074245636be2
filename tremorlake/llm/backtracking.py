"""Vectorized backtracking encoder for byte-level BPE. Each NumPy step processes one token for every piece."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    find_runs,
)

NO_MERGE = 2**31 - 1

# With fewer pieces than this, the fixed overhead of a vectorized step outweighs its benefit.
MIN_PIECES_PER_STEP = 64


def merge_steps(
    token_bytes: bytes, ranks: Mapping[bytes, int]
) -> Iterator[tuple[list[bytes], int]]:
    """Run naive BPE, yielding the parts before each merge with its rank, then the final parts with `NO_MERGE`.

    This takes quadratic time, so it is only used on the bytes of one or two tokens.
    """
    parts = [token_bytes[i : i + 1] for i in range(len(token_bytes))]
    pair_ranks = [ranks.get(left + right, NO_MERGE) for left, right in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) < NO_MERGE:
        yield parts, min_rank
        merge_idx = pair_ranks.index(min_rank)
        parts[merge_idx] += parts.pop(merge_idx + 1)
        del pair_ranks[merge_idx]
        for pair_idx in range(
            max(merge_idx - 1, 0), min(merge_idx + 1, len(pair_ranks))
        ):
            pair_ranks[pair_idx] = ranks.get(
                parts[pair_idx] + parts[pair_idx + 1], NO_MERGE
            )
    yield parts, NO_MERGE


class BulkBacktracker:
    """BPE encoder for arrays of pieces. Caches compatibility results for up to `cache_size` token pairs."""

    def __init__(self, tokens: Sequence[bytes], cache_size: int):
        self._lengths = np.array([len(token) for token in tokens])
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._seams = _TokenPairValidator(tokens, self.ranks, cache_size)
        self._trie = _Trie(self.ranks)
        self.mergeable = self._seams.mergeable

        # Map each token to its longest proper prefix that merges can produce, or -1 for a single byte.
        data, offsets = flatten_bytes(pa.array(tokens, pa.large_binary()))
        self._shorter = self._trie.longest(data, offsets[:-1], offsets[1:] - 1)
        while (
            unmergeable := (self._shorter >= 0) & ~self.mergeable[self._shorter]
        ).any():
            self._shorter[unmergeable] = self._shorter[self._shorter[unmergeable]]

    def encode(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each piece's token ids as packed int32 bytes, and the indices of the few unfinished pieces."""
        data, offsets = flatten_bytes(pieces)
        # Selected token ids and dead ends are both recorded at the position of the token's last byte.
        selected_ids = np.full(len(data), -1, np.int32)
        dead_ends = np.zeros(len(data), bool)
        piece_start, piece_end = offsets[:-1], offsets[1:]
        position = piece_start.copy()
        token = self._trie.longest(data, piece_start, piece_end)
        # A piece that exactly matches a token is encoded as that token, even if merges cannot produce it.
        token = np.where(
            self._lengths[token] == piece_end - piece_start, token, self._made(token)
        )
        while len(token) >= MIN_PIECES_PER_STEP:
            token_end = position + self._lengths[token]
            is_valid = ~dead_ends[token_end - 1]
            to_check = np.flatnonzero(is_valid & (position > piece_start))
            is_valid[to_check] = self._seams.compatible(
                selected_ids[position[to_check] - 1], token[to_check]
            )

            accepted = np.flatnonzero(is_valid)
            position[accepted] = next_position = token_end[accepted]
            selected_ids[next_position - 1] = token[accepted]
            token[accepted] = self._made(
                self._trie.longest(data, next_position, piece_end[accepted])
            )

            rejected = np.flatnonzero(~is_valid)
            token[rejected] = self._shorter[token[rejected]]
            while len(rejected := rejected[token[rejected] < 0]):
                last_byte_idx = position[rejected] - 1
                prev_token = selected_ids[last_byte_idx]
                selected_ids[last_byte_idx], dead_ends[last_byte_idx] = -1, True
                position[rejected] -= self._lengths[prev_token]
                token[rejected] = self._shorter[prev_token]

            active = np.flatnonzero(position < piece_end)
            piece_start = piece_start[active]
            piece_end = piece_end[active]
            position = position[active]
            token = token[active]
        token_positions = np.flatnonzero(selected_ids >= 0)
        token_ids = binary_array(
            selected_ids[token_positions].view(np.uint8),
            4 * np.searchsorted(token_positions, offsets),
        )
        return token_ids, np.searchsorted(offsets, piece_start)

    def _made(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(self.mergeable[tokens], tokens, self._shorter[tokens])


class _Trie:
    """Double-array trie of tokens. A node's child for a given byte is at index `base + byte`."""

    def __init__(self, ranks: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:length] for token in ranks for length in range(1, len(token) + 1)}
        )
        prefixes.sort(key=len)
        prefix_to_idx = {prefix: idx for idx, prefix in enumerate([b"", *prefixes])}
        parents = np.array([prefix_to_idx[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([prefix[-1] for prefix in prefixes])
        child_starts, child_counts = find_runs(parents)
        block_offsets = (
            lengths_to_offsets(
                last_bytes[child_starts + child_counts - 1]
                - last_bytes[child_starts]
                + 1
            )
            + 256
        )
        bases = block_offsets[:-1] - last_bytes[child_starts]
        nodes = np.concatenate(([0], np.repeat(bases, child_counts) + last_bytes))

        size = block_offsets[-1] + 256
        self._base = np.zeros(size, np.int64)
        self._parent = np.full(size, -1)
        self._token = np.full(size, -1)
        self._base[nodes[parents[child_starts]]] = bases
        self._parent[nodes[1:]] = nodes[parents]
        # Each node stores the longest token on its path from the root.
        longest_tokens = [-1]
        for prefix, parent in zip(prefixes, parents.tolist()):
            longest_tokens.append(ranks.get(prefix, longest_tokens[parent]))
        self._token[nodes] = longest_tokens

    def longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token id of the longest prefix match for each range of `data`, or -1 for an empty range."""
        deepest_nodes = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(starts < ends)
        node = deepest_nodes[active]
        position = starts[active]
        while len(active):
            child = self._base[node] + data.take(position, mode="clip")
            matched = np.flatnonzero(
                (self._parent[child] == node) & (position < ends[active])
            )
            active = active[matched]
            node = child[matched]
            position = position[matched] + 1
            deepest_nodes[active] = node
        return self._token[deepest_nodes]


class _TokenPairValidator:
    """Checks whether two tokens can be adjacent by replaying their merges and detecting any across the boundary."""

    def __init__(
        self, tokens: Sequence[bytes], ranks: Mapping[bytes, int], cache_size: int
    ):
        self._size = len(tokens)
        steps = (
            (ranks[parts[0]], ranks[parts[-1]], rank) if token else (-1, -1, rank)
            for token in tokens
            for parts, rank in merge_steps(token, ranks)
        )
        self._first_part, self._last_part, self._next_rank = np.fromiter(
            steps, (np.int32, 3)
        ).T.copy()
        last_steps = np.flatnonzero(self._next_rank == NO_MERGE)
        self._first_step = np.concatenate(([0], last_steps[:-1] + 1))
        self.mergeable = self._first_part[last_steps] == np.arange(len(tokens))

        splits = (
            (ranks[token[:split_idx]] * self._size + ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._cuts, self._cut_ranks = np.array(
            [*sorted(splits), (self._size**2, NO_MERGE)]
        ).T.copy()
        # Direct-mapped cache: each slot holds 2 * key of the last pair checked there, plus 1 if it is compatible.
        self._verdicts = np.full(cache_size, -1)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pairs(left, right)
        entries = self._verdicts[pair_keys % len(self._verdicts)]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
        self._verdicts[new_keys % len(self._verdicts)] = new_entries = (
            2 * new_keys + self._replay(*np.divmod(new_keys, self._size))
        )
        entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both tokens form without a merge across their boundary. Ties go to the leftmost merge."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(active):
            boundary_key = self._pairs(self._last_part[left], self._first_part[right])
            lookup_idx = np.searchsorted(self._cuts, boundary_key)
            boundary_rank = np.where(
                self._cuts[lookup_idx] == boundary_key,
                self._cut_ranks[lookup_idx],
                NO_MERGE,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[active[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.minimum(left_rank, right_rank) < NO_MERGE)
            )
            left_first = (left_rank <= right_rank)[pending]
            active = active[pending]
            left = left[pending] + left_first
            right = right[pending] + ~left_first
        return is_compatible
