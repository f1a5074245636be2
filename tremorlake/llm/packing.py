"""Pack tokenised documents into fixed-length training sequences with best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, and no tokens are dropped (Ding et al., 2024).
Documents are hash-partitioned into pools of bounded size, which mixes the sources and makes the result
independent of the input partitioning. Each pool is tokenised and packed within one task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    list_lengths,
    lengths_to_run_ids,
    concat_ranges,
)
from tremorlake.llm.batches import map_batches, iter_sorted_groups
from tremorlake.llm.bpe import Tokenizer
from tremorlake.session import shuffle_partitions

SEQUENCE_LENGTH = 2048
POOL_BYTES = 2**22

SEQUENCES_SCHEMA = """
    pool long, sequence_no long, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>
"""


@dataclass(frozen=True)
class Layout:
    """The layout of packed sequences. `end_id` is both the end-of-document token and the padding token."""

    length: int
    end_id: int

    @classmethod
    def of(cls, tokenizer: Tokenizer, length: int = SEQUENCE_LENGTH) -> "Layout":
        """Create a layout whose end-of-document token is the first id not used by the vocabulary."""
        return cls(length, len(tokenizer.tokens))

    @property
    def id_type(self) -> str:
        return "<u2" if self.end_id < 2**16 else "<u4"

    @property
    def position_type(self) -> str:
        return "<u2" if self.length <= 2**16 else "<u4"

    def matrices(self, sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Decode the stored input ids and position ids, each into a matrix with one row per sequence."""
        dtypes = {"input_ids": self.id_type, "position_ids": self.position_type}
        return tuple(
            flatten_bytes(sequences[name])[0].view(dtype).reshape(-1, self.length)
            for name, dtype in dtypes.items()
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per training sequence, with the columns of `SEQUENCES_SCHEMA`.

    input_ids and position_ids are little-endian matrix rows (see `Layout`). Positions restart with every
    segment and are 0 in the padding. Segment i spans cu_seqlens[i] to cu_seqlens[i + 1] and holds the
    tokens of doc_ids[i] starting at doc_offsets[i]. Every row of `docs` is packed, including duplicates and
    rows with a null id. A null or empty text produces only the end-of-document token.
    """
    layout = Layout.of(tokenizer, length)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    texts = docs.select(F.col("doc_id").cast("long"), "text", size.alias("size"))
    num_pools = math.ceil((texts.agg(F.sum("size")).first()[0] or 1) / pool_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_sorted_groups(batches, "pool"):
            num_packed = 0
            # Only a heavily duplicated row can skew a pool; an oversized pool is packed in parts.
            for part in iter_sorted_groups(
                _assign_part_numbers(pool, 2 * pool_bytes), "part"
            ):
                sequences = _pack_pool(
                    pa.concat_batches(part),
                    broadcast_tokenizer.value,
                    layout,
                    first_sequence=num_packed,
                )
                num_packed += len(sequences)
                yield sequences

    pooled = texts.withColumn("lot", F.xxhash64("doc_id", "text")).withColumn(
        "pool", F.pmod("lot", F.lit(num_pools))
    )
    by_pool = pooled.repartitionById(
        min(num_pools, shuffle_partitions(docs.sparkSession)), F.col("pool").cast("int")
    )
    return map_batches(
        by_pool.sortWithinPartitions("pool", "lot"), pack_partition, SEQUENCES_SCHEMA
    )


def write_sequences(
    docs: DataFrame, tokenizer: Tokenizer, path: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack `docs`, write the sequences to a new Parquet directory and read them back as a DataFrame."""
    pack_documents(docs, tokenizer, length).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each segment's row index, placing segments longest first into the fullest row they fit in."""
    rows = np.empty(len(lengths), np.int64)
    free_space_tree = _FreeSpaceTree(capacity)
    num_rows = 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = free_space_tree.take_tightest(length) or (num_rows, capacity)
        num_rows = max(num_rows, row + 1)
        rows[segment] = row
        if free_space > length:
            free_space_tree.add(row, free_space - length)
    return rows


class _FreeSpaceTree:
    """A segment tree that indexes partially filled rows by their free space.

    There is one leaf per amount of free space, and each node stores the maximum free space in its subtree.
    Finding the best fit takes one root-to-leaf traversal, regardless of the number of rows.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, row: int, free_space: int) -> None:
        self._rows.setdefault(free_space, []).append(row)
        self._update(free_space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting (row, free_space), or None if no row has enough space."""
        if self._most_room[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < required_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._update(free_space)
        return row, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._rows[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._most_room[node ^ 1]
            )


def _assign_part_numbers(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    total_bytes = 0
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(batch["size"].to_numpy())
        total_bytes = offsets[-1]
        yield batch.append_column("part", pa.array(offsets[:-1] // part_bytes))


def _pack_pool(
    docs: pa.RecordBatch, tokenizer: Tokenizer, layout: Layout, first_sequence: int
) -> pa.RecordBatch:
    encoded = tokenizer.encode(docs["text"])
    tokens = np.insert(
        encoded.flatten().to_numpy(),
        lengths_to_offsets(list_lengths(encoded))[1:],
        layout.end_id,
    )
    doc_lengths = list_lengths(encoded).astype(np.int64) + 1
    doc_starts = lengths_to_offsets(doc_lengths)

    segment_counts = -(-doc_lengths // layout.length)
    doc_indices = lengths_to_run_ids(segment_counts)
    offsets = concat_ranges(0, segment_counts) * layout.length
    lengths = np.minimum(doc_lengths[doc_indices] - offsets, layout.length)
    rows = best_fit_decreasing(lengths, layout.length)
    order = np.lexsort((-lengths, rows))
    rows = rows[order]
    doc_indices = doc_indices[order]
    offsets = offsets[order]
    lengths = lengths[order]

    segments_per_row = np.bincount(rows)
    row_bounds = lengths_to_offsets(segments_per_row)
    packed_offsets = lengths_to_offsets(lengths)
    ends = packed_offsets[1:] - packed_offsets[row_bounds[rows]]
    input_ids = np.full(
        (len(segments_per_row), layout.length), layout.end_id, layout.id_type
    )
    position_ids = np.zeros(input_ids.shape, layout.position_type)
    position_range = np.arange(layout.length)
    for row, end, length, token_start in np.column_stack(
        (rows, ends, lengths, doc_starts[doc_indices] + offsets)
    ).tolist():
        input_ids[row, end - length : end] = tokens[token_start : token_start + length]
        position_ids[row, end - length : end] = position_range[:length]

    def encode_rows(matrix: np.ndarray) -> pa.Array:
        return binary_array(
            matrix,
            np.arange(len(segments_per_row) + 1) * layout.length * matrix.itemsize,
        ).cast(pa.binary())

    return pa.record_batch(
        {
            "pool": pa.repeat(docs["pool"][0], len(segments_per_row)),
            "sequence_no": first_sequence + np.arange(len(segments_per_row)),
            "n_tokens": ends[row_bounds[1:] - 1].astype(np.int32),
            "input_ids": encode_rows(input_ids),
            "position_ids": encode_rows(position_ids),
            "cu_seqlens": list_array(
                np.insert(ends, row_bounds[:-1], 0).astype(np.int32),
                segments_per_row + 1,
            ),
            "doc_ids": list_array(docs["doc_id"].take(doc_indices), segments_per_row),
            "doc_offsets": list_array(offsets, segments_per_row),
        }
    )
