"""Deduplicate boilerplate lines that appear in many documents, such as menus and footers.

Only line hashes are sorted. They are range-partitioned by key, document and position, so hot keys are
spread across tasks to avoid skew. Each task streams its partition, keeps the first document per key and
marks the rest as duplicates. The results are aggregated into one compressed bitmap per document.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.arrays import (
    changes,
    list_lengths,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    struct_array,
)
from tremorlake.llm.batches import flat_map, map_batches, batched_udf
from tremorlake.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    join_decisions,
    merge_struct_fields,
)
from tremorlake.sources.scratch import materialized

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5

_LINE_KEY = ["key_high", "key_low"]
_LINES_SCHEMA = (
    "key_high long, key_low long, doc_id long, text_hash long, position long"
)


def drop_common_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove common lines from `text`, adding n_lines (the original line count) and n_dropped."""
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_characters, min_documents)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return (doc_id, text_hash, keep_bitmap) for each document with lines to drop.

    Lines are keyed by their content after trimming ASCII whitespace and lowercasing A-Z. If a key has at
    least `min_characters` code points and appears under at least `min_documents` distinct ids, only its
    occurrences under the highest id are kept. Rows with a null id or text are neither counted nor
    modified. The bitmap is a raw deflate stream with one bit per line, most significant bit first, where
    1 means keep. Lines beyond the end of the bitmap are kept.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    # Materialize because range partitioning reads its input twice.
    lines_df = materialized(
        flat_map(
            select_keyed_texts(docs),
            partial(_hash_lines, min_characters=min_characters),
            _LINES_SCHEMA,
        )
    )
    sort_cols = [*_LINE_KEY, F.desc("doc_id"), "position"]
    sorted_df = lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    marked_df = materialized(
        map_batches(
            sorted_df,
            partial(_mark_duplicate_lines, min_documents=min_documents),
            f"{_LINES_SCHEMA}, sure boolean",
        )
    )
    duplicates_df = marked_df.filter("sure").unionByName(
        _resolve_partition_boundaries(marked_df.filter("NOT sure"), min_documents)
    )
    positions_df = duplicates_df.groupBy(TEXT_KEY).agg(
        F.collect_set("position").alias("positions")
    )
    return materialized(
        positions_df.select(
            *TEXT_KEY,
            batched_udf(_compress_bitmaps, "binary", "positions").alias("keep_bitmap"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `text` by bitmap, adding n_lines and n_dropped. Null or empty text counts as one line."""
    result = batched_udf(
        _filter_lines,
        "text string, n_lines long, n_dropped long",
        "doc.text",
        "keep_bitmap",
    )
    return merge_struct_fields(join_decisions(docs, bitmaps), result)


def _hash_lines(docs: pa.RecordBatch, min_characters: int) -> pa.RecordBatch:
    lines = pc.split_pattern(docs["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), " \t\n\v\f\r"))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, keys.take(eligible).cast(pa.binary()).to_pylist())
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    counts = list_lengths(lines)
    doc_keys = docs.select(TEXT_KEY).take(lengths_to_run_ids(counts)[eligible])
    return pa.record_batch(
        [high, low, *doc_keys.columns, concat_ranges(0, counts)[eligible]],
        [*_LINE_KEY, *TEXT_KEY, "position"],
    )


def _mark_duplicate_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's confirmed duplicates and the lines that depend on adjacent partitions.

    Only the first and last keys can span partitions, and only their first `min_documents` documents
    are unresolved. At most that many documents are carried over between batches.
    """

    def tag_lines(lines: pa.RecordBatch, confirmed: bool) -> pa.RecordBatch:
        return lines.append_column("sure", pa.array(np.full(len(lines), confirmed)))

    carryover, on_first_key = None, True
    for batch in filter(len, batches):
        lines = batch if carryover is None else pa.concat_batches([carryover, batch])
        high, low, doc_ids = (lines[name].to_numpy() for name in (*_LINE_KEY, "doc_id"))
        starts, counts = find_runs(high, low)
        key_ids = lengths_to_run_ids(counts)
        doc_run_ids = np.cumsum(changes(high, low, doc_ids))
        rank = doc_run_ids - doc_run_ids[starts][key_ids]
        is_common = rank[starts + counts - 1] + 1 >= min_documents
        yield tag_lines(lines.filter((rank > 0) & is_common[key_ids]), confirmed=True)
        if on_first_key and key_ids[-1] > 0:
            on_first_key = False
            yield tag_lines(
                lines.filter((key_ids == 0) & (rank < min_documents)), confirmed=False
            )
        carryover = lines.filter((key_ids == key_ids[-1]) & (rank < min_documents))
    if carryover is not None:
        yield tag_lines(carryover, confirmed=False)


def _resolve_partition_boundaries(
    boundary_df: DataFrame, min_documents: int
) -> DataFrame:
    """Return the boundary lines to drop. The input has at most `min_documents` documents per key and partition."""
    key_window = Window.partitionBy(_LINE_KEY)
    ranked_df = boundary_df.withColumn(
        "rank", F.dense_rank().over(key_window.orderBy(F.desc("doc_id")))
    )
    counted_df = ranked_df.withColumn("holders", F.max("rank").over(key_window))
    return counted_df.filter(
        (F.col("rank") > 1) & (F.col("holders") >= min_documents)
    ).select(boundary_df.columns)


def _compress_bitmaps(dropped_positions: pa.ListArray) -> pa.Array:
    bitmaps = []
    for positions in dropped_positions.to_pylist():
        drop_mask = np.zeros(max(positions) + 1, bool)
        drop_mask[positions] = True
        bitmaps.append(zlib.compress(~np.packbits(drop_mask), wbits=-zlib.MAX_WBITS))
    return pa.array(bitmaps, pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.StructArray:
    filtered = texts.cast(pa.binary()).to_pylist()
    n_dropped = np.zeros(len(texts), np.int64)
    for row_idx, bitmap in enumerate(bitmaps.to_pylist()):
        if bitmap is not None:
            keep_mask = np.unpackbits(
                np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
            ).tolist()
            filtered[row_idx] = b"\n".join(
                compress(filtered[row_idx].split(b"\n"), chain(keep_mask, repeat(1)))
            )
            n_dropped[row_idx] = keep_mask.count(0)
    n_lines = (
        pc.count_substring(texts, "\n").fill_null(0).to_numpy().astype(np.int64) + 1
    )
    return struct_array(
        text=pa.array(filtered, pa.binary()).view(pa.string()),
        n_lines=n_lines,
        n_dropped=n_dropped,
    )
