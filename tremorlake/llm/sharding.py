"""Split a corpus into shards balanced by bytes, tokens and rows using vector bin packing.

Identical texts form a group, whose load is normalized by the per-shard target in each dimension. In descending
order of load, each group is assigned to the shard whose residual capacity has the highest dot product with it
(Panigrahy et al., 2011). The few heavy groups are assigned first, on the driver. The remaining capacity
is divided among parallel partitions (lanes), each of which streams its light groups through the same heuristic.
A group too large for any shard is split first, and its documents are assigned individually.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.batches import map_batches, batched_udf, iter_sorted_groups
from tremorlake.llm.corpus import hint_hash_join
from tremorlake.llm.words import Words
from tremorlake.sources.scratch import materialized

SHARDS = 24

# Byte size above which a group of identical texts is split, as a multiple of the per-shard target.
MAX_GROUP_SHARES = 1.05

# Storage overhead per row, excluding its text.
ROW_OVERHEAD_BYTES = 8

ROWS_PER_LANE = 20_000
MAX_LANES = 1024

# A group is light if at least this many groups of its size fit in a lane's share of a shard. This caps the
# number of heavy groups at 3 * shards * lanes * GROUPS_PER_PART, regardless of corpus size.
GROUPS_PER_PART = 8

ROWS_PER_SLOT_BLOCK = 100
MAX_SLOT_BLOCKS = 4096

_LOAD = ["size", "tokens", "rows"]


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    token_count: Column | None = None,
    max_group_shares: float = MAX_GROUP_SHARES,
) -> DataFrame:
    """Build the manifest (doc_id, digest, size, tokens, text_crc32, shard, slot), with one row per row of `docs`.

    `token_count` defaults to the number of whitespace-separated words. Identical texts share a shard unless their
    total bytes exceed `max_group_shares` times the per-shard target; then only rows with the same id stay together.
    Slots are consecutive from 0 within each shard, in pseudo-random order. Null texts form one group, with no text
    bytes, tokens or checksum. Duplicate rows and rows with a null id each get their own slot. The text column
    is never shuffled.
    """
    if shards < 1 or max_group_shares < 1:
        raise ValueError("shards and max_group_shares must be at least 1")
    doc_stats = materialized(_compute_document_stats(docs, token_count))
    totals = doc_stats.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    target_load = np.array([max(total or 0, 1) for total in totals]) / shards
    num_lanes = min(MAX_LANES, math.ceil(max(totals[2], 1) / ROWS_PER_LANE))
    max_load_ratio = F.greatest(
        *(F.col(name) / target for name, target in zip(_LOAD, target_load.tolist()))
    )
    members, groups = _assign_groups(
        doc_stats, max_bytes=max_group_shares * target_load[0].item()
    )
    groups = groups.withColumn("weight", max_load_ratio)

    is_heavy = F.col("weight") > 1 / (num_lanes * GROUPS_PER_PART)
    heavy = (
        groups.filter(is_heavy)
        .toArrow()
        .sort_by([("weight", "descending"), ("group", "ascending")])
    )
    residual = np.ones((shards, len(_LOAD)))
    heavy = pa.table(
        {
            "group": heavy["group"],
            "shard": assign_groups_to_shards(
                _normalize_loads(heavy, target_load), residual
            ),
        }
    )
    heavy = F.broadcast(docs.sparkSession.createDataFrame(heavy))
    light = _assign_shards_by_lane(
        groups.filter(~is_heavy), num_lanes, residual / num_lanes, target_load
    )

    # Any group large enough to cause skew is heavy, so it uses the broadcast join and avoids the shuffle.
    assigned = members.join(heavy, "group").unionByName(
        members.join(heavy, "group", "left_anti").join(light, "group")
    )
    num_blocks = min(MAX_SLOT_BLOCKS, math.ceil(target_load[2] / ROWS_PER_SLOT_BLOCK))
    return _with_slots(materialized(assigned.drop("group")), num_blocks).select(
        *doc_stats.columns, "shard", "slot"
    )


def join_texts_to_manifest(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return (doc_id, text, shard, slot) for each manifest row, ordered by shard and slot.

    The texts are shuffled twice: once for both the deduplication and the join, and once for the sort.
    """
    texts = (
        docs.select("doc_id", _text_digest(), "text")
        .select(_document_key(), "text")
        .repartition("document")
        .distinct()
    )
    slots = manifest.select(_document_key(), "doc_id", "shard", "slot")
    return (
        texts.join(hint_hash_join(slots), "document")
        .select("doc_id", "text", "shard", "slot")
        .orderBy("shard", "slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write (doc_id, text, slot) to a new Parquet dataset, partitioned by shard and ordered by slot."""
    join_texts_to_manifest(docs, manifest).write.partitionBy("shard").parquet(path)


def assign_groups_to_shards(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each load to a shard, preferring those with enough free bytes. Updates `residual` in place."""
    assignments = np.empty(len(loads), np.int32)
    free_bytes = residual[:, 0]
    for group, load in enumerate(loads):
        scores = residual @ load
        shard = scores.argmax()
        if free_bytes[shard] < load[0]:
            shard = np.where(
                free_bytes >= min(load[0], free_bytes.max()), scores, -np.inf
            ).argmax()
        residual[shard] -= load
        assignments[group] = shard
    return assignments


def _text_digest() -> Column:
    return F.ifnull(F.unhex(F.md5("text")), F.lit(b"")).alias("digest")


def _document_key() -> Column:
    """Build a non-null composite key from the digest and the document id."""
    return F.concat("digest", F.expr("binary(ifnull(string(doc_id), ''))")).alias(
        "document"
    )


def _compute_document_stats(docs: DataFrame, token_count: Column | None) -> DataFrame:
    if token_count is None:
        token_count = batched_udf(
            lambda texts: pa.array(Words.of(texts).counts), "long", "text"
        )
    return docs.select(
        "doc_id",
        _text_digest(),
        (F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.coalesce(token_count.cast("long"), F.lit(0)).alias("tokens"),
        F.crc32("text").alias("text_crc32"),
    )


def _assign_groups(
    doc_stats: DataFrame, max_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `group` key, and each group's load. There are fewer oversized groups than shards."""

    def group_by_key(key: Column) -> tuple[DataFrame, DataFrame]:
        members = doc_stats.withColumn("group", key)
        aggregates = (
            F.sum("size").alias("size"),
            F.sum("tokens").alias("tokens"),
            F.count("*").alias("rows"),
        )
        return members, materialized(members.groupBy("group").agg(*aggregates))

    members, groups = group_by_key(F.col("digest"))
    oversized = [
        row.group
        for row in groups.filter(
            (F.col("size") > max_bytes) & (F.col("rows") > 1)
        ).collect()
    ]
    if not oversized:
        return members, groups
    return group_by_key(
        F.when(F.col("digest").isin(oversized), _document_key()).otherwise(
            F.col("digest")
        )
    )


def _normalize_loads(
    groups: pa.Table | pa.RecordBatch, target_load: np.ndarray
) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD]) / target_load


def _assign_shards_by_lane(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, target_load: np.ndarray
) -> DataFrame:
    """Return (group, shard) assignments, packing each lane against its own copy of `capacity`."""

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane_batches in iter_sorted_groups(batches, "lane"):
            first_batch = next(lane_batches)
            # Rotate the shard order per lane so that ties do not all resolve to the same shard.
            shard_order = np.roll(
                np.arange(len(capacity), dtype=np.int32), first_batch["lane"][0].as_py()
            )
            residual = capacity[shard_order]
            for batch in chain([first_batch], lane_batches):
                shard_ids = shard_order[
                    assign_groups_to_shards(
                        _normalize_loads(batch, target_load), residual
                    )
                ]
                yield pa.record_batch({"group": batch["group"], "shard": shard_ids})

    bucketed = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(num_lanes)).cast("int")
    )
    ordered = bucketed.repartitionById(num_lanes, "lane").sortWithinPartitions(
        "lane", F.desc("weight"), "group"
    )
    return map_batches(ordered, pack_lanes, "group binary, shard int")


def _with_slots(assigned: DataFrame, num_blocks: int) -> DataFrame:
    """Number each shard's rows block by block, so that no task processes a whole shard or a whole group."""
    bucketed = assigned.withColumn("lot", F.xxhash64("doc_id", "digest")).withColumn(
        "block", F.pmod("lot", F.lit(num_blocks))
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("offset"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("lot", "doc_id")
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "block"]).withColumn(
        "slot", F.col("offset") + row_num - 1
    )
