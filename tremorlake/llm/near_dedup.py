"""Near-duplicate detection with MinHash LSH, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that match in a band of their signature share an LSH bucket. Each bucket generates candidate edges as
   a star graph, from its most central node to each of the others, so the edge count is linear in bucket size.
3. A star can miss an edge between two of its leaves. If a bucket still spans several connected components,
   each node outside the largest one gets its own star, whose edges are pruned with exact similarity bounds.
4. A large component in such a bucket (a "family") is not compared node by node. Instead, the bucket is
   compared with a pivot node of the family, the family is partitioned into rings by distance from that pivot,
   and each node is compared only with the rings that could contain a match.

The resulting components are the same as if all pairs in every bucket were verified. Candidate pairs are
prefiltered by comparing two small bitmaps. This is the only cost that can grow superlinearly with the corpus,
which happens when very many unlinked nodes are just below the threshold, or consist almost entirely of
passages shared with other nodes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.arrays import lengths_to_offsets, list_array, struct_array
from tremorlake.llm.batches import batched_udf
from tremorlake.llm.corpus import (
    TEXT_KEY,
    hint_hash_join,
    key_columns,
    select_keyed_texts,
    join_decisions,
)
from tremorlake.llm.minhash import Banding, ShingleSets
from tremorlake.operators.graph import connected_components
from tremorlake.operators.skew import salted_join
from tremorlake.sources.scratch import materialized

THRESHOLD = 0.8
SHINGLE_WORDS = 5

# Allowed probability that a pair exactly at the threshold shares no bucket. It is far lower for more similar pairs.
MISS_RATE = 1e-4

# Unresolved buckets with at least this many nodes are pruned before more candidate edges are generated.
CROWDED_BUCKET = 32

# A component is a family if the bucket has at least this many of its nodes, and as many outside the largest one.
# It must also make up a minimum fraction of the bucket, which bounds the number of pivots per node.
FAMILY_NODES = 128
FAMILY_SHARE = 1 / 32
RINGS = 32

PARITY_WORDS = 16

_SCALE = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return (doc_id, text_hash, n_shingles, component_id) for each row of `docs`.

    Documents are linked when the Jaccard similarity of their shingle sets is at least `threshold`, rounded to
    four decimals. The component_id is the smallest doc_id in the component. Documents with no words or a null
    id are never linked, and a null id gives a null component_id. Different texts with the same id are
    evaluated separately.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
        )
    sketch_fn = partial(
        _compute_sketches,
        width=shingle_words,
        banding=Banding.for_threshold(threshold, miss_rate),
    )
    sketch_col = batched_udf(
        sketch_fn, "n_shingles long, digest binary, buckets array<long>", "text"
    ).alias("sketch")
    sketches = materialized(
        docs.select(*key_columns(), sketch_col).select(*TEXT_KEY, "sketch.*")
    )
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    deduped = (
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(F.min(F.struct(*TEXT_KEY, "buckets")).alias("first"))
    )
    nodes = materialized(
        deduped.select(
            F.monotonically_increasing_id().alias("node"), "digest", "first.*"
        )
    )
    members = _find_shared_buckets(nodes)
    sets = _build_shingle_sets(
        docs, nodes.join(members.select("node").distinct(), "node"), shingle_words
    )

    verified_edges = _confirmed(_build_central_star_edges(members), sets, threshold)
    components = connected_components(verified_edges)
    unresolved = _find_unresolved_members(members, components, sets, threshold)
    missed_edges = _confirmed(
        _build_outer_star_edges(unresolved, sets, threshold), sets, threshold
    )
    if not missed_edges.isEmpty():
        components = connected_components(verified_edges.unionByName(missed_edges))

    component_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("name"))
    )
    labelled = nodes.join(
        salted_join(components, component_ids, "component", "node"), "node", "left"
    )
    by_digest = labelled.select(
        "digest", F.coalesce("name", "doc_id").alias("component_id")
    )
    grouped = salted_join(sketches.filter(is_comparable), by_digest, "digest", "doc_id")
    singletons = sketches.filter(~is_comparable).withColumn(
        "component_id", F.col("doc_id")
    )
    return grouped.unionByName(singletons).select(
        *TEXT_KEY, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the rows of `docs` with the smallest doc_id in their component, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    duplicates = groups.filter("doc_id != component_id").select(
        *TEXT_KEY, "component_id"
    )
    canonical_docs = join_decisions(docs, materialized(duplicates.distinct())).filter(
        "component_id IS NULL"
    )
    return canonical_docs.dropDuplicates(TEXT_KEY).select("doc.*")


def _compute_sketches(texts: pa.Array, width: int, banding: Banding) -> pa.StructArray:
    sets = ShingleSets.of(texts, width)
    digests = map(
        xxhash.xxh3_128_digest,
        np.split(sets.hashes, lengths_to_offsets(sets.counts)[1:-1]),
    )
    return struct_array(
        n_shingles=sets.counts,
        digest=pa.array(digests),
        buckets=_matrix_to_lists(sets.buckets(banding)),
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(
        matrix.view(np.int64).ravel(), np.full(len(matrix), matrix.shape[1])
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, count) for buckets with more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    return materialized(
        salted_join(
            members,
            members.groupBy("bucket").count().filter("count > 1"),
            "bucket",
            "node",
        )
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Materialize (node, size, parity, shingles) for candidates only, as shingle sets are larger than their texts."""

    def compute_sets(texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(texts, width)
        shingles = list_array(sets.hashes.view(np.int64), sets.counts)
        return struct_array(
            size=sets.counts,
            parity=_matrix_to_lists(sets.parities(PARITY_WORDS)),
            shingles=shingles,
        )

    texts = (
        select_keyed_texts(docs)
        .join(hint_hash_join(candidates.select(*TEXT_KEY, "node")), TEXT_KEY)
        .dropDuplicates(TEXT_KEY)
    )
    set_col = batched_udf(
        compute_sets, "size long, parity array<long>, shingles array<long>", "text"
    ).alias("set")
    return materialized(texts.select("node", set_col).select("node", "set.*"))


def _build_central_star_edges(members: DataFrame) -> DataFrame:
    """Return candidate edges from the centre of each bucket to its other nodes.

    The centre is the node whose buckets have the largest total size, as it is likely to be the original.
    """
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    ranked = members.select(
        "bucket", F.struct(total_bucket_size.alias("company"), "node").alias("standing")
    )
    centres = ranked.groupBy("bucket").agg(F.max("standing")["node"].alias("source"))
    star_edges = salted_join(
        members.selectExpr("bucket", "node AS target"), centres, "bucket", "target"
    )
    return star_edges.filter("source != target")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of multi-component buckets that could still match, with bounds on their overlap."""
    labelled = members.join(components, "node", "left").join(
        sets.select("node", "size"), "node"
    )
    labelled = materialized(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = labelled.groupBy("bucket", "count", "component").agg(
        F.count("*").alias("nodes"),
        F.min("size").alias("size"),
        F.min("node").alias("pivot"),
    )
    is_family = (F.col("nodes") >= FAMILY_NODES) & (
        F.col("nodes") >= FAMILY_SHARE * F.col("count")
    )
    families = F.sort_array(
        F.collect_list(F.when(is_family, F.struct("nodes", "component", "pivot"))),
        asc=False,
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("largest"),
        F.when(F.sum("nodes") - F.max("nodes") >= FAMILY_NODES, families).alias(
            "families"
        ),
        F.min("size").alias("least_size"),
        F.count("*").alias("parts"),
    )
    candidates = materialized(
        salted_join(labelled, bucket_stats.filter("parts > 1"), "bucket", "node")
    )

    # Shingles exclusive to one component cannot overlap with another. This prunes large buckets caused by boilerplate.
    is_large_bucket = F.col("count") >= CROWDED_BUCKET
    large_bucket_nodes = materialized(
        candidates.filter(is_large_bucket).select("node", "component").distinct()
    )
    node_stats = sets.select("node", "parity").join(
        _exclusive_shingles(large_bucket_nodes, sets), "node", "left"
    )
    exclusive = {
        name: F.zeroifnull(F.when(is_large_bucket, F.col(name)))
        for name in ("own", "core")
    }
    bounded = (
        candidates.join(node_stats, "node")
        .withColumns(exclusive)
        .withColumn("shared", F.expr("size - own - core"))
    )
    min_match_size = F.greatest("least_size", F.floor(F.col("size") * threshold))
    return materialized(
        bounded.filter(
            _meets_jaccard_threshold(
                F.col("shared"), F.col("size") + min_match_size, threshold
            )
        )
    )


def _build_outer_star_edges(
    unresolved: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate edges from nodes outside each bucket's largest component, pruned with exact bounds."""
    family_rank = F.zeroifnull(
        F.array_position("families.component", F.col("component"))
    ).cast("int")
    nodes = unresolved.withColumns(
        {"family_rank": family_rank, "inside": F.expr("component = largest")}
    )
    non_family_nodes = nodes.filter("family_rank = 0")
    family_bucket_nodes = nodes.filter("size(families) > 0")
    edges = _promising(
        non_family_nodes.filter("NOT inside"), non_family_nodes, threshold
    )
    if family_bucket_nodes.isEmpty():
        return edges
    return edges.unionByName(
        _promising(
            *_bucket_by_pivot_distance(family_bucket_nodes, sets, threshold), threshold
        )
    )


def _bucket_by_pivot_distance(
    nodes: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the probe nodes and the family members for each ring, with the ring as their bucket.

    A probe is a node outside the family. Its overlap with a member is at most its overlap with the pivot plus
    the member's shingles that the pivot lacks. Members are assigned to rings by their contribution to that
    bound. For a pair of families, the smaller one probes the larger.
    """
    family_col = F.explode(
        F.expr("if(family_rank = 0, families, slice(families, 1, family_rank))")
    ).alias("family")
    pivot_pairs = (
        nodes.select("*", family_col)
        .drop("families")
        .selectExpr("*", "family.pivot AS source", "node AS target")
    )
    overlaps = pivot_pairs.join(
        _compute_overlaps(pivot_pairs, sets), ["source", "target"]
    )
    overlaps = materialized(
        overlaps.withColumn("star", F.xxhash64("bucket", "source")).drop("bucket")
    )
    overlaps = overlaps.withColumn("inside", F.expr("component = family.component"))

    member_margin = _jaccard_margin(
        F.expr("greatest(size - own - common, 0)"), F.col("size"), threshold
    )
    level = F.floor(RINGS * member_margin / (_SCALE * (F.col("sizes") - F.col("size"))))
    ring_key = F.xxhash64("star", F.least(F.greatest(level, F.lit(-RINGS)), F.lit(0)))
    members = overlaps.filter("inside").withColumn("bucket", ring_key)
    ring_bounds = members.groupBy("star", "bucket").agg(
        F.max(member_margin).alias("most_help")
    )
    probes = salted_join(overlaps.filter("NOT inside"), ring_bounds, "star", "node")
    return (
        probes.filter(
            _jaccard_margin(F.col("common"), F.col("size"), threshold)
            + F.col("most_help")
            >= 0
        ),
        members,
    )


def _promising(centres: DataFrame, tips: DataFrame, threshold: float) -> DataFrame:
    """Return the edges from `centres` to `tips` in the same bucket that pass the size and bitmap filters."""
    # Flatten the bitmaps into non-nullable columns to keep the generated code small enough for the JVM to compile.
    bitmap_exprs = [
        f"zeroifnull(get(parity, {n})) AS bits{n}" for n in range(PARITY_WORDS)
    ]
    columns = ["bucket", "node", "component", "inside", "size", "shared", *bitmap_exprs]
    tips = tips.selectExpr(*columns)
    centres = centres.selectExpr(*columns).toDF(
        "bucket", *(f"centre_{name}" for name in tips.columns[1:])
    )
    size_sum = F.col("size") + F.col("centre_size")
    hamming = F.expr(
        " + ".join(f"bit_count(bits{n} ^ centre_bits{n})" for n in range(PARITY_WORDS))
    )
    return (
        salted_join(tips, centres, "bucket", "node")
        .filter("component != centre_component AND (inside OR centre_node < node)")
        .filter(
            _meets_jaccard_threshold(
                F.least("shared", "centre_shared", F.shiftright(size_sum - hamming, 1)),
                size_sum,
                threshold,
            )
        )
        .selectExpr("centre_node AS source", "node AS target")
    )


def _exclusive_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (node, own, core), the counts of shingles that are exclusive among `nodes`.

    `own` counts the shingles found only in that node. For components of several nodes, `core` counts those
    found in every node of the component and in no other node.
    """
    shingles = sets.join(hint_hash_join(nodes), "node").select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    node_count = F.count("*").alias("holders")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"),
        node_count,
        F.expr("min(component) = max(component) AS private"),
    )
    exclusive_counts = materialized(
        shingle_stats.filter("private").groupBy("node", "holders").count()
    )
    own_counts = exclusive_counts.filter("holders = 1").selectExpr(
        "node", "count AS own"
    )
    component_sizes = (
        nodes.groupBy("component")
        .agg(F.min("node").alias("node"), node_count)
        .filter("holders > 1")
    )
    core_counts = component_sizes.join(
        exclusive_counts, ["node", "holders"]
    ).selectExpr("component", "count AS core")
    return (
        salted_join(nodes, core_counts, "component", "node", "left")
        .join(own_counts, "node", "left")
        .drop("component")
    )


def _confirmed(edges: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the (source, target) edges whose exact Jaccard similarity meets the threshold."""
    matches = _compute_overlaps(edges, sets).filter(
        _meets_jaccard_threshold(F.col("common"), F.col("sizes"), threshold)
    )
    return materialized(matches.select("source", "target"))


def _compute_overlaps(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Return distinct (source, target) edges with their intersection size `common` and summed set `sizes`."""
    edges = pairs = materialized(edges.select("source", "target").distinct())
    for endpoint, other_endpoint in (("target", "source"), ("source", "target")):
        endpoint_sets = sets.selectExpr(
            f"node AS {endpoint}", f"shingles AS {endpoint}_set"
        )
        pairs = salted_join(
            pairs, endpoint_sets, endpoint, other_endpoint, keys_from=edges
        )
    overlap = F.size(F.array_intersect("source_set", "target_set"))
    size_sum = F.size("source_set") + F.size("target_set")
    return pairs.select(
        "source", "target", overlap.alias("common"), size_sum.alias("sizes")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: float
) -> Column:
    """Check whether two sets with the given intersection size and summed size meet the Jaccard threshold."""
    return _jaccard_margin(overlap, size_sum, threshold) >= 0


def _jaccard_margin(overlap: Column, size_sum: Column, threshold: float) -> Column:
    """Return the margin over the threshold as a scaled integer. It is linear, so partial margins can be summed."""
    scaled_threshold = round(_SCALE * threshold)
    return (_SCALE + scaled_threshold) * overlap.cast(
        "long"
    ) - scaled_threshold * size_sum.cast("long")
