"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
    scattered,
)
from tremorlake.llm import near_dedup
from tremorlake.llm.minhash import Banding, ShingleSets
from tremorlake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force(rows, threshold_percent):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(
        (
            n
            for n, (doc_id, _) in enumerate(rows)
            if doc_id is not None and shingle_sets[n]
        ),
        2,
    ):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if groups[a] is not groups[
            b
        ] and 100 * intersection_size >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return Counter(
        (row[0], len(doc_shingles), min(rows[n][0] for n in group))
        for row, doc_shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "the", generate_text(rng.getrandbits(40), 1)])
    return " ".join(words)


@pytest.fixture
def confirmed_edges(monkeypatch):
    """Record the number of distinct candidate edges passed to each verification step."""
    counts = []
    original_confirmed = near_dedup._confirmed

    def spy(edges, *args):
        counts.append(edges.select("source", "target").distinct().count())
        return original_confirmed(edges, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy)
    return counts


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate pairs produced by each bucket join of star centres with their leaves."""
    counts = []
    original_promising = near_dedup._promising

    def spy(centres, leaves, threshold):
        counts.append(
            centres.select("bucket").join(leaves.select("bucket"), "bucket").count()
        )
        return original_promising(centres, leaves, threshold)

    monkeypatch.setattr(near_dedup, "_promising", spy)
    return counts


@pytest.mark.parametrize("words", [14, 60, 3_000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(words):
    pairs = [
        (generate_text(seed, words), generate_text(seed, words * 4 // 5))
        for seed in range(150)
    ]
    shingle_sets = ShingleSets.of(
        pa.array([text for pair in pairs for text in pair]), 5
    )
    signatures = shingle_sets.signatures(128)
    parities = shingle_sets.parities(4)
    similarity = len(shingles(pairs[0][1])) / len(shingles(pairs[0][0]))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        similarity, abs=0.02
    )
    assert not (signatures[:-2:2] == signatures[2::2]).any()
    assert (
        np.bitwise_count(parities[::2] ^ parities[1::2]).sum(axis=1)
        <= words - words * 4 // 5
    ).all()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-4)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-4


@pytest.mark.parametrize("family_nodes", [near_dedup.FAMILY_NODES, 2])
def test_clusters_chains_and_duplicates_near_threshold_match_brute_force(
    spark, confirmed_edges, monkeypatch, family_nodes
):
    monkeypatch.setattr(near_dedup, "FAMILY_NODES", family_nodes)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randint(1, 3), rng)
        for _ in range(250)
    ] + [generate_text(2, 40)] * 250
    texts += [
        apply_random_edits(generate_text(seed, 90), rng.randint(0, 2), rng)
        for seed in range(3, 20)
        for _ in range(5)
    ]
    texts.append(generate_text(30, 100))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        generate_text(31, 24),
        generate_text(31, 21),
        generate_text(32, 25),
        generate_text(32, 21),
        "Two  WORDS",
        "two\nwords",
        "two words more",
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    with scattered(spark, partitions=8, rows_per_batch=50):
        assert collect_multiset(
            near_duplicate_groups(corpus(spark, rows), 0.85), *RESULT_COLUMNS
        ) == brute_force(rows, 85)
    assert confirmed_edges[1] > 0


def test_distinct_documents_sharing_boilerplate_avoid_all_pairs_comparison(
    spark, confirmed_edges
):
    rows = [
        (doc_id, f"{generate_text(0, 100)} own{doc_id} {generate_text(doc_id, 11)}")
        for doc_id in range(1, 1_500)
    ]
    assert (
        near_duplicate_groups(corpus(spark, rows), 0.85)
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert confirmed_edges[0] < 10 * len(rows) and confirmed_edges[1] == 0


def test_near_duplicate_pairs_sharing_boilerplate_avoid_all_pairs_comparison(
    spark, meetings
):
    rows = [
        (
            n,
            f"{generate_text(0, 100)} page{n // 2} {generate_text(n // 2, 12)} visit{n}",
        )
        for n in range(2, 2_000)
    ]
    groups = near_duplicate_groups(corpus(spark, rows), 0.85)
    assert collect_multiset(groups, "doc_id", "component_id") == Counter(
        (n, n - n % 2) for n, _ in rows
    )
    assert sum(meetings) < len(rows)


def test_large_clusters_sharing_buckets_avoid_all_pairs_comparison(spark, meetings):
    cluster_size = 1_500
    rows = [
        (
            n,
            f"{generate_text(0, 104)} {generate_text(1 + n // cluster_size, 12)} own{n}",
        )
        for n in range(3 * cluster_size)
    ]
    # Each outlier contains all the text shared by one cluster, so none of that text is unique to the cluster.
    outliers = [
        (
            -cluster_size * n,
            f"{generate_text(0, 104)} {generate_text(n, 12)} {generate_text(10 + n, 22)}",
        )
        for n in (1, 2, 3)
    ]
    groups = near_duplicate_groups(corpus(spark, rows + outliers), 0.85)
    assert collect_multiset(groups, "doc_id", "component_id") == Counter(
        (n, n - n % cluster_size) for n, _ in rows + outliers
    )
    assert len(meetings) == 2 and sum(meetings) < 10 * len(rows)


def test_node_pruned_from_hot_bucket_remains_candidate_in_small_buckets(spark):
    hot_bucket_size = near_dedup.CROWDED_BUCKET
    duplicate_node = 1_000
    member_rows = [(1, node, hot_bucket_size) for node in range(hot_bucket_size)] + [
        (2, 0, 2),
        (2, duplicate_node, 2),
    ]
    shingle_rows = [
        (node, 20, [0], [20 * (node % duplicate_node) + n for n in range(20)])
        for node in (*range(hot_bucket_size), duplicate_node)
    ]
    members = spark.createDataFrame(member_rows, "bucket long, node long, count long")
    shingle_sets = spark.createDataFrame(
        shingle_rows, "node long, size long, parity array<long>, shingles array<long>"
    )
    components = spark.range(0).selectExpr("id AS node", "id AS component")
    assert collect_multiset(
        near_dedup._find_unresolved_members(members, components, shingle_sets, 0.8),
        "bucket",
        "node",
    ) == {(2, 0): 1, (2, duplicate_node): 1}


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_documents() + [(1, generate_text(903, 190_000))]
    assert collect_multiset(
        near_duplicate_groups(corpus(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, 80)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(corpus(spark, edge_case_documents())).selectExpr(
        "*", "'mine' AS component_id"
    )
    deduped = drop_near_duplicates(docs)
    assert_columns_preserved(deduped, docs)
    assert collect_multiset(deduped, "doc_id", "text") == Counter(
        {row for row in edge_case_documents() if row[0] != 2**62}
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
