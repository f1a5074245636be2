"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tremorlake.llm import queries
from tremorlake.llm.kd_tree import KdTree
from tremorlake.llm.neighbours import NeighbourIndex, chi_square_quantile


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force(rows, query_ids, k=10):
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    return {
        query_id: sorted(
            (math.dist(vectors[query_id], vectors[candidate_id]), candidate_id)
            for candidate_id in vectors
            if candidate_id != query_id
        )[:k]
        for query_id in query_ids
    }


def group_by_query(result):
    hits_by_query = {}
    for row in sorted(result.collect()):
        hits_by_query.setdefault(row.query_id, []).append(
            (pytest.approx(row.score, abs=1e-12), row.vec_id)
        )
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def recall(actual, expected):
    assert {query_id: len(hits) for query_id, hits in actual.items()} == {
        query_id: len(hits) for query_id, hits in expected.items()
    }
    return np.mean(
        [hit in actual[query_id] for query_id, hits in expected.items() for hit in hits]
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.99, 10), (0.05, 30))
    ]
    assert actual == pytest.approx([3.841, 1.386, 23.209, 18.493], abs=1e-3)


def test_kd_tree_yields_each_point_once_in_ascending_distance_order():
    points = np.random.default_rng(0).integers(0, 6, (2_000, 3)).astype(float)
    indices, squared_distances = map(
        np.concatenate, zip(*KdTree(points, 8).nearest_first(np.array([1.2, 7.0, 3.0])))
    )
    assert (
        sorted(indices) == list(range(2_000))
        and (np.diff(squared_distances) >= 0).all()
    )
    assert squared_distances == pytest.approx(
        np.square(points[indices] - [1.2, 7.0, 3.0]).sum(axis=1)
    )


def test_small_radius_search_visits_few_leaves():
    points = np.random.default_rng(0).uniform(size=(4_096, 2))
    tree = KdTree(points, 16)
    visited_leaves = {
        leaf for leaf, _ in tree.leaves_within(points[:1], np.array([0.05**2]))
    }
    assert (
        set(tree.leaf_of(points[np.hypot(*(points - points[0]).T) <= 0.05]))
        <= visited_leaves
        and len(visited_leaves) < 16
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    rows = (
        queries.read_parquet_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force(rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0])
    assert (
        recall(group_by_query(queries.nearest_neighbours(spark, data_dir)), expected)
        >= 0.9
    )


def test_recall_across_cells_and_query_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((1_500, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    query_ids = range(0, 1_500, 25)
    df = embeddings(spark, rows)
    index = NeighbourIndex.build(df, sample_rows=600, numbers_per_part=24 * 100)
    partition_sizes = [
        row["count"] for row in index.rows.groupBy("cell", "part").count().collect()
    ]
    assert sum(partition_sizes) == 1_500 and max(partition_sizes) < 200
    actual = group_by_query(
        index.search(df.filter("vec_id % 25 = 0"), queries_per_block=25)
    )
    expected = brute_force(rows, query_ids)
    assert recall(actual, expected) >= 0.95
    assert all(
        actual[query_id] == expected[query_id]
        for query_id in query_ids
        if query_id % 3 == 0
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (-5, [3e38, 0.0]),
        (7, [1.0, 0.0]),
    ]
    invalid_rows = [
        (10, None),
        (11, [0.0, -0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [1.0, -math.inf]),
        (15, []),
    ]
    df = embeddings(
        spark,
        valid_rows
        + invalid_rows
        + [(16, [1.0] * 3), (None, [1.0, 1.0]), valid_rows[1], (2, [9.0, 9.0])],
    )
    df = df.selectExpr("*", "'mine' AS cell", "'mine' AS query_id", "'mine' AS score")
    assert group_by_query(NeighbourIndex.build(df).search(df)) == brute_force(
        valid_rows, [0, 1, 2, -5, 7]
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_returns_no_rows_when_no_neighbours_exist(spark, rows):
    df = embeddings(spark, rows)
    assert NeighbourIndex.build(df).search(df).collect() == []
