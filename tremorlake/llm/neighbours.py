"""Approximate nearest neighbour search with a small random projection index (Sun et al., 2014).

Vectors are projected onto a few Gaussian directions, so the ratio of the squared projected distance to
the squared true distance is chi-square distributed. A search reads candidates from a kd-tree in order of
projected distance and computes their true distance. It terminates early once any vector closer than the
current k-th best would have been seen with the chosen confidence.

The top levels of the tree are fitted on a sample and partition the index into cells; each task builds the
subtree for the cell it searches. A query probes its own cell first, and then only the cells that the
termination test cannot prune. The savings depend on the data: for vectors without any structure, over
half of all distances are still computed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.arrays import list_array, mix64
from tremorlake.llm.batches import map_batches
from tremorlake.llm.kd_tree import KdTree
from tremorlake.session import shuffle_partitions
from tremorlake.sources.scratch import materialized

PROJECTIONS = 10
CONFIDENCE = 0.98

# Sample size for fitting the top levels of the tree, and the minimum number of sampled vectors per cell.
SAMPLE_ROWS = 100_000
MIN_SAMPLED_PER_CELL = 16

# Limits per search task: cells with more values are split into parts, and larger query sets into blocks.
VALUES_PER_PARTITION = 2**20
QUERIES_PER_BLOCK = 2_000

LEAF_SIZE = 256

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series of the regularised lower gamma function."""

    def cdf(value: float) -> float:
        orders = degrees_of_freedom / 2 + np.arange(200 + 2 * int(value))
        return np.exp(
            orders * math.log(value / 2)
            - value / 2
            - [math.lgamma(order + 1) for order in orders]
        ).sum()

    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SpatialPartitioning:
    """State broadcast to every task: projection directions, the top-level tree and the part count per cell."""

    directions: np.ndarray
    cells: KdTree
    parts: np.ndarray


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of the valid vectors in a (vec_id, embedding) table, each stored with its cell.

    Rows with a null id are excluded, as are vectors that are null, all zero, contain a null or non-finite value
    or differ from the most common length. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """

    rows: DataFrame
    space: Broadcast

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_projections: int = PROJECTIONS,
        sample_rows: int = SAMPLE_ROWS,
        numbers_per_part: int = VALUES_PER_PARTITION,
        seed: int = 0,
    ) -> "NeighbourIndex":
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            1,
        )
        directions = np.random.default_rng(seed).standard_normal(
            (dimension, num_projections)
        )
        valid_vectors = _filter_valid_vectors(vectors).filter(
            F.size("embedding") == dimension
        )

        sample = _sample_projections(valid_vectors, directions, count, sample_rows)
        sampled_per_part = (
            max(1, numbers_per_part // dimension) * max(len(sample), 1) / count
        )
        cells = KdTree(sample, max(MIN_SAMPLED_PER_CELL, int(sampled_per_part)))
        cells.forget_points()
        parts_per_cell = np.maximum(
            np.ceil(np.array(cells.leaf_sizes) / sampled_per_part), 1
        ).astype(np.int64)
        partitioning = vectors.sparkSession.sparkContext.broadcast(
            _SpatialPartitioning(directions, cells, parts_per_cell)
        )

        def add_partition_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, part = _assign_partitions(
                    partitioning.value, batch["vec_id"], _project(batch, directions)
                )
                yield batch.append_column("cell", pa.array(cell)).append_column(
                    "part", pa.array(part)
                )

        deduped = _deduplicate_by_id(valid_vectors)
        index_rows = map_batches(
            deduped,
            add_partition_columns,
            f"{deduped.schema.toDDL()}, cell int, part int",
        )
        return cls(materialized(index_rows), partitioning)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = CONFIDENCE,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the k nearest neighbours of each query as (query_id, rank, vec_id, score).

        `queries` (vec_id, embedding) are filtered and deduplicated in the same way as the indexed vectors.
        The score is the Euclidean distance in double precision, and ties go to the smaller id. The row with
        a query's own id is excluded. Each true neighbour is found with probability at least `confidence`.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1")
        dimension, num_projections = self.space.value.directions.shape
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
        ).toDF("query_id", "embedding")
        valid_queries = materialized(valid_queries)
        knn = _KnnSearch(
            self.space,
            k,
            chi_square_quantile(confidence, num_projections),
            queries_per_block,
        )

        local_results = materialized(
            knn.run(
                self.rows,
                valid_queries.withColumn("bound", F.lit(math.inf)),
                at_home=True,
            )
        )
        bounds = local_results.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.max("score")).alias("bound")
        )
        bounded_queries = valid_queries.join(bounds, "query_id", "left").fillna(
            math.inf, "bound"
        )
        candidates = local_results.unionByName(
            knn.run(self.rows, bounded_queries, at_home=False)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _KnnSearch:
    """A k-NN search that stops once the squared projected distance exceeds `stretch` times the squared k-th best."""

    space: Broadcast
    k: int
    stretch: float
    queries_per_block: int

    def run(
        self, index_rows: DataFrame, queries: DataFrame, at_home: bool
    ) -> DataFrame:
        """Return up to k nearest neighbours within each query's `bound` from every part that it probes.

        If `at_home` is true, a query probes only its own part of the index; otherwise, all other parts in range.
        """

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for indices, cell, part in self._visits(batch, at_home):
                    yield batch.take(indices).append_column(
                        "cell", pa.array(cell)
                    ).append_column("part", pa.array(part))

        part_keys = ["cell", "part"]
        probes = map_batches(
            queries, route_queries, f"{queries.schema.toDDL()}, cell int, part int"
        )
        # Replicate each part only once per block of queries routed to it.
        block_counts = materialized(
            probes.groupBy(part_keys).agg(
                F.ceil(F.count("*") / self.queries_per_block).alias("blocks")
            )
        )
        probes = probes.join(block_counts, part_keys).withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "blocks")
        )
        replicated = index_rows.join(block_counts, part_keys).withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        )
        # Fix the partition count, since AQE would coalesce partitions by data size rather than compute cost.
        task_keys = [*part_keys, "block"]
        num_partitions = shuffle_partitions(index_rows.sparkSession)
        sides = (
            side.drop("blocks").repartition(num_partitions, *task_keys)
            for side in (probes, replicated)
        )
        query_groups, index_groups = (side.groupBy(task_keys) for side in sides)
        return query_groups.cogroup(index_groups).applyInArrow(
            lambda left, right: self._part(left, right), _NEIGHBOURS_SCHEMA
        )

    def _reach(self, bound: np.ndarray | float, points: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, with a tolerance for rounding in the projection."""
        return self.stretch * np.square(bound) + 1e-20 * np.square(points).sum(axis=-1)

    def _visits(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        partitioning = self.space.value
        points = _project(queries, partitioning.directions)
        query_cells, query_parts = _assign_partitions(
            partitioning, queries["query_id"], points
        )
        if at_home:
            yield np.arange(len(points)), query_cells, query_parts
            return
        for cell, in_range in partitioning.cells.leaves_within(
            points, self._reach(queries["bound"].to_numpy(), points)
        ):
            for part in range(partitioning.parts[cell]):
                indices = in_range[
                    (query_cells[in_range] != cell) | (query_parts[in_range] != part)
                ]
                yield indices, np.full(len(indices), cell, np.int32), np.full(
                    len(indices), part, np.int32
                )

    def _part(self, queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(index_rows):
            directions = self.space.value.directions
            index_rows = index_rows.sort_by("vec_id")
            ids = index_rows["vec_id"].to_numpy()
            vectors = _to_embedding_matrix(index_rows, len(directions))
            tree = KdTree(vectors @ directions, LEAF_SIZE)
            query_rows = zip(
                queries["query_id"].to_numpy(),
                _to_embedding_matrix(queries, len(directions)),
                queries["bound"].to_numpy(),
            )
            for query_id, query, bound in query_rows:
                best_ids, scores = self._nearest(
                    tree, ids, vectors, query_id, query, bound
                )
                results.append((np.full(len(best_ids), query_id), best_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def _nearest(
        self,
        tree: KdTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_id: int,
        query: np.ndarray,
        bound: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        point = query @ self.space.value.directions
        best_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        sq_radius = self._reach(bound, point)
        for indices, projected_sq_distances in tree.nearest_first(point):
            if projected_sq_distances[0] > sq_radius:
                break
            distances = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
            is_candidate = (distances <= bound) & (ids[indices] != query_id)
            if is_candidate.any():
                best_ids = np.append(best_ids, ids[indices[is_candidate]])
                scores = np.append(scores, distances[is_candidate])
                order = np.lexsort((best_ids, scores))[: self.k]
                best_ids, scores = best_ids[order], scores[order]
                if len(best_ids) == self.k:
                    bound = scores[-1]
                    sq_radius = self._reach(scores[-1], point)
        return best_ids, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimension)
    )


def _project(batch: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
    return _to_embedding_matrix(batch, len(directions)) @ directions


def _assign_partitions(
    partitioning: _SpatialPartitioning, ids: pa.Array, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell, and its part within that cell based on a hash of its id."""
    cells = partitioning.cells.leaf_of(points)
    id_hashes = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
    return cells, (id_hashes % partitioning.parts[cells]).astype(np.int32)


def _sample_projections(
    vectors: DataFrame, directions: np.ndarray, count: int, sample_rows: int
) -> np.ndarray:
    """Return the projections of at most `sample_rows` of the `count` vectors, sampled by a hash of the id."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = list_array(
                _project(batch, directions).ravel(),
                np.full(len(batch), directions.shape[1]),
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": points})

    sampled = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(count)) < sample_rows)
    points = (
        map_batches(sampled, project, "vec_id long, embedding array<double>")
        .orderBy("vec_id")
        .limit(sample_rows)
    )
    return _to_embedding_matrix(points.toArrow(), directions.shape[1])
