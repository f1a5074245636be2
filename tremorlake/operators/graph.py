"""Connected components and tree roots.

Both algorithms take a number of iterations logarithmic in the graph size. Each iteration is
materialized to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.skew import salted_join
from tremorlake.sources.scratch import materialized

# A graph is contracted until it has at most this many edges, then labelled in a single task.
MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int | None = None
) -> DataFrame:
    """Return (node, component) for the undirected (source, target) edges, ignoring self-loops.

    A component is identified by one of its nodes. The graph is reduced by randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the minimum hash.
    That step is an aggregation and the joins are salted, so high-degree nodes do not cause skew.
    """
    max_edges = MAX_EDGES_PER_TASK if max_edges_per_task is None else max_edges_per_task
    edges = materialized(_deduplicate_edges(edges))
    contractions = []
    while edges.count() > max_edges:
        leaders = materialized(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        joined = edges
        for join_key, salt_by in (("source", "target"), ("target", "source")):
            joined = salted_join(
                joined,
                leaders.toDF(join_key, f"{join_key}_leader"),
                join_key,
                salt_by,
                keys_from=edges,
            )
        edges = materialized(
            _deduplicate_edges(
                joined.selectExpr("source_leader AS source", "target_leader AS target")
            )
        )

    labels = materialized(_label_small_graph(edges))
    for leaders in reversed(contractions):
        expanded = salted_join(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            "leader",
            "node",
            "left",
        )
        labels = materialized(
            expanded.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def tree_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root, steps) for each (node, parent) edge. The input must be acyclic.

    Uses pointer jumping: each node repeatedly points to its ancestor's ancestor. Salts are recomputed on
    every iteration, since an ancestor with few children can still have many descendants.
    """
    paths = materialized(
        edges.selectExpr("node", "parent AS root", "1 AS steps", "true AS climbing")
    )
    while not (unresolved := paths.filter("climbing")).isEmpty():
        ancestor_paths = paths.toDF("root", "next_root", "next_steps", "next_climbing")
        updated_paths = salted_join(
            unresolved, ancestor_paths, "root", "node", "left"
        ).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_climbing, false) AS climbing",
        )
        paths = materialized(updated_paths.unionByName(paths.filter("NOT climbing")))
    return paths.drop("climbing")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return normalized.filter("source != target").distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), where the leader has the minimum hash among the node and its neighbours."""
    hashed = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("node"))
        for col in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*hashed).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label components with union-find in a single task. The caller must check that the graph is small enough."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("source").type
            for source, target in zip(
                batch["source"].to_pylist(), batch["target"].to_pylist()
            ):
                parents[find(target)] = find(source)
        if parents:
            nodes = list(parents)
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find, nodes), node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    dtype = dict(edges.dtypes)["source"]
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {dtype}, component {dtype}"
    )
