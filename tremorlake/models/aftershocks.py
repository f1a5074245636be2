"""Build aftershock sequences by tracing each event through stronger nearby shocks to its main shock.

Joining each event to every shock of the preceding week would be quadratic in a dense sequence. Instead,
events are cogrouped once with the shocks in range of their space-time cell. Each event checks the most recent
earlier shocks first, then falls back to only the blocks of shocks that could improve on its best candidate.
Skewed cells are split into tiles of bounded size that together still cover every event-shock pair.

The share of events with a parent grows with catalog density, so all events use the same plan, with or without one:
three shuffles and one materialized row. Roots and sequence sizes are computed on the shocks only.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import geo, utc
from tremorlake.models import spacetime
from tremorlake.models.parent_search import ParentSearch
from tremorlake.operators.graph import tree_roots
from tremorlake.operators.rows import drop_nulls
from tremorlake.operators.skew import salted_join
from tremorlake.session import ship_package, shuffle_partitions
from tremorlake.sources.scratch import materialized

ENTRIES_PER_BLOCK = 32

# Approximate limit per tile, applied separately to events and shocks. Small tiles are batched into buckets.
MAX_ROWS_PER_TILE = 400_000
ROWS_PER_BUCKET = 100_000

CELL = ["cube", "slot"]

# Shuffle and store latitude and longitude, which take a third of the bytes of the Cartesian position.
DEGREES = ["latitude", "longitude"]


@dataclass(frozen=True)
class AftershockRule:
    """A shock of at least `min_magnitude` can be the parent of later, weaker events within `km` and `days`."""

    min_magnitude: float = 5.0
    km: float = 50.0
    days: float = 7.0

    @property
    def micros(self) -> int:
        return round(self.days * utc.SECONDS_PER_DAY * utc.MICROS_PER_SECOND)

    @property
    def cube_km(self) -> float:
        """Cube side length, chosen so that a shock's radius overlaps at most eight cubes."""
        return 2 * self.km

    @property
    def slot_micros(self) -> int:
        """Time slot length, chosen so that the window of only one shock in four extends into a second slot."""
        return 4 * self.micros


def build_aftershock_chains(
    events: DataFrame,
    rule: AftershockRule = AftershockRule(),
    block_size: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return each event's parent, root, generation (depth below the root) and sequence size."""
    null_id_events = (
        filter_linkable_events(events)
        .filter("id IS NULL")
        .selectExpr("id", "false AS is_triggered")
    )
    links = materialized(
        _select_best_parents(
            _find_parent_candidates(events, rule, block_size)
        ).unionByName(null_id_events, allowMissingColumns=True)
    )
    # Use a shuffle hash join to avoid sorting the events.
    sequences = _build_sequences(links.filter("is_triggered"), rule).hint(
        "shuffle_hash"
    )
    keyed_events = links.selectExpr(
        "id", "is_triggered", "if(is_triggered, parent_id, id) AS node"
    )
    return salted_join(keyed_events, sequences, "node", "id", "left").selectExpr(
        "id",
        "if(is_triggered, node, NULL) AS parent_id",
        "coalesce(root, node) AS root_id",
        "coalesce(steps, 0) + int(is_triggered) AS generation",
        "coalesce(descendants, 0) + 1 AS sequence_events",
    )


def filter_linkable_events(events: DataFrame) -> DataFrame:
    """Keep events that have a time, a magnitude and valid coordinates."""
    return drop_nulls(events, "time", "magnitude").filter(geo.has_valid_coordinates())


def find_parents(
    events: DataFrame,
    rule: AftershockRule = AftershockRule(),
    block_size: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return (id, magnitude, parent_id) for triggered events.

    The parent is the latest eligible shock, with ties broken by the smallest id.
    """
    links = _select_best_parents(
        _find_parent_candidates(events, rule, block_size).filter("parent_t IS NOT NULL")
    )
    return materialized(links.drop("is_triggered"))


def _find_parent_candidates(
    events: DataFrame, rule: AftershockRule, block_size: int
) -> DataFrame:
    """Return each event's best parent per tile as (id, magnitude, parent_t, parent_id).

    An event with no parent in its first tile gets a row with null parent columns.
    """
    points = spacetime.to_spacetime_points(
        filter_linkable_events(events), "magnitude", *DEGREES
    )
    eligible_shocks = points.filter(F.col("magnitude") >= rule.min_magnitude)
    distinct_shocks = materialized(
        eligible_shocks.groupBy("magnitude", *DEGREES, "t").agg(F.min("id").alias("id"))
    )
    shocks_by_cube = spacetime.explode_to_cubes(
        distinct_shocks.select("*", *geo.position()), rule.cube_km, rule.km
    )
    shocks = spacetime.explode_to_slots(
        shocks_by_cube, rule.slot_micros, 1, rule.micros
    )
    points = points.withColumns(
        {"cube": spacetime.cube(rule.cube_km), "slot": spacetime.slot(rule.slot_micros)}
    )

    def search_bucket(bucket_points: pa.Table, bucket_shocks: pa.Table) -> pa.Table:
        return ParentSearch(
            bucket_points, bucket_shocks, rule.km, rule.micros, block_size
        ).run()

    ship_package(events.sparkSession.sparkContext)
    output_schema = (
        "id {id}, magnitude {magnitude}, parent_t bigint, parent_id {id}".format_map(
            dict(points.dtypes)
        )
    )
    points, shocks = _assign_buckets(points, shocks)
    return (
        points.groupBy("bucket")
        .cogroup(shocks.groupBy("bucket"))
        .applyInArrow(search_bucket, output_schema)
    )


def _select_best_parents(candidates: DataFrame) -> DataFrame:
    """Return the best candidate per id and magnitude as (id, magnitude, parent_id, is_triggered).

    Rows of non-null ids that have no candidate parent are also kept.
    """
    id_window = Window.partitionBy("id").orderBy(
        "magnitude", F.desc_nulls_last("parent_t"), "parent_id"
    )
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = candidates.select(
        "id",
        "magnitude",
        "parent_id",
        F.isnotnull("parent_t").alias("is_triggered"),
        (~F.lag("magnitude").over(id_window).eqNullSafe(F.col("magnitude"))).alias(
            "is_best"
        ),
        (F.isnotnull("id") & (F.count("parent_t").over(unbounded_window) == 0)).alias(
            "is_root"
        ),
    )
    return flagged.filter("if(is_triggered, is_best, is_root)").drop(
        "is_best", "is_root"
    )


def _build_sequences(links: DataFrame, rule: AftershockRule) -> DataFrame:
    """Return (node, root, steps, descendants) per parent shock, where `descendants` is the count for its root."""
    shock_links = links.filter(F.col("magnitude") >= rule.min_magnitude)
    roots = tree_roots(shock_links.selectExpr("id AS node", "parent_id AS parent"))
    child_counts = (
        links.groupBy(F.col("parent_id").alias("node"))
        .count()
        .join(roots, "node", "left")
    )
    parents = materialized(
        child_counts.selectExpr(
            "node", "coalesce(root, node) AS root", "steps", "count"
        )
    )
    return salted_join(
        parents,
        parents.groupBy("root").agg(F.sum("count").alias("descendants")),
        "root",
        "node",
    )


def _assign_buckets(
    points: DataFrame, shocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `tile` and `bucket` to both inputs so that each point shares a tile with every shock in its cell."""
    cell_rows = points.selectExpr(*CELL, "true AS is_point").unionByName(
        shocks.selectExpr(*CELL, "false AS is_point")
    )
    count_exprs = F.expr("count_if(is_point) AS points"), F.expr(
        "count_if(NOT is_point) AS shocks"
    )
    cell_counts = materialized(cell_rows.groupBy(CELL).agg(*count_exprs))
    total_rows = cell_counts.selectExpr("zeroifnull(sum(points + shocks))").first()[0]
    num_buckets = max(
        shuffle_partitions(points.sparkSession), total_rows // ROWS_PER_BUCKET
    )
    # Small enough to broadcast: there is at most one skewed cell per MAX_ROWS_PER_TILE input rows.
    skewed_cells = F.broadcast(
        cell_counts.filter(F.greatest("points", "shocks") > MAX_ROWS_PER_TILE)
    )
    salt_counts = {
        side: f"coalesce(ceil({side} / {MAX_ROWS_PER_TILE}), 1)"
        for side in ("points", "shocks")
    }

    def salt_and_repartition(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        return (
            df.join(skewed_cells, CELL, "left")
            .selectExpr(
                "*",
                f"pmod(xxhash64(id), {salt_counts[this_side]}) AS {this_side}_share",
            )
            .selectExpr(
                "*",
                f"explode(sequence(0L, {salt_counts[other_side]} - 1)) AS {other_side}_share",
            )
            .withColumn("tile", F.xxhash64(*CELL, "points_share", "shocks_share"))
            .selectExpr(
                "id",
                "magnitude",
                *DEGREES,
                "t",
                "tile",
                f"{other_side}_share = 0 AS is_first_tile",
            )
            .withColumn("bucket", F.pmod("tile", F.lit(num_buckets)))
            .repartition("bucket")
            .select("*", *geo.position())
        )

    return salt_and_repartition(points, "points", "shocks"), salt_and_repartition(
        shocks, "shocks", "points"
    )
