"""Seismic zones: connected components of active grid cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.operators.buckets import summarise
from tremorlake.operators.graph import connected_components
from tremorlake.sources.scratch import materialized

# (row, column) offsets to half of a cell's neighbours. Edges are undirected, so symmetry covers the rest.
FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def active_zones(
    events: DataFrame, cells_per_degree: int = 4, min_events: int = 2
) -> DataFrame:
    """Group adjacent cells with at least `min_events` events into zones, returning one row per cell.

    Cells are adjacent if they share an edge or corner, including across the antimeridian. The zone ID is
    its minimum cell ID. After the first aggregation, every DataFrame is bounded by the grid size.
    """
    num_cols = 360 * cells_per_degree
    row, column = geo.grid_cell(1 / cells_per_degree)
    cell = [
        (row + 90 * cells_per_degree).alias("cell_row"),
        (column + 180 * cells_per_degree).alias("cell_col"),
    ]
    active_cells = materialized(
        summarise(events.filter(geo.has_valid_coordinates()), cell)
        .filter(F.col("events") >= min_events)
        .withColumn("node", F.expr(f"cell_row * {num_cols}L + cell_col"))
    )
    neighbours_sql = ", ".join(
        f"(cell_row + {dy}) * {num_cols}L + pmod(cell_col + {dx}, {num_cols})"
        for dy, dx in FORWARD_NEIGHBOURS
    )
    edges = active_cells.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    ).join(active_cells.selectExpr("node AS target"), "target", "left_semi")
    zone_window = Window.partitionBy(F.coalesce("component", "node"))
    return active_cells.join(connected_components(edges), "node", "left").select(
        "cell_row",
        "cell_col",
        "events",
        F.min("node").over(zone_window).alias("zone_id"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum("events").over(zone_window).alias("zone_events"),
    )
