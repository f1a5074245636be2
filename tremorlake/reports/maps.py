"""Aggregated tables for dashboard maps and the magnitude-depth heatmap."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.functions.events import severity, strongest_id
from tremorlake.functions.numbers import bucket_start
from tremorlake.operators.buckets import heatmap, summarise

ALL_LAYER = "all"

# Heatmap bucket widths; depth is in km.
MAGNITUDE_STEP = 0.5
DEPTH_STEP = 25.0


@dataclass(frozen=True)
class Viewport:
    """An inclusive bounding box. It crosses the antimeridian if `west` is greater than `east`."""

    south: float
    north: float
    west: float
    east: float

    def holds_event(self) -> Column:
        longitude = F.col("longitude")
        if self.west <= self.east:
            in_longitude_range = longitude.between(self.west, self.east)
        else:
            in_longitude_range = longitude.between(self.west, 180) | longitude.between(
                -180, self.east
            )
        return F.col("latitude").between(self.south, self.north) & in_longitude_range


def build_world_grid(events: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Aggregate counts and magnitudes per non-empty grid cell, with one layer per severity and one for all events."""
    cell_lat, cell_lon = geo.grid_cell(cell_degrees)
    by_severity = summarise(
        events.filter(geo.has_valid_coordinates()),
        [
            cell_lat.alias("cell_lat"),
            cell_lon.alias("cell_lon"),
            severity().alias("severity"),
        ],
        [
            F.sum("magnitude").alias("total"),
            F.count("magnitude").alias("measured"),
            F.max("magnitude").alias("peak"),
        ],
    )
    layered = by_severity.withColumn(
        "layer", F.explode(F.array_compact(F.array(F.lit(ALL_LAYER), "severity")))
    )
    return layered.groupBy("layer", "cell_lat", "cell_lon").agg(
        F.sum("events").alias("events"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_magnitude"),
        F.max("peak").cast("double").alias("max_magnitude"),
    )


def build_markers(
    events: DataFrame, viewport: Viewport, cell_degrees: float = 0.25
) -> DataFrame:
    """Return one marker per non-empty cell in the viewport, with its events' centroid and strongest event."""
    longitude = geo.wrapped_longitude()
    cell_keys = [
        bucket_start(F.col("latitude"), cell_degrees).alias("cell_lat"),
        bucket_start(longitude, cell_degrees).alias("cell_lon"),
    ]
    measures = [
        F.avg("latitude").alias("centre_lat"),
        F.avg(longitude).alias("centre_lon"),
        strongest_id().alias("strongest_id"),
        F.max("magnitude").alias("strongest_magnitude"),
    ]
    return summarise(events.filter(viewport.holds_event()), cell_keys, measures)


def build_magnitude_depth_heatmap(
    events: DataFrame,
    magnitude_step: float = MAGNITUDE_STEP,
    depth_step: float = DEPTH_STEP,
) -> DataFrame:
    """Count events per non-empty pair of magnitude and depth buckets."""
    return heatmap(events, {"magnitude": magnitude_step, "depth": depth_step})
