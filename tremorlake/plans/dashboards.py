"""Exact and approximate dashboard queries for profiles, time series and maps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions import utc
from tremorlake.jobs.dashboard import PANELS, publish_dashboard
from tremorlake.operators.rows import filter_range
from tremorlake.plans import _inputs as inputs
from tremorlake.reports import maps, profiles, sketches, timelines
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.store import publish

ALASKA_VIEW = maps.Viewport(south=48, north=66, west=170, east=-140)


def profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics, percentiles, mean depth and distinct places for the 10 most frequent magnitude types."""
    return profiles.by_type(inputs.events(spark, data_dir))


def profile_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute magnitude statistics and tsunami flag counts for four named depth ranges."""
    return profiles.by_depth(inputs.events(spark, data_dir))


def profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven exact magnitude percentiles."""
    return profiles.magnitude_percentiles(inputs.events(spark, data_dir))


def timeline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extended magnitude statistics across all events."""
    return profiles.magnitude_stats(inputs.events(spark, data_dir))


def weekly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly activity with a lagged moving average and a running total."""
    return timelines.weekly(inputs.events(spark, data_dir))


def weekly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent magnitude types per week."""
    return timelines.weekly_types(inputs.events(spark, data_dir))


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, significant event count and mean magnitude per month."""
    return timelines.monthly(inputs.events(spark, data_dir))


def monthly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent magnitude types per month."""
    return timelines.monthly_types(inputs.events(spark, data_dir))


def severity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per date and severity for the stacked time chart, filling gaps with zero."""
    return timelines.daily_severity_counts(inputs.events(spark, data_dir))


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one-degree grid cells for the world map, overall and per severity."""
    return maps.build_world_grid(inputs.events(spark, data_dir))


def heatmap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per magnitude and depth bucket for the heatmap."""
    return maps.build_magnitude_depth_heatmap(inputs.events(spark, data_dir))


def map_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map markers for six months of Alaskan events in a viewport that crosses the antimeridian."""
    matches = inputs.word_corpus(spark, data_dir).matching("place", "Alaska")
    return maps.build_markers(
        filter_range(
            matches,
            "time",
            utc.start_of_day("2024-06-01"),
            utc.start_of_day("2024-12-01"),
        ),
        ALASKA_VIEW,
    )


def dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map, heatmap, histogram and timeline for all events and each saved search, then read them back."""
    searches = inputs.saved_searches(spark, data_dir)
    analyzer = inputs.word_analyzer(spark, data_dir)
    version = publish_dashboard(
        spark,
        inputs.catalog_path(data_dir),
        work_folder(spark, "dashboard"),
        searches,
        analyzer,
    )
    return reduce(DataFrame.unionByName, map(version.read, PANELS))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place counts per magnitude type, monthly and overall, from persisted sketches."""
    sketch_tables = {
        sketches.PLACE_SKETCHES: sketches.place_sketches(inputs.events(spark, data_dir))
    }
    return sketches.distinct_places(
        publish(work_folder(spark, "sketches"), sketch_tables).read(
            sketches.PLACE_SKETCHES
        )
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate magnitude and depth percentiles per magnitude type."""
    return sketches.percentiles(inputs.events(spark, data_dir))


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places that account for a large share of events (heavy hitters), with approximate counts."""
    return sketches.frequent_places(inputs.events(spark, data_dir))
