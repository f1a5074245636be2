"""Queries for the catalog-wide and per-region batch analyses."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs import analysis, refresh
from tremorlake.operators.validation import completeness
from tremorlake.plans import _inputs as inputs
from tremorlake.plans.ingest import HISTORY_PLAN
from tremorlake.reports import analyses, regions
from tremorlake.sources import catalog
from tremorlake.sources.scratch import work_folder


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and the magnitude, depth and tsunami statistics for the whole catalog."""
    return analyses.global_stats(inputs.events(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active regions."""
    return analyses.top_regions(inputs.events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with a three-row trailing average."""
    return analyses.daily_activity(inputs.events(spark, data_dir))


def magnitude_depth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between magnitude and depth."""
    return analyses.magnitude_depth_correlation(inputs.events(spark, data_dir))


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean magnitude for each of five depth bands."""
    return analyses.depth_profile(inputs.events(spark, data_dir))


def magnitude_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare magnitude types by event count, magnitude and depth."""
    return analyses.magnitude_types(inputs.events(spark, data_dir))


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog and count the nulls in each column."""
    path = inputs.catalog_path(data_dir)
    catalog_df = catalog.read_analysis_table(
        spark, path, exclude=catalog.find_missing_fields(spark, path)
    )
    return completeness(catalog_df, analysis.REQUIRED_COLUMNS)


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and export all analyses, and return every exported measure."""
    output_dir = work_folder(spark, "results")
    return analysis.run_analyses(
        spark, inputs.catalog_path(data_dir), inputs.export_path(data_dir), output_dir
    )


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the feed pages to the exported analyses."""
    return analysis.run_from_feed(
        spark, inputs.pages_path(data_dir), work_folder(spark, "stages"), HISTORY_PLAN
    )


def daily_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report refreshed with the topic's late events and revisions, plus its previous counts."""
    output_dir = work_folder(spark, "daily")
    initial_report = refresh.store_daily_report(
        spark, inputs.catalog_path(data_dir), output_dir
    )
    refreshed_report = refresh.refresh_daily_report(
        spark, inputs.topic_path(data_dir), output_dir
    )
    previous_counts = initial_report.selectExpr(
        "event_date", "events AS previous_events"
    )
    return refreshed_report.join(previous_counts, "event_date", "left").fillna(
        0, "previous_events"
    )


def region_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekly time series with both moving averages and a running total."""
    return regions.weekly_trend(inputs.events(spark, data_dir))


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's median, depth correlation, most common magnitude type and strongest event."""
    return regions.profile(inputs.events(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a region was five times as active as in the preceding month."""
    return regions.activity_spikes(inputs.events(spark, data_dir))
