"""Queries that run a streaming job over the whole topic and return its materialized view."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans import _inputs as inputs
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.store import Version, load_current_version
from tremorlake.streaming import alerts, bursts, lag, rollups


def stream_weekly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's events by week, using the latest version of each event."""
    view = _run_stream_to_completion(
        spark, data_dir, rollups.keep_rollup_live, rollup=rollups.WEEKLY_ROLLUP
    )
    return view.read(rollups.WEEKLY_ROLLUP.totals).drop("tsunami_events")


def stream_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog by map grid cell after upserting the topic's events."""
    catalog_path = inputs.catalog_path(data_dir)
    view = _run_stream_to_completion(
        spark,
        data_dir,
        rollups.keep_rollup_live,
        rollup=rollups.MAP_CELL_ROLLUP,
        start_from=catalog_path,
    )
    return view.read(rollups.MAP_CELL_ROLLUP.totals).drop(
        "significant", "mean_magnitude"
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and matching incoming event."""
    searches = inputs.saved_searches(spark, data_dir)
    analyzer = inputs.word_analyzer(spark, data_dir)
    view = _run_stream_to_completion(
        spark,
        data_dir,
        alerts.alert_saved_searches,
        searches=searches,
        analyzer=analyzer,
    )
    return view.read(alerts.SEARCH_ALERTS)


def stream_severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose severity has changed since their first report."""
    return _run_stream_to_completion(
        spark, data_dir, alerts.track_severity_changes
    ).read(alerts.SEVERITY_CHANGES)


def stream_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly throughput, invalid message count and ingest lag."""
    return lag.with_lag_seconds(
        _run_stream_to_completion(spark, data_dir, lag.monitor_ingest_lag).read(
            lag.HOURS
        )
    )


def stream_region_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of events in each region."""
    return bursts.read_bursts(
        _run_stream_to_completion(spark, data_dir, bursts.detect_bursts)
    )


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: Callable[..., None], **options: object
) -> Version:
    work_dir = work_folder(spark, job.__name__)
    job(
        spark,
        inputs.topic_path(data_dir),
        f"{work_dir}/view",
        f"{work_dir}/progress",
        **options,
    )
    return load_current_version(spark, f"{work_dir}/view")
