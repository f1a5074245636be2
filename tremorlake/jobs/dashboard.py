"""Build the dashboard tables for all events and for each saved search from a single catalog snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import geo, utc
from tremorlake.functions.numbers import bucket_start
from tremorlake.operators.buckets import summarise
from tremorlake.operators.rows import filter_range, drop_nulls
from tremorlake.reports.maps import DEPTH_STEP, MAGNITUDE_STEP
from tremorlake.search import saved
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.sources.catalog import read_documents
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table, Version, publish
from tremorlake.sources.tables import repartition_if_needed

ALL_EVENTS = "all"

PANELS = [
    Table(
        name,
        "view_name string, panel string, bucket_x double, bucket_y double, events bigint, max_magnitude float",
    )
    for name in ("map", "heatmap", "histogram", "timeline")
]

_BUCKET_KEY = ["panel", "bucket_x", "bucket_y"]


def publish_dashboard(
    spark: SparkSession,
    source: str,
    target: str,
    searches: DataFrame,
    analyzer: WordAnalyzer,
    since: date | None = None,
    before: date | None = None,
    severities: Sequence[str] = (),
) -> Version:
    """Overwrite the `PANELS` at `target`. The optional UTC date and severity filters apply to every panel."""
    time_range = (day and utc.start_of_day(day) for day in (since, before))
    events = filter_range(
        drop_nulls(read_documents(spark, source), "time"), "time", *time_range
    )
    if severities:
        events = events.filter(F.col("severity").isin(*severities))

    all_events_view = _assign_panel_buckets(events).withColumns(
        {"view_name": F.lit(ALL_EVENTS), "events": F.lit(1)}
    )
    # Pre-aggregate events with the same search terms, magnitude and bucket before matching them to searches.
    bucketed = _assign_panel_buckets(
        saved.with_searched_terms(
            repartition_if_needed(events, "id"), searches, analyzer
        )
    )
    matches = saved.matches(
        summarise(bucketed, ["held", "magnitude", *_BUCKET_KEY]), searches, analyzer
    )
    search_views = matches.selectExpr(
        "string(search_id) AS view_name", *_BUCKET_KEY, "magnitude", "events"
    )
    agg_exprs = F.sum("events").alias("events"), F.max("magnitude").alias(
        "max_magnitude"
    )
    buckets = materialized(
        search_views.union(all_events_view.select(search_views.columns))
        .groupBy("view_name", *_BUCKET_KEY)
        .agg(*agg_exprs)
    )
    return publish(
        target,
        {panel: buckets.filter(F.col("panel") == panel.name) for panel in PANELS},
    )


def _assign_panel_buckets(events: DataFrame) -> DataFrame:
    """Explode each event into one row per panel, dropping rows with a null bucket key."""

    def build_bucket_key(panel: str, x: Column, y: Column | int = 0) -> Column:
        values = F.lit(panel), x.cast("double"), F.lit(y).cast("double")
        return F.struct(
            *(value.alias(name) for name, value in zip(_BUCKET_KEY, values))
        )

    (grid_row, grid_col), magnitude_bucket = geo.grid_cell(), bucket_start(
        F.col("magnitude"), MAGNITUDE_STEP
    )
    buckets = F.array(
        build_bucket_key(
            "map",
            F.when(geo.has_valid_coordinates(), grid_col),
            F.when(geo.has_valid_coordinates(), grid_row),
        ),
        build_bucket_key(
            "heatmap", magnitude_bucket, bucket_start(F.col("depth"), DEPTH_STEP)
        ),
        build_bucket_key("histogram", magnitude_bucket),
        build_bucket_key("timeline", F.unix_date(utc.day("time"))),
    )
    return drop_nulls(events.select("*", F.inline(buckets)), *_BUCKET_KEY)
