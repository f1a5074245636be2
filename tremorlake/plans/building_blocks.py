"""Small queries that each apply one library operator, for direct use or as templates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import measures
from tremorlake.functions.events import (
    SEVERITIES,
    bucketize,
    has_tsunami_flag,
    location,
    region,
    severity,
)
from tremorlake.operators import buckets, quantiles, ranking, rows, series
from tremorlake.plans import _inputs as inputs
from tremorlake.reports import regions
from tremorlake.reports.analyses import DEPTH_BAND_EDGES, DEPTH_BANDS
from tremorlake.reports.profiles import SCALE_PERCENTILES
from tremorlake.reports.sketches import percentiles as estimated_percentiles
from tremorlake.schema import EVENT_FIELDS
from tremorlake.search import requests
from tremorlake.search.combining import sum_scores
from tremorlake.search.highlights import with_highlights
from tremorlake.search.scoring import Match
from tremorlake.sources import catalog, messages, results
from tremorlake.sources.json_text import raw_event_schema, typed_field, with_parsed_json
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.store import next_version

# Station coverage around an epicentre, classified by azimuthal gap in degrees. The ranges overlap.
GAP_RANGES = {
    "tight": (None, 90),
    "usable": (None, 180),
    "one-sided": (180, 360),
    "impossible": (360, None),
}


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event timestamp of each valid message from any supported time format."""
    events = messages.events_with_arrival(
        messages.read_topic(spark, inputs.topic_path(data_dir)), ["time"]
    )
    return events.selectExpr(
        *messages.POSITION, "id", "time AS event_timestamp"
    ).distinct()


def drop_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid message, list the transport metadata dropped by indexing and the remaining non-null fields."""
    messages_df = messages.read_topic(spark, inputs.topic_path(data_dir))
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parsed_df = with_parsed_json(
        messages_df,
        "raw",
        payload,
        raw_event_schema([*EVENT_FIELDS, "@version", "event"]),
    )
    valid_df = parsed_df.filter(typed_field("raw", "id") != "").select(
        *messages.POSITION, "raw.*"
    )

    def non_null_fields(df: DataFrame) -> Column:
        field_names = df.drop(*messages.POSITION, "sent").columns
        return F.array_compact(
            F.array(*(F.when(F.isnotnull(name), name) for name in field_names))
        )

    cleaned_df = rows.drop_fields(
        valid_df.withColumn("sent", non_null_fields(valid_df)),
        catalog.TRANSPORT_METADATA,
    )
    dropped_fields = F.array_except("sent", non_null_fields(cleaned_df))
    kept_fields = non_null_fields(cleaned_df)
    output_cols = F.array_join(dropped_fields, ",").alias("dropped"), F.array_join(
        kept_fields, ","
    ).alias("kept")
    return cleaned_df.select(*messages.POSITION, *output_cols).distinct()


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's geo point, or null if either coordinate is missing."""
    return (
        inputs.events(spark, data_dir)
        .select("id", location().alias("location"))
        .select("id", "location.*")
    )


def severity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event by severity."""
    return inputs.events(spark, data_dir).select(
        "id", "magnitude", severity().alias("severity")
    )


def region_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's region from the `place` column."""
    return inputs.events(spark, data_dir).select("id", region().alias("region"))


def depth_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a depth band."""
    label = bucketize(F.col("depth"), DEPTH_BAND_EDGES, DEPTH_BANDS)
    return inputs.events(spark, data_dir).select(
        "id", "depth", label.alias("depth_band")
    )


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event fields displayed in search results."""
    return rows.select_fields(
        inputs.events(spark, data_dir), ["id", *requests.SHOWN_FIELDS]
    )


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to events with a magnitude in [2.3, 4.7), compared at the column's stored precision."""
    return rows.filter_range(
        inputs.events(spark, data_dir), "magnitude", 2.3, 4.7
    ).select("id", "magnitude")


def term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to earthquakes with the tsunami flag set."""
    earthquakes = rows.filter_term(inputs.events(spark, data_dir), "type", "earthquake")
    return rows.filter_term(earthquakes, "tsunami", 1).select(
        "id", "magnitude", "place"
    )


def not_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to events with non-null magnitude, depth and time."""
    required_cols = ("magnitude", "depth", "time")
    return rows.drop_nulls(inputs.events(spark, data_dir), *required_cols).select(
        "id", *required_cols
    )


def predicate_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score matches for 'ridge', boosting high-magnitude and tsunami-flagged events."""
    hits = inputs.word_corpus(spark, data_dir).scored(
        text_score=Match("place", "ridge")
    )
    return hits.select(
        "id",
        "text_score",
        sum_scores("text_score", *requests.notability_boosts()).alias("score"),
    )


def highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles matching any term of 'quarry blast Alaska', with the matched terms highlighted."""
    matches = inputs.word_corpus(spark, data_dir).matching(
        "title", "quarry blast Alaska"
    )
    return with_highlights(matches, "title").select("id", "title_highlight")


def top_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 title matches for 'seismic zone' by relevance, breaking ties by descending magnitude."""
    hits = inputs.word_corpus(spark, data_dir).scored(
        score=Match("title", "seismic zone")
    )
    order_by = ranking.score_ordering(F.desc("magnitude"), "id")
    return ranking.top_k(
        hits.select("id", "score", "magnitude"), 20, order_by, "hit_rank"
    )


def top_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 events by significance."""
    events = inputs.events(spark, data_dir).select("id", "sig", "magnitude", "place")
    return ranking.top_k(events, 50, [F.desc("sig"), "id"], "event_rank")


def ordered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per severity class, ranked from least to most severe."""
    events_with_magnitude = rows.drop_nulls(inputs.events(spark, data_dir), "magnitude")
    severity_counts = buckets.summarise(
        events_with_magnitude, [severity().alias("severity")]
    )
    severity_order = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    return ranking.top_k(severity_counts, len(SEVERITIES), [severity_order], "class_no")


def basic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-network statistics on the number of stations used to locate an event."""
    agg_funcs = {
        "reported": F.count,
        "mean_stations": F.avg,
        "min_stations": F.min,
        "max_stations": F.max,
    }
    metrics = [agg_func("nst").alias(name) for name, agg_func in agg_funcs.items()]
    return buckets.summarise(
        _read_events_with_network(spark, data_dir), ["net"], metrics
    )


def extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extended depth statistics per network."""
    return buckets.summarise(
        _read_events_with_network(spark, data_dir),
        ["net"],
        measures.extended_stats("depth", "depths"),
    )


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact depth percentiles per network."""
    depth_counts = quantiles.value_counts(
        _read_events_with_network(spark, data_dir), "depth", ["net"]
    )
    return depth_counts.groupBy("net").agg(
        *(quantiles.percentile("depth", p).alias(f"p{p}") for p in SCALE_PERCENTILES)
    )


def approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median magnitude per network. The estimate is always an observed value."""
    estimates = estimated_percentiles(
        inputs.events(spark, data_dir), "net", ["magnitude"], [50]
    )
    return estimates.selectExpr("net", "value_count", "estimate AS median_magnitude")


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct places per network."""
    distinct_places = measures.cardinality("place").alias("distinct_places")
    return buckets.summarise(
        _read_events_with_network(spark, data_dir), ["net"], [distinct_places]
    )


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tsunami-flagged events and events with magnitude >= 4.5 per network."""
    counts = [
        F.count_if(has_tsunami_flag()).alias("tsunami_events"),
        F.expr("count_if(magnitude >= 4.5) AS strong"),
    ]
    return buckets.summarise(
        _read_events_with_network(spark, data_dir), ["net"], counts
    )


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between magnitude and depth per network."""
    coefficient = F.round(measures.pearson("magnitude", "depth"), 4).alias("pearson")
    return buckets.summarise(
        _read_events_with_network(spark, data_dir), ["net"], [coefficient]
    )


def terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent places with their mean magnitude, plus the event count for all other places."""
    mean_magnitude = F.avg("magnitude").alias("mean_magnitude")
    return buckets.top_terms(
        inputs.events(spark, data_dir), "place", 10, "place_rank", [mean_magnitude]
    )


def nested_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent places per network."""
    return buckets.top_terms_within(
        inputs.events(spark, data_dir), "net", "place", 3, "place_rank"
    )


def range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean RMS time residual per azimuthal gap range."""
    return buckets.range_buckets(
        inputs.events(spark, data_dir),
        "gap",
        GAP_RANGES,
        [F.avg("rms").alias("mean_rms")],
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in 5 km depth buckets."""
    return buckets.histogram(inputs.events(spark, data_dir), "depth", 5)


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's weekly event count and mean magnitude, from its first active week to its last."""
    mean_magnitude = F.avg("magnitude").alias("mean_magnitude")
    return buckets.date_histogram(
        _read_events_with_network(spark, data_dir),
        "time",
        "week",
        "week_start",
        [mean_magnitude],
        by=["net"],
    )


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's moving average event count over the current and two preceding weeks."""
    trailing_avg = series.trailing_average("events", "week_start", by=["net"])
    return date_histogram(spark, data_dir).withColumn("moving_events", trailing_avg)


def lagged_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's moving average of weekly mean magnitude over the three preceding active weeks."""
    lagged_avg = series.lagged_average("mean_magnitude", "week_start", by=["net"])
    return date_histogram(spark, data_dir).withColumn("moving_magnitude", lagged_avg)


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's running total of weekly event counts."""
    running_total = series.running_total("events", "week_start", by=["net"])
    return date_histogram(spark, data_dir).withColumn("running_total", running_total)


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the region profiles as JSON and CSV, and read the CSV back."""
    profiles = regions.profile(inputs.events(spark, data_dir))
    with next_version(spark, work_folder(spark, "results")) as staged_version:
        results.export_result(staged_version, "region_profile", profiles, as_csv=True)
    return results.read_csv(
        spark, staged_version.path("region_profile.csv"), profiles.schema
    )


def _read_events_with_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.drop_nulls(inputs.events(spark, data_dir), "net")
