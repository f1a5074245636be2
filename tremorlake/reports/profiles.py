"""Statistical profiles of the catalog: by magnitude scale, by depth and overall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.events import has_tsunami_flag
from tremorlake.functions.measures import cardinality, extended_stats, stats_from_totals
from tremorlake.operators.buckets import range_buckets
from tremorlake.operators.quantiles import percentile, value_counts
from tremorlake.operators.rows import drop_nulls

# Named depth ranges in km; the lower bound is inclusive and the upper bound exclusive.
DEPTH_RANGES = {
    "superficiel (0-10 km)": (0, 10),
    "peu profond (10-70 km)": (10, 70),
    "intermediaire (70-300 km)": (70, 300),
    "profond (300+ km)": (300, None),
}

# The percentiles reported for each magnitude scale, and for the whole catalog.
SCALE_PERCENTILES = (25, 50, 75, 90, 99)
OVERALL_PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def magnitude_stats(events: DataFrame) -> DataFrame:
    """Return one row of extended statistics over all magnitudes."""
    return events.agg(*extended_stats("magnitude", count_name="magnitudes"))


def magnitude_percentiles(
    events: DataFrame, percents: Sequence[int] = OVERALL_PERCENTS
) -> DataFrame:
    """Return exact, interpolated magnitude percentiles, one row per value in `percents`."""
    structs = (
        F.struct(F.lit(p).alias("pct"), percentile("magnitude", p).alias("magnitude"))
        for p in percents
    )
    return (
        value_counts(events, "magnitude")
        .agg(F.array(*structs).alias("rows"))
        .select(F.inline("rows"))
    )


def by_type(
    events: DataFrame, size: int = 10, percents: Sequence[int] = SCALE_PERCENTILES
) -> DataFrame:
    """Return the most frequent magnitude scales with statistics, percentiles, mean depth and distinct place count."""
    with_scale = drop_nulls(events, "mag_type")
    quantiles = {f"p{percent}": percent for percent in percents}
    counts = value_counts(
        with_scale,
        "magnitude",
        ["mag_type"],
        [F.sum("depth").alias("km"), F.count("depth").alias("n")],
    )
    scale_stats = counts.groupBy("mag_type").agg(
        F.expr("sum(events) AS events"),
        F.expr("max(measured) AS n"),
        F.expr("double(min(magnitude)) AS least"),
        F.expr("double(max(magnitude)) AS greatest"),
        F.expr("sum(double(magnitude) * events) AS total"),
        F.expr("sum(pow(magnitude, 2) * events) AS squares"),
        F.expr("try_divide(sum(km), sum(n)) AS mean_depth"),
        *(
            percentile("magnitude", percent).alias(name)
            for name, percent in quantiles.items()
        ),
    )
    place_counts = with_scale.groupBy("mag_type").agg(
        cardinality("place").alias("distinct_places")
    )
    rank = "row_number() OVER (ORDER BY events DESC, mag_type) AS type_rank"
    other_events = f"sum(if(type_rank > {size}, events, 0)) OVER () AS other_events"
    measures = [
        *stats_from_totals("magnitude", "magnitudes"),
        *quantiles,
        "mean_depth",
        "distinct_places",
    ]
    # Both sides are already partitioned by mag_type, so a sort-merge join adds no extra stage.
    ranked = scale_stats.join(place_counts.hint("merge"), "mag_type").selectExpr(
        "*", rank
    )
    return ranked.selectExpr(
        "type_rank", "mag_type", "events", other_events, *measures
    ).filter(f"type_rank <= {size}")


def by_depth(events: DataFrame) -> DataFrame:
    """Aggregate magnitudes and tsunami flags per named depth range, excluding events above sea level."""
    measures = [
        F.avg("magnitude").alias("mean_magnitude"),
        F.max("magnitude").cast("double").alias("max_magnitude"),
        F.count_if(has_tsunami_flag()).alias("tsunami_events"),
    ]
    return range_buckets(
        events, "depth", DEPTH_RANGES, measures, counts=["tsunami_events"]
    )
