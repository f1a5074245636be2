"""Per-region analyses.

Events can be heavily skewed towards one region, so every report pre-aggregates them to
counts per region and week, date or value before applying window functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.events import region, strongest_id
from tremorlake.functions.measures import pearson
from tremorlake.operators.buckets import date_histogram, summarise
from tremorlake.operators.quantiles import lower_median, value_counts
from tremorlake.operators.rows import drop_nulls
from tremorlake.operators.series import lagged_average, running_total, trailing_average


def weekly_trend(events: DataFrame) -> DataFrame:
    """Return each region's weekly series, from its first week to its last, with moving averages and a running total."""
    keys = ["region"]
    mean = F.avg("magnitude").alias("mean_magnitude")
    return date_histogram(
        _events_with_magnitude(events), "time", "week", "week_start", [mean], by=keys
    ).withColumns(
        {
            "moving_events": trailing_average("events", "week_start", by=keys),
            "moving_magnitude": lagged_average("mean_magnitude", "week_start", by=keys),
            "running_total": running_total("events", "week_start", by=keys),
        }
    )


def profile(events: DataFrame) -> DataFrame:
    """Each region's median magnitude, depth correlation, usual scale and strongest event."""
    with_magnitude = _events_with_magnitude(events)
    measures = [
        F.round(pearson("magnitude", "depth"), 4).alias("pearson"),
        strongest_id().alias("strongest_id"),
        F.max("magnitude").alias("strongest_magnitude"),
    ]
    type_events = F.sum("events").over(Window.partitionBy("region", "mag_type"))
    median_and_mode = (
        value_counts(with_magnitude, "magnitude", ["region"], split_by=["mag_type"])
        .withColumn("type_events", type_events)
        .groupBy("region")
        .agg(
            lower_median("magnitude").alias("median_magnitude"),
            F.expr(
                "min_by(mag_type, (-type_events, mag_type)) FILTER (WHERE mag_type != '') AS usual_type"
            ),
        )
    )
    return (
        summarise(with_magnitude, ["region"], measures)
        .join(median_and_mode, "region", "left")
        .select(
            "region",
            "events",
            "median_magnitude",
            "pearson",
            "usual_type",
            "strongest_id",
            "strongest_magnitude",
        )
    )


def activity_spikes(
    events: DataFrame, lookback_days: int = 30, factor: int = 5, min_events: int = 3
) -> DataFrame:
    """Find dates when a region's event count is at least `factor` times its daily mean over the prior `lookback_days`.

    The catalog's first `lookback_days` dates are excluded because their lookback window is incomplete.
    """
    dated_events = drop_nulls(_events_with_magnitude(events), "time")
    max_magnitude = F.max("magnitude").alias("max_magnitude")
    daily = summarise(
        dated_events, ["region", utc.day("time").alias("event_date")], [max_magnitude]
    )
    lookback_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    first_report_date = dated_events.agg(
        F.date_add(utc.day(F.min("time")), lookback_days)
    ).scalar()
    return (
        daily.withColumn(
            "prior_events", F.coalesce(F.sum("events").over(lookback_window), F.lit(0))
        )
        .filter(F.col("events") >= min_events)
        .filter(F.col("events") * lookback_days >= F.col("prior_events") * factor)
        .filter(F.col("event_date") >= first_report_date)
        .select("region", "event_date", "events", "prior_events", "max_magnitude")
    )


def _events_with_magnitude(events: DataFrame) -> DataFrame:
    return drop_nulls(events, "magnitude").withColumn("region", region())
