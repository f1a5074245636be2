"""Sessionize each region's events into bursts with no gap longer than one hour.

Spark's session windows would require a watermark and would hold all ids of a busy region's burst in
one state row. Instead, sightings (an id seen in a region and hour) are aggregated into hourly buckets,
within which no gap can exceed the limit, and the buckets are sessionized. Each sighting also tracks its
predecessor: the previous hour in which its id appeared in the region. A burst's distinct id count is
then the number of sightings with no predecessor in that burst. This count is additive, so it stays
correct when a late event merges two bursts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.events import region
from tremorlake.operators.rows import lookup_filter, drop_nulls
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import messages
from tremorlake.sources.store import Draft, Table, Version
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    versioned_writer,
    run,
)

SIGHTINGS = Table(
    "sightings", "region string, id string, hour timestamp", sort_by=["id"]
)
HOURS = Table(
    "hours",
    "region string, hour timestamp, seen_before timestamp, ids bigint, "
    "first_time timestamp, last_time timestamp, max_magnitude float",
    key=["region", "hour"],
)

# Single-event sessions are stored too, since a later event can extend them into a burst.
BURSTS = Table(
    "bursts",
    "region string, burst_start timestamp, burst_end timestamp, events bigint, max_magnitude float",
    key=["region", "burst_start"],
)


def detect_bursts(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Maintain `BURSTS` at `target`. Each revision of an event is counted at its own time and place."""
    deliveries = messages.stream_topic(spark, topic, pace.files_per_batch)
    events = drop_nulls(
        messages.events_with_arrival(deliveries, ["magnitude", "place", "time"]), "time"
    )
    sightings = events.select(
        region().alias("region"),
        "id",
        utc.hour_start("time").alias("hour"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.col("magnitude").alias("max_magnitude"),
    )
    run({progress: versioned_writer(sightings, _add_sightings, target)}, pace)


def read_bursts(version: Version, min_events: int = 2) -> DataFrame:
    """Read bursts with at least `min_events` distinct events, including ongoing bursts."""
    return version.read(BURSTS).filter(F.col("events") >= min_events)


def _min_max_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("max_magnitude").alias("max_magnitude"),
    ]


def _add_sightings(draft: Draft, batch: DataFrame) -> None:
    with cached(
        batch.groupBy("region", "id", "hour").agg(*_min_max_aggregates())
    ) as incoming_df:
        existing_df = (
            draft.read(SIGHTINGS)
            .filter(lookup_filter(incoming_df, "id"))
            .join(incoming_df, ["region", "id"], "left_semi")
        )
        with cached(_relink_predecessors(incoming_df, existing_df)) as linked_df:
            run_concurrently(
                draft.spark,
                lambda: draft.update(SIGHTINGS, linked_df.filter("NOT known")),
                lambda: _recompute_bursts(draft, _update_hours(draft, linked_df)),
            )


def _relink_predecessors(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming sightings and existing ones whose predecessor changed, with old and new predecessors."""
    preceding_window = (
        Window.partitionBy("region", "id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incoming_df.withColumn("known", F.lit(False))
        .unionByName(
            existing_df.withColumn("known", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("region", "id", "hour")
        .agg(*_min_max_aggregates(), F.bool_or("known").alias("known"))
        .withColumn("before_now", F.max("hour").over(preceding_window))
        .withColumn(
            "before_then",
            F.max(F.when(F.col("known"), F.col("hour"))).over(preceding_window),
        )
        .filter("first_time IS NOT NULL OR before_now IS DISTINCT FROM before_then")
    )


def _update_hours(draft: Draft, linked_df: DataFrame) -> DataFrame:
    """Move each sighting's count from its old predecessor to its new one and return the upserted hourly rows."""
    deltas = linked_df.selectExpr(
        "region",
        "hour",
        "stack(2, before_now, 1L, before_then, -bigint(known)) AS (seen_before, ids)",
        "first_time",
        "last_time",
        "max_magnitude",
    ).filter("ids != 0")
    existing_df = draft.read(HOURS).join(
        linked_df.select(*HOURS.key).distinct(), list(HOURS.key), "left_semi"
    )
    grouped = existing_df.unionByName(deltas).groupBy("region", "hour", "seen_before")
    return draft.update(
        HOURS, grouped.agg(F.sum("ids").alias("ids"), *_min_max_aggregates())
    )


def _recompute_bursts(draft: Draft, updated_hours: DataFrame) -> None:
    """Re-sessionize each region from the first to the last burst that the updated hours can affect."""
    updated_ranges = _region_time_ranges(
        updated_hours.selectExpr("region", "hour AS since", "hour AS until")
    )
    affected_bursts = (
        draft.read(BURSTS)
        .join(updated_ranges, "region")
        .filter(
            "burst_end >= since - INTERVAL 1 HOUR AND burst_start < until + INTERVAL 2 HOURS"
        )
    )
    recompute_ranges = _region_time_ranges(
        updated_ranges.union(
            affected_bursts.select("region", utc.hour_start("burst_start"), "burst_end")
        )
    )
    hours = (
        draft.read(HOURS)
        .join(recompute_ranges, "region")
        .filter("hour BETWEEN since AND until")
    )
    draft.update(BURSTS, _sessionize_bursts(hours), clear=affected_bursts)


def _region_time_ranges(periods: DataFrame) -> DataFrame:
    return periods.groupBy("region").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )


def _sessionize_bursts(hours: DataFrame) -> DataFrame:
    # Rows that only adjust counts for existing sightings have null times, so sort them last within their hour.
    region_window = Window.partitionBy("region").orderBy(
        "hour", F.asc_nulls_last("first_time")
    )
    previous_event_time = F.max("last_time").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = F.col("first_time") <= previous_event_time + F.expr(
        "INTERVAL 1 HOUR"
    )
    is_first_in_burst = F.isnull("seen_before") | (
        F.col("seen_before") < utc.hour_start("burst_start")
    )
    return (
        hours.withColumn(
            "opening", F.when(continues_burst, None).otherwise(F.col("first_time"))
        )
        .withColumn("burst_start", F.max("opening").over(region_window))
        .groupBy("region", "burst_start")
        .agg(
            F.max("last_time").alias("burst_end"),
            F.sum(F.when(is_first_in_burst, F.col("ids"))).alias("events"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
    )
