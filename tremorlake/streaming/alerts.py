"""Streaming alerts on incoming events.

Both jobs keep one small aggregate per key in Spark's state store. These are min/max aggregates over
topic position or magnitude, so duplicate and out-of-order messages do not affect the result. There is
no watermark because arbitrarily late messages are accepted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.events import severity
from tremorlake.operators.rows import drop_nulls
from tremorlake.search import saved
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.requests import TEXT_FIELDS
from tremorlake.session import cached
from tremorlake.sources import messages
from tremorlake.sources.store import Draft, Table
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    versioned_writer,
    run,
)

SEARCH_ALERTS = Table(
    "search_alerts",
    "search_id bigint, id string, msg_partition int, msg_offset bigint, magnitude float, place string",
    key=["search_id", "id"],
)
SEVERITY_CHANGES = Table(
    "severity_changes",
    "id string, first_magnitude float, first_severity string, last_magnitude float, last_severity string, "
    "peak_magnitude float, direction string",
    key=["id"],
)


def alert_saved_searches(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    *,
    searches: DataFrame,
    analyzer: WordAnalyzer,
) -> None:
    """Maintain one alert per saved search and event, based on the first matching message."""
    deliveries = messages.stream_topic(spark, topic, pace.files_per_batch)
    events = messages.events_with_arrival(deliveries, ["magnitude", *TEXT_FIELDS])
    first_match = F.min_by(
        F.struct(*messages.POSITION, "magnitude", "place"), "arrival"
    )
    alerts = (
        saved.matches(
            saved.with_searched_terms(events, searches, analyzer), searches, analyzer
        )
        .groupBy("search_id", "id")
        .agg(first_match.alias("first"))
        .select("search_id", "id", "first.*")
    )
    run(
        {
            progress: versioned_writer(
                alerts, lambda draft, batch: draft.update(SEARCH_ALERTS, batch), target
            )
        },
        pace,
    )


def track_severity_changes(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Maintain a table of events whose latest severity differs from their first reported severity."""
    deliveries = messages.stream_topic(spark, topic, pace.files_per_batch)
    events = messages.events_with_arrival(deliveries, ["magnitude"])
    histories = (
        drop_nulls(events, "magnitude")
        .groupBy("id")
        .agg(
            F.min_by("magnitude", "arrival").alias("first_magnitude"),
            F.max_by("magnitude", "arrival").alias("last_magnitude"),
            F.max("magnitude").alias("peak_magnitude"),
            F.min("magnitude").alias("least_magnitude"),
        )
    )
    # Events whose severity never changed were never stored, so they need no upsert or tombstone.
    changed_df = histories.filter(
        severity("least_magnitude") != severity("peak_magnitude")
    )
    run(
        {progress: versioned_writer(changed_df, _update_severity_changes, target)}, pace
    )


def _update_severity_changes(draft: Draft, histories: DataFrame) -> None:
    with cached(histories):
        severity_df = histories.withColumns(
            {
                "first_severity": severity("first_magnitude"),
                "last_severity": severity("last_magnitude"),
                "direction": F.expr(
                    "if(last_magnitude > first_magnitude, 'up', 'down')"
                ),
            }
        )
        draft.update(
            SEVERITY_CHANGES,
            severity_df.filter("first_severity != last_severity"),
            clear=histories,
        )
