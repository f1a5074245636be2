"""Incrementally refresh the catalog's derived tables from a batch of messages."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.latest import latest_per_key
from tremorlake.reports.analyses import build_daily_report
from tremorlake.search.index import TextIndex
from tremorlake.sources import catalog, messages
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Draft, Table, next_version
from tremorlake.streaming.rollups import DAILY_MAGNITUDE_ROLLUP

DAILY_REPORT = Table(
    "daily_report",
    "event_date date, events bigint, mean_magnitude double, max_magnitude float, moving_events double",
)


def refresh_index(index: TextIndex, topic: str) -> None:
    """Index the latest valid message per id in the topic, unless a newer one is already indexed."""
    events = messages.events_with_arrival(
        messages.read_topic(index.spark, topic), index.fields
    )
    index.refresh(
        materialized(
            latest_per_key(
                events.select("id", *index.fields, "arrival"), "id", "arrival"
            )
        )
    )


def store_daily_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write and return a catalog's daily report, saving the rollup state needed for incremental refreshes."""
    with next_version(spark, target) as draft:
        DAILY_MAGNITUDE_ROLLUP.start(draft, catalog.read_documents(spark, source))
        return _update_moving_averages(draft)


def refresh_daily_report(spark: SparkSession, topic: str, target: str) -> DataFrame:
    """Apply late events and revisions to the stored daily report, and return it."""
    with next_version(spark, target) as draft:
        DAILY_MAGNITUDE_ROLLUP.apply(
            draft,
            messages.events_with_arrival(
                messages.read_topic(spark, topic), DAILY_MAGNITUDE_ROLLUP.fields
            ),
        )
        return _update_moving_averages(draft)


def _update_moving_averages(draft: Draft) -> DataFrame:
    """Rewrite the full report (one row per date), since a change to one date affects nearby moving averages."""
    return draft.replace(
        DAILY_REPORT, build_daily_report(draft.read(DAILY_MAGNITUDE_ROLLUP.totals))
    )
