"""Live collector that converts incoming feed pages into keyed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.operators.rows import filter_term, filter_range
from tremorlake.schema import FEED_PAGE_SCHEMA
from tremorlake.sources import feed, messages
from tremorlake.sources.tables import stream_parquet
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    append_writer,
    run,
)

LIVE_MIN_MAGNITUDE = 1.0


def follow_feed(
    spark: SparkSession,
    pages_path: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Publish each live-page event that meets the minimum magnitude once, however late it arrives.

    Messages are written to `target`/messages; invalid pages and rejected features to `target`/rejects.
    """
    run(build_writers(spark, pages_path, target, progress, pace), pace)


def build_writers(
    spark: SparkSession,
    pages_path: str,
    target: str,
    progress: str,
    pace: TriggerConfig,
) -> dict[str, DataStreamWriter]:
    """Build the `follow_feed` writers, keyed by checkpoint path, so they can run alongside other streams."""
    raw_pages = stream_parquet(
        spark, pages_path, FEED_PAGE_SCHEMA, ["page_id"], pace.files_per_batch
    )
    parsed_df = feed.parse_pages(filter_term(raw_pages, "phase", "live"))
    messages_df = messages.encode(
        filter_range(
            feed.accepted_features(parsed_df), "magnitude", LIVE_MIN_MAGNITUDE
        ),
        *feed.ORIGIN_COLUMNS,
    )
    outputs = {"messages": messages_df, "rejects": feed.rejected(parsed_df)}
    return {
        f"{progress}/{name}": append_writer(df, f"{target}/{name}")
        for name, df in outputs.items()
    }


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read the messages published by `follow_feed`."""
    return spark.read.schema(messages.PUBLISHED).parquet(f"{target}/messages")


def stream_published(
    spark: SparkSession, target: str, pace: TriggerConfig = AVAILABLE_NOW_TRIGGER
) -> DataFrame:
    """Stream the messages published by `follow_feed`."""
    return stream_parquet(
        spark,
        f"{target}/messages",
        messages.PUBLISHED,
        feed.ORIGIN_COLUMNS,
        pace.files_per_batch,
    )
