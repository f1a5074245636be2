"""End-to-end collector that publishes historical and live responses to one ordered topic for all consumers.

Under the target directory, `topic` holds messages and `rejects` holds invalid records, each with one
subdirectory per batch. Batch directories are committed atomically and never rewritten, so offsets are stable.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.jobs.backfill import Backfill
from tremorlake.operators.series import running_sums
from tremorlake.schema import FEED_PAGE_SCHEMA, MESSAGE_SCHEMA
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import feed, messages
from tremorlake.sources.files import Location
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.tables import stream_parquet
from tremorlake.streaming.collector import LIVE_MIN_MAGNITUDE
from tremorlake.streaming.runner import AVAILABLE_NOW_TRIGGER, TriggerConfig, run

PARTITIONS = 16

# Each batch has a reserved offset range, so it does not depend on the previous batch's last offset.
OFFSETS_PER_BATCH = 2**38

SENT = f"{MESSAGE_SCHEMA}, page_id bigint, feature_no int"


def publish_feed(
    spark: SparkSession,
    pages: str | None,
    target: str,
    plan: Backfill,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    answers: str | None = None,
    kafka: str | None = None,
) -> None:
    """Publish from a Parquet table (`pages`), a directory of raw .geojson live poll responses (`answers`), or both.

    If `kafka` is set to a kafka:// URI, each batch is also sent there with at-least-once delivery.
    """
    broker = kafka and KafkaTopic.at(kafka)
    if not (pages or answers) or (kafka and not broker):
        raise ValueError(
            "The collector needs pages or answers, and takes only a kafka:// location as a broker"
        )
    streams = (
        [
            stream_parquet(
                spark, pages, FEED_PAGE_SCHEMA, ["page_id"], pace.files_per_batch
            )
        ]
        if pages
        else []
    )
    streams += (
        [feed.stream_responses(spark, answers, pace.files_per_batch)] if answers else []
    )
    for output in ("topic", "rejects"):
        Location(spark, f"{target}/{output}").create_folder()
    writer = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(
        partial(_publish, target, plan, broker)
    )
    run({f"{target}/progress": writer}, pace)


def read_sent(spark: SparkSession, target: str) -> DataFrame:
    """Read the published messages with their source page id and feature number."""
    return spark.read.schema(SENT).parquet(f"{target}/topic", recursiveFileLookup=True)


def is_publishable(plan: Backfill) -> Column:
    """Return a predicate for whether an accepted feature passes the filter for its phase (live or history)."""
    passes_live_filter = (F.col("phase") == "live") & (
        F.col("magnitude") >= LIVE_MIN_MAGNITUDE
    )
    return (
        passes_live_filter | (F.col("phase") == "history") & plan.takes_event()
    ).eqNullSafe(True)


def _publish(
    target: str, plan: Backfill, broker: KafkaTopic | None, pages: DataFrame, batch: int
) -> None:
    spark = pages.sparkSession

    def write_batch(output: str, df: DataFrame) -> None:
        batch_dir = Location(spark, f"{target}/{output}/batch-{batch:010d}")
        staging_path = f"{target}/pending/{uuid.uuid4()}"
        if not batch_dir.exists():
            df.write.parquet(staging_path)
            batch_dir.create_from(Location(spark, staging_path))

    with cached(feed.parse_pages(pages)) as parsed_df:
        messages_df = _assign_offsets(
            feed.accepted_features(parsed_df.filter(is_publishable(plan))),
            batch * OFFSETS_PER_BATCH,
        )
        run_concurrently(
            spark,
            partial(write_batch, "topic", messages_df),
            partial(write_batch, "rejects", feed.rejected(parsed_df)),
        )
        if broker:
            broker.send(
                messages_df.repartition("msg_partition").sortWithinPartitions(
                    "msg_offset"
                )
            )


def _assign_offsets(events: DataFrame, first_offset: int) -> DataFrame:
    """Encode events as messages with offsets increasing in source order. Only pages are sorted, not events."""
    pages = events.groupBy("fetched_at", "page_id").agg(
        F.max("feature_no").alias("features")
    )
    cumulative_counts = running_sums(
        pages,
        ["fetched_at", "page_id"],
        utc.hour_start("fetched_at"),
        {"up_to": F.col("features")},
    )
    joined_df = events.join(
        cumulative_counts.selectExpr("page_id", "up_to - features AS earlier"),
        "page_id",
    )
    offset = F.col("earlier") + F.col("feature_no") + first_offset
    partition_key = F.when(F.col("id") == "", offset).otherwise(F.xxhash64("id"))
    position_cols = F.pmod(partition_key, F.lit(PARTITIONS)).cast("int").alias(
        "msg_partition"
    ), offset.alias("msg_offset")
    return messages.encode(
        joined_df,
        *position_cols,
        F.col("fetched_at").alias("sent_at"),
        "page_id",
        "feature_no",
    )
