"""Hourly topic metrics: throughput, invalid messages and ingest lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import messages
from tremorlake.sources.store import Draft, Table
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    POLL_TRIGGER,
    TriggerConfig,
    versioned_writer,
    run,
)

# A message is late if it was sent more than one poll interval after its event time.
LATE_THRESHOLD_MICROS = POLL_TRIGGER.every_seconds * utc.MICROS_PER_SECOND

# Messages can be redelivered at any time, so every processed offset is tracked in a bitmap for deduplication.
SEEN_OFFSETS = Table(
    "seen_offsets",
    "msg_partition int, word bigint, bits bigint",
    key=["msg_partition", "word"],
    sort_by=["word"],
)

# Lags are summed as integer microseconds, so the mean does not depend on batch boundaries.
HOURS = Table(
    "hours",
    "hour_start timestamp, messages bigint, invalid bigint, late bigint, lags bigint, "
    "total_lag decimal(38, 0), max_lag bigint",
    key=["hour_start"],
)


def monitor_ingest_lag(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Maintain the hourly metrics table at `target`, counting each message exactly once."""
    deliveries = messages.decode(
        messages.stream_topic(spark, topic, pace.files_per_batch), ["time"]
    ).select(
        "msg_partition",
        F.expr("msg_offset >> 6 AS word"),
        F.expr("1L << int(msg_offset & 63) AS bit"),
        utc.hour_start("sent_at").alias("hour_start"),
        F.expr("reject_reason IS NOT NULL AS invalid"),
        F.expr(
            "if(reject_reason IS NULL, unix_micros(sent_at) - unix_micros(time), NULL) AS lag"
        ),
    )
    run({progress: versioned_writer(deliveries, _count_new_messages, target)}, pace)


def with_lag_seconds(hourly_metrics: DataFrame) -> DataFrame:
    """Return `HOURS` rows with their mean and maximum lag in seconds."""
    return hourly_metrics.selectExpr(
        "hour_start",
        "messages",
        "invalid",
        "late",
        f"try_divide(double(total_lag), lags) / {utc.MICROS_PER_SECOND} AS mean_lag_seconds",
        f"max_lag / {utc.MICROS_PER_SECOND} AS max_lag_seconds",
    )


def _count_new_messages(draft: Draft, deliveries: DataFrame) -> None:
    bitmap_key = list(SEEN_OFFSETS.key)
    with cached(deliveries.distinct()) as batch:
        seen_offsets = draft.read(SEEN_OFFSETS).filter(
            F.col("word") >= batch.agg(F.min("word")).scalar()
        )
        new_messages = (
            batch.join(
                seen_offsets.join(batch, bitmap_key, "left_semi"), bitmap_key, "left"
            )
            .fillna(0, "bits")
            .filter("bits & bit = 0")
        )
        run_concurrently(
            draft.spark,
            lambda: draft.update(
                SEEN_OFFSETS,
                new_messages.groupBy(bitmap_key).agg(
                    F.expr("bit_or(bits | bit) AS bits")
                ),
            ),
            lambda: draft.update(
                HOURS, _merge_hourly_counts(draft.read(HOURS), new_messages)
            ),
        )


def _merge_hourly_counts(
    hourly_metrics: DataFrame, new_messages: DataFrame
) -> DataFrame:
    """Merge new messages into the hourly metrics and return only the affected hours."""
    increments = new_messages.selectExpr(
        "hour_start",
        "1L AS messages",
        "bigint(invalid) AS invalid",
        f"if(lag > {LATE_THRESHOLD_MICROS}, 1L, 0L) AS late",
        "bigint(lag IS NOT NULL) AS lags",
        "CAST(lag AS decimal(38, 0)) AS total_lag",
        "lag AS max_lag",
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("messages", "invalid", "late", "lags", "total_lag")
    )
    affected_hours = hourly_metrics.join(
        increments.select("hour_start").distinct(), "hour_start", "left_semi"
    )
    return (
        affected_hours.unionByName(increments)
        .groupBy("hour_start")
        .agg(*sums, F.max("max_lag").alias("max_lag"))
    )
