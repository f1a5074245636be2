"""Utilities for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.session import setting
from tremorlake.sources.store import Draft, next_version
from tremorlake.sources.tables import MAX_FILES_PER_BATCH

# Streaming state grows with the number of IDs, so store it on disk regardless of session config.
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run indefinitely at `every_seconds` intervals or, if unset, process available data and stop."""

    every_seconds: int | None = None
    files_per_batch: int = MAX_FILES_PER_BATCH


AVAILABLE_NOW_TRIGGER = TriggerConfig()
POLL_TRIGGER = TriggerConfig(every_seconds=60)


def run(writers: Mapping[str, DataStreamWriter], trigger_config: TriggerConfig) -> None:
    """Run writers, keyed by checkpoint location, until all queries terminate. Stop all queries if one fails."""
    trigger = (
        {"processingTime": f"{trigger_config.every_seconds} seconds"}
        if trigger_config.every_seconds
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for checkpoint_path, writer in writers.items():
            with setting(
                SparkSession.active(),
                "spark.sql.streaming.stateStore.providerClass",
                STATE_STORE_PROVIDER,
            ):
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def append_writer(stream_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet directory exactly once, even across restarts."""
    return stream_df.writeStream.format("parquet").option("path", output_path)


def versioned_writer(
    stream_df: DataFrame, apply_batch: Callable[[Draft, DataFrame], object], target: str
) -> DataStreamWriter:
    """Return a writer that publishes a new version of `target` for each micro-batch of new or updated rows.

    The last micro-batch may be replayed after a restart, so `apply_batch` must be idempotent.
    """

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with next_version(batch_df.sparkSession, target) as draft:
            apply_batch(draft, batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
