"""The event topic: JSON values keyed by id.

A topic location is a Parquet file or directory of messages, or kafka://host:port/name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions.numbers import floor_div
from tremorlake.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from tremorlake.sources.json_text import (
    event_json,
    raw_event_schema,
    typed_field,
    with_parsed_json,
)
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.store import Table
from tremorlake.sources.tables import (
    MAX_FILES_PER_BATCH,
    repartition_if_needed,
    stream_parquet,
)

# A message's unique key: rows with the same partition and offset are duplicate deliveries.
POSITION = ("msg_partition", "msg_offset")

# Size of the offset range, across all partitions, that one task sorts when a job needs ordered messages.
OFFSETS_PER_BLOCK = 65_536

# A message published from the feed has no partition or offset yet; it carries its origin columns instead.
PUBLISHED = "msg_key binary, msg_value binary, fetched_at timestamp, page_id bigint, feature_no int"

MESSAGE_REJECTS = Table(
    "message_rejects", f"{MESSAGE_SCHEMA}, reject_reason string", key=POSITION
)


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the topic."""
    if topic := KafkaTopic.at(location):
        return topic.load(spark.read)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        location, recursiveFileLookup=True
    )
    return _with_checked_position(repartition_if_needed(messages, *POSITION))


def stream_topic(
    spark: SparkSession, location: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the topic from its earliest message."""
    if topic := KafkaTopic.at(location):
        return topic.load(spark.readStream)
    return _with_checked_position(
        stream_parquet(spark, location, MESSAGE_SCHEMA, POSITION, files_per_batch)
    )


def encode(events: DataFrame, *keep: Column | str) -> DataFrame:
    """Serialize events to UTF-8 `msg_key` and `msg_value`, plus the `keep` columns. An empty id gives a null key."""
    key = F.nullif(F.col("id"), F.lit(""))
    return events.select(
        key.cast("binary").alias("msg_key"),
        event_json().cast("binary").alias("msg_value"),
        *keep,
    )


def decode(messages: DataFrame, fields: Collection[str] = EVENT_FIELDS) -> DataFrame:
    """Add the id, other event fields and a `reject_reason`, which is null for a valid message.

    A valid message is one complete UTF-8 JSON object whose id is a non-empty string. Only the requested
    fields are parsed, which drops transport metadata such as '@version' and 'event'. Catalyst cannot
    prune fields here, so requesting fewer is faster. Only invalid messages keep their `msg_value`.
    """
    text = F.col("msg_value").cast("string")
    selected_fields = [name for name in EVENT_FIELDS if name == "id" or name in fields]
    parsed_df = with_parsed_json(
        messages, "raw", F.try_validate_utf8(text), raw_event_schema(selected_fields)
    )
    reject_reason_expr = """CASE WHEN msg_value IS NULL THEN 'no_value'
                     WHEN raw IS NULL THEN if(is_valid_utf8(string(msg_value)), 'not_an_object', 'not_utf8')
                     WHEN coalesce(id, '') = '' THEN 'no_id' END"""
    return (
        parsed_df.select("*", *(typed_field("raw", name) for name in selected_fields))
        .withColumn("reject_reason", F.expr(reject_reason_expr))
        .withColumn("msg_value", F.expr("if(reject_reason IS NULL, NULL, msg_value)"))
        .drop("raw")
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid messages without their raw key and value."""
    return decoded.filter("reject_reason IS NULL").drop(
        "msg_key", "msg_value", "reject_reason"
    )


def invalid(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their original bytes and reject reason."""
    return decoded.filter("reject_reason IS NOT NULL").drop(*EVENT_FIELDS)


def with_arrival(messages: DataFrame) -> DataFrame:
    """Add the `arrival` sort key from the offset and partition or, for published features, the origin columns."""
    if "msg_offset" in messages.columns:
        arrival_fields = (
            "msg_offset AS position, bigint(msg_partition) AS source, 0 AS item"
        )
    else:
        arrival_fields = (
            "unix_micros(fetched_at) AS position, page_id AS source, feature_no AS item"
        )
    return messages.withColumn("arrival", F.expr(f"struct({arrival_fields})"))


def with_arrival_no(messages: DataFrame) -> DataFrame:
    """Add `arrival_no`, the row number per key by offset. Computed in offset blocks to limit hot-key skew."""
    with_block_df = messages.withColumn(
        "_block", floor_div(F.col("msg_offset"), OFFSETS_PER_BLOCK)
    )
    block_keys = ["msg_key", "_block"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("msg_key").orderBy("_block")
    ) - F.col("count")
    preceding_counts_df = (
        with_block_df.groupBy(block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("arrival_no"))
    )
    arrival_no = F.col("arrival_no") + F.row_number().over(
        Window.partitionBy(block_keys).orderBy("msg_offset")
    )
    return (
        with_block_df.join(preceding_counts_df, block_keys, "left")
        .withColumn("arrival_no", arrival_no)
        .drop("_block")
    )


def events_with_arrival(
    messages: DataFrame, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode the valid messages into events and add `arrival`."""
    return with_arrival(filter_valid(decode(messages, fields)))


def _with_checked_position(messages: DataFrame) -> DataFrame:
    """Fail on a null partition or offset, which would make distinct messages look like duplicates."""
    missing_position_error = F.raise_error(
        "This is no topic: a message lacks its partition or offset"
    )
    return messages.withColumns(
        {name: F.coalesce(name, missing_position_error) for name in POSITION}
    )
