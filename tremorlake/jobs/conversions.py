"""Jobs that convert data between pipeline stages and quarantine invalid records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.numbers import floor_div
from tremorlake.operators.series import running_sums
from tremorlake.schema import EVENT_SCHEMA
from tremorlake.sources import catalog, exports, feed, messages
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.results import export_result
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table, Version, next_version, publish
from tremorlake.sources.tables import repartition_if_needed

log = logging.getLogger(__name__)

FEATURES = Table(
    "features", f"page_id bigint, feature_no int, {EVENT_SCHEMA}, reject_reason string"
)
DECODED = Table(
    "events", f"msg_partition int, msg_offset bigint, sent_at timestamp, {EVENT_SCHEMA}"
)
ENCODED = Table("messages", "msg_key binary, msg_value binary")
EXPORTED = Table("documents", f"file_id bigint, doc_no int, {EVENT_SCHEMA}")

SAMPLED_FIELDS = ("id", "magnitude", "place", "time")


def unpack_feed(spark: SparkSession, pages: str, target: str) -> Version:
    """Write all features to `FEATURES`, and rejected features and invalid pages to `FEED_REJECTS`."""
    parsed = materialized(feed.parse_pages(feed.read_pages(spark, pages)))
    features = parsed.filter("feature_no IS NOT NULL")
    return publish(
        target, {FEATURES: features, feed.FEED_REJECTS: feed.rejected(parsed)}
    )


def decode_topic(spark: SparkSession, topic: str, target: str) -> Version:
    """Write valid messages to `DECODED` and invalid ones to `MESSAGE_REJECTS`, deduplicating both."""
    decoded = materialized(messages.decode(messages.read_topic(spark, topic)))
    tables = {
        DECODED: messages.filter_valid(decoded),
        messages.MESSAGE_REJECTS: messages.invalid(decoded),
    }
    return publish(target, {table: df.distinct() for table, df in tables.items()})


def encode_catalog(spark: SparkSession, source: str, target: str) -> None:
    """Publish each catalog event as a keyed message, to Kafka if `target` is a topic and to `ENCODED` otherwise."""
    encoded = messages.encode(
        repartition_if_needed(catalog.read_documents(spark, source), "id")
    )
    if topic := KafkaTopic.at(target):
        topic.send(encoded)
    else:
        publish(target, {ENCODED: encoded})


def unpack_export(spark: SparkSession, export: str, target: str) -> Version:
    """Write the documents from all export files to `EXPORTED`, and rejected records to `EXPORT_REJECTS`."""
    parsed = materialized(
        exports.parse_export_files(exports.read_export_files(spark, export))
    )
    return publish(
        target,
        {
            EXPORTED: exports.documents(parsed),
            exports.EXPORT_REJECTS: exports.rejected(parsed),
        },
    )


def sample_topic(
    spark: SparkSession,
    topic: str,
    target: str,
    every: int = 100,
    offsets_per_block: int = messages.OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Number all messages by offset and partition, and save every Nth as JSON, where N is `every`.

    Only message positions are numbered, and only the sampled messages are decoded. The message count
    is logged and recorded in the published version's `notes`.
    """
    raw_messages = messages.read_topic(spark, topic)
    positions = materialized(raw_messages.select(*messages.POSITION).distinct())
    with next_version(spark, target) as draft:
        offset_block = floor_div(F.col("msg_offset"), offsets_per_block)
        numbered = running_sums(
            positions,
            ["msg_offset", "msg_partition"],
            offset_block,
            {"message_no": F.lit(1)},
        )
        sampled_messages = raw_messages.join(
            numbered.filter(F.col("message_no") % every == 0), list(messages.POSITION)
        )
        field_exprs = (
            f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in SAMPLED_FIELDS
        )
        sample = messages.decode(sampled_messages, SAMPLED_FIELDS).selectExpr(
            "message_no", *messages.POSITION, *field_exprs
        )
        saved = export_result(draft, "sample", sample.dropDuplicates(["message_no"]))
        draft.notes["messages"] = positions.count()
    log.info("Consumed %d messages", draft.notes["messages"])
    return saved
