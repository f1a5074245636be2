"""Queries that ingest events into the catalog from the feed, topic and export files, and export the catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs import catalogs, conversions, reconciliation
from tremorlake.jobs.backfill import Backfill, publish_history
from tremorlake.plans import _inputs as inputs
from tremorlake.reports import audits, revisions
from tremorlake.sources import catalog, exports, feed, messages
from tremorlake.sources.scratch import materialized, work_folder
from tremorlake.sources.store import load_current_version, next_version, publish
from tremorlake.streaming import collector, indexer, publisher

# The cutover date from historical backfill to live polling.
HISTORY_PLAN = Backfill(as_of=date(2024, 12, 1))

PENDING_BATCHES = 3


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every GeoJSON feature from the valid feed pages, with its rejection reason, if any."""
    version = conversions.unpack_feed(
        spark, inputs.pages_path(data_dir), work_folder(spark, "features")
    )
    return version.read(conversions.FEATURES).select(
        "page_id", "feature_no", "id", "reject_reason"
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted features into events, applying defaults only for missing keys."""
    return feed.accepted_features(
        feed.parse_pages(feed.read_pages(spark, inputs.pages_path(data_dir)))
    ).drop("fetched_at")


def sliced_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twelve 30-day slices and count the messages published per slice."""
    return publish_history(
        spark, inputs.pages_path(data_dir), work_folder(spark, "history"), HISTORY_PLAN
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events from the live feed pages with a streaming query, then decode the published messages."""
    work_dir = work_folder(spark, "collector")
    collector.follow_feed(
        spark, inputs.pages_path(data_dir), work_dir, f"{work_dir}/progress"
    )
    decoded_df = messages.decode(
        collector.read_published(spark, work_dir), ["magnitude", "place", "time"]
    )
    return decoded_df.selectExpr(
        "page_id",
        "feature_no",
        "string(msg_key) AS msg_key",
        "magnitude",
        "place",
        "time",
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the catalog to keyed JSON messages and return their keys and values as strings."""
    output_dir = work_folder(spark, "encoded")
    conversions.encode_catalog(spark, inputs.catalog_path(data_dir), output_dir)
    encoded_df = load_current_version(spark, output_dir).read(conversions.ENCODED)
    text_df = encoded_df.selectExpr(
        "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )
    time_cols = F.json_tuple("msg_value", "time", "updated").alias(
        "time_text", "updated_text"
    )
    return text_df.select(
        F.coalesce("msg_key", F.lit("")).alias("id"), "msg_key", "msg_value", time_cols
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic messages into typed events, deduplicating redeliveries."""
    version = conversions.decode_topic(
        spark, inputs.topic_path(data_dir), work_folder(spark, "decoded")
    )
    return version.read(conversions.DECODED)


def message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every 100th topic message for inspection."""
    return conversions.sample_topic(
        spark, inputs.topic_path(data_dir), work_folder(spark, "sample")
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid message delivery with its event timestamp, location and severity in a streaming query."""
    work_dir = work_folder(spark, "enriched")
    indexer.enrich_topic(
        spark, inputs.topic_path(data_dir), work_dir, f"{work_dir}/progress"
    )
    return catalog.flatten(indexer.read_enriched(spark, work_dir), *messages.POSITION)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages with the streaming indexer and return the resulting catalog."""
    work_dir = work_folder(spark, "indexer")
    topic_path = inputs.topic_path(data_dir)
    seed_path = inputs.catalog_path(data_dir)
    indexer.index_topic(
        spark,
        topic_path,
        f"{work_dir}/catalog",
        f"{work_dir}/progress",
        start_from=seed_path,
    )
    return catalog.flatten(catalog.read_documents(spark, f"{work_dir}/catalog"))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the catalog in a single batch and return each row with its merge outcome."""
    output_dir = work_folder(spark, "catalog")
    return catalogs.merge_topic(
        spark,
        inputs.topic_path(data_dir),
        output_dir,
        start_from=inputs.catalog_path(data_dir),
    )


def feed_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-to-end ingestion from the feed pages alone and return the resulting catalog."""
    work_dir = work_folder(spark, "ingest")
    catalogs.ingest_feed(
        spark,
        inputs.pages_path(data_dir),
        f"{work_dir}/catalog",
        work_dir,
        HISTORY_PLAN,
    )
    return catalog.flatten(catalog.read_documents(spark, f"{work_dir}/catalog"))


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish backfill and live pages to one ordered topic, then read it back with per-key sequence numbers."""
    work_dir = work_folder(spark, "collector")
    publisher.publish_feed(spark, inputs.pages_path(data_dir), work_dir, HISTORY_PLAN)
    event_fields = ["magnitude", "place", "time"]
    decoded_df = messages.decode(
        messages.with_arrival_no(publisher.read_sent(spark, work_dir)), event_fields
    )
    key_expr = "string(msg_key) AS msg_key"
    return decoded_df.selectExpr(
        "page_id",
        "feature_no",
        key_expr,
        *messages.POSITION,
        "sent_at",
        "arrival_no",
        *event_fields,
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and count the rejected, filtered, superseded, stored and lost features per page."""
    work_dir = work_folder(spark, "reconciliation")
    pages_path = inputs.pages_path(data_dir)
    catalogs.ingest_feed(
        spark, pages_path, f"{work_dir}/catalog", work_dir, HISTORY_PLAN
    )
    report = reconciliation.reconcile(
        spark, pages_path, f"{work_dir}/catalog", f"{work_dir}/report", HISTORY_PLAN
    )
    return report.read(reconciliation.PAGES)


def catalog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages in batches, compact the catalog and return rows with their source partition and offset."""
    output_dir = work_folder(spark, "catalog")
    indexer.prepare_catalog(spark, output_dir, start_from=inputs.catalog_path(data_dir))
    decoded_df = materialized(
        messages.decode(messages.read_topic(spark, inputs.topic_path(data_dir)))
    )
    for batch_id in range(PENDING_BATCHES):
        with next_version(spark, output_dir) as staged_version:
            indexer.store_decoded(
                staged_version,
                decoded_df.filter(
                    F.pmod("msg_partition", F.lit(PENDING_BATCHES)) == batch_id
                ),
            )
    catalogs.compact(spark, output_dir)
    position_exprs = (
        "int(arrival.source) AS msg_partition",
        "arrival.position AS msg_offset",
    )
    compacted_df = (
        load_current_version(spark, output_dir)
        .read(catalog.CATALOG)
        .selectExpr("*", *position_exprs)
    )
    flat_df = catalog.flatten(compacted_df, *messages.POSITION)
    return flat_df.select(*flat_df.drop(*messages.POSITION).columns, *messages.POSITION)


def catalog_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new catalog from the export files."""
    output_dir = work_folder(spark, "catalog")
    catalogs.create_from_export(spark, inputs.export_path(data_dir), output_dir)
    return catalog.flatten(catalog.read_documents(spark, output_dir))


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog as the flat 22-column analysis table, with empty strings converted to null."""
    return catalog.read_analysis_table(spark, inputs.catalog_path(data_dir))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every document in the valid export files into a typed event."""
    version = conversions.unpack_export(
        spark, inputs.export_path(data_dir), work_folder(spark, "export")
    )
    return version.read(conversions.EXPORTED)


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as a JSON snapshot and read it back."""
    output_dir = work_folder(spark, "snapshot")
    catalogs.export_snapshot(spark, inputs.catalog_path(data_dir), output_dir)
    return exports.read_snapshot(spark, output_dir)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each event in the topic, with stale overwrites flagged."""
    history_df = revisions.revision_history(
        messages.read_topic(spark, inputs.topic_path(data_dir))
    )
    return publish(
        work_folder(spark, "revisions"), {revisions.REVISIONS: history_df}
    ).read(revisions.REVISIONS)


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, replays, invalid values, missing keys and offset gaps per partition."""
    return audits.audit_topic(messages.read_topic(spark, inputs.topic_path(data_dir)))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges not covered by any successful feed request."""
    return audits.find_coverage_gaps(
        feed.read_pages(spark, inputs.pages_path(data_dir))
    )


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed events that are missing or stale in the catalog."""
    return audits.find_missed_revisions(
        feed.read_pages(spark, inputs.pages_path(data_dir)),
        inputs.events(spark, data_dir),
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the fallback export and the catalog."""
    export_files = exports.read_export_files(spark, inputs.export_path(data_dir))
    return audits.find_export_drift(export_files, inputs.events(spark, data_dir))
