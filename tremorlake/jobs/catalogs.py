"""Jobs that create, merge and export the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs.backfill import HISTORY, Backfill, publish_history
from tremorlake.operators.latest import latest_per_key
from tremorlake.schema import EVENT_FIELDS
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import catalog, exports, messages
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Draft, load_current_version, next_version
from tremorlake.sources.tables import repartition_if_needed
from tremorlake.streaming import collector, indexer
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    versioned_writer,
    run,
)


def create_from_export(spark: SparkSession, export: str, target: str) -> None:
    """Create or overwrite the catalog at `target` with the latest document per id in the export.

    Invalid files and documents without an id are written to `EXPORT_REJECTS` alongside the catalog.
    """
    reject_reason = F.expr("coalesce(reject_reason, if(id IS NULL, 'no_id', NULL))")
    files = exports.read_export_files(spark, export)
    parsed = materialized(
        exports.parse_export_files(files).withColumn("reject_reason", reject_reason)
    )
    with next_version(spark, target, based_on=0) as draft:
        run_concurrently(
            spark,
            lambda: catalog.replace_documents(
                draft,
                latest_per_key(
                    exports.documents(parsed), "id", *exports.ORIGIN_COLUMNS
                ),
            ),
            lambda: draft.replace(exports.EXPORT_REJECTS, exports.rejected(parsed)),
        )


def ingest_feed(
    spark: SparkSession,
    pages: str,
    target: str,
    work: str,
    plan: Backfill,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Run end-to-end ingestion: publish the backfill, then the live pages, and upsert both into the catalog.

    Messages, rejects and checkpoints are stored under `work`, so later runs are incremental.
    """
    indexer.prepare_catalog(spark, target)

    publish_history(spark, pages, f"{work}/history", plan)
    history = load_current_version(spark, f"{work}/history")
    history_version_id = [history.root, history.name]
    if load_current_version(spark, target).notes.get("history") != history_version_id:
        with next_version(spark, target) as draft:
            indexer.store_events(
                draft,
                materialized(messages.events_with_arrival(history.read(HISTORY))),
                "feed",
            )
            draft.notes["history"] = history_version_id

    collector_writers = collector.build_writers(
        spark, pages, f"{work}/live", f"{work}/collector-progress", pace
    )
    run(collector_writers, AVAILABLE_NOW_TRIGGER)
    published = collector.stream_published(spark, f"{work}/live", pace)
    indexer_writers = {
        f"{work}/indexer-progress": versioned_writer(published, _store_messages, target)
    }
    run(
        collector_writers | indexer_writers if pace.every_seconds else indexer_writers,
        pace,
    )


def merge_topic(
    spark: SparkSession, topic: str, target: str, start_from: str | None = None
) -> DataFrame:
    """Upsert all messages of a topic in one batch. A new catalog is initialized from `start_from`.

    Returns every event of the merged catalog with its `outcome`: 'created', 'replaced' or 'kept'.
    An existing id with a valid message counts as replaced, even if an earlier merge already applied that message.
    """
    indexer.prepare_catalog(spark, target, start_from)
    decoded = materialized(messages.decode(messages.read_topic(spark, topic)))
    with next_version(spark, target) as draft:
        existing_ids = draft.read(catalog.CATALOG).selectExpr(
            "id", "'replaced' AS outcome"
        )
        indexer.store_decoded(draft, decoded)
    outcomes = (
        messages.filter_valid(decoded)
        .select("id")
        .distinct()
        .join(existing_ids, "id", "left")
        .fillna("created", "outcome")
    )
    return (
        draft.read(catalog.CATALOG)
        .select(*EVENT_FIELDS)
        .join(outcomes, "id", "left")
        .fillna("kept", "outcome")
    )


def compact(spark: SparkSession, target: str) -> list[str]:
    """Compact all pending changes into the catalog, so that reads are a plain scan again.

    Returns the directories that can be deleted once readers of earlier versions have finished.
    """
    if not load_current_version(spark, target).has(catalog.CATALOG):
        raise ValueError(f"{target} holds no stored catalog")
    with next_version(spark, target) as draft:
        draft.replace(catalog.CATALOG, draft.read(catalog.CATALOG))
    return draft.unused_folders()


def export_snapshot(spark: SparkSession, source: str, target: str) -> None:
    """Export all catalog documents as JSON, replacing the previous snapshot once the write completes."""
    exports.write_snapshot(
        repartition_if_needed(catalog.read_documents(spark, source), "id"), target
    )


def _store_messages(draft: Draft, published: DataFrame) -> None:
    with cached(messages.events_with_arrival(published)) as events:
        indexer.store_events(draft, events, "feed")
