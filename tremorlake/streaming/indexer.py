"""Topic consumers that convert messages into documents."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.schema import DOCUMENT_FIELDS, to_ddl
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.indexed_catalog import attach_indexes, refresh_indexes
from tremorlake.session import cached, run_concurrently
from tremorlake.sources import catalog, messages
from tremorlake.sources.store import Draft, load_current_version, next_version
from tremorlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    append_writer,
    versioned_writer,
    run,
)

ENRICHED_SCHEMA = f"msg_partition int, msg_offset bigint, {to_ddl(DOCUMENT_FIELDS)}"


def enrich_topic(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Enrich valid messages and append them to `target`/documents; append invalid ones to `target`/rejects."""
    deliveries = messages.stream_topic(spark, topic, pace.files_per_batch)
    documents = catalog.enrich(
        messages.filter_valid(messages.decode(deliveries))
    ).select(*messages.POSITION, *DOCUMENT_FIELDS)
    outputs = {
        "documents": documents,
        "rejects": messages.invalid(messages.decode(deliveries, ["id"])),
    }
    run(
        {
            f"{progress}/{name}": append_writer(df, f"{target}/{name}")
            for name, df in outputs.items()
        },
        pace,
    )


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """Read the documents written by `enrich_topic`."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{target}/documents")


def index_topic(
    spark: SparkSession,
    topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    start_from: str | None = None,
    index: str | None = None,
    analyzer: WordAnalyzer = WordAnalyzer(),
) -> None:
    """Upsert the latest message per id into the catalog at `target`, storing invalid messages separately.

    A new catalog is initialized from the one at `start_from`. If `index` is set, word and n-gram indexes
    are attached at that path and kept in sync by this job and all later upserts.
    """
    prepare_catalog(spark, target, start_from)
    if index:
        attach_indexes(spark, target, index, analyzer)
    deliveries = messages.stream_topic(spark, topic, pace.files_per_batch)
    run({progress: versioned_writer(deliveries, _store_batch, target)}, pace)


def prepare_catalog(
    spark: SparkSession, target: str, start_from: str | None = None
) -> None:
    """Create the catalog at `target` if it does not exist, either empty or as a copy of `start_from`."""
    if load_current_version(spark, target).has(catalog.CATALOG):
        return
    if (
        catalog.is_plain_parquet(spark, target)
        and not catalog.read_documents(spark, target).isEmpty()
    ):
        raise ValueError(
            f"{target} is plain Parquet and cannot be updated; start a new catalog from it instead"
        )
    with next_version(spark, target) as draft:
        if start_from:
            catalog.replace_documents(draft, catalog.read_documents(spark, start_from))
        else:
            draft.create(catalog.CATALOG)


def store_decoded(draft: Draft, decoded_df: DataFrame) -> None:
    """Upsert valid messages and write invalid ones to the rejects table."""
    run_concurrently(
        draft.spark,
        lambda: store_events(
            draft, messages.with_arrival(messages.filter_valid(decoded_df)), "topic"
        ),
        lambda: draft.update(
            messages.MESSAGE_REJECTS, messages.invalid(decoded_df).distinct()
        ),
    )


def store_events(draft: Draft, events: DataFrame, arrival_source: str) -> None:
    """Upsert events into the catalog and refresh its text indexes, if any, with the accepted rows."""
    previous_catalog = draft.read(catalog.CATALOG)
    refresh_indexes(
        draft, previous_catalog, catalog.upsert_documents(draft, events, arrival_source)
    )


def _store_batch(draft: Draft, deliveries: DataFrame) -> None:
    with cached(messages.decode(deliveries)) as decoded_df:
        store_decoded(draft, decoded_df)
