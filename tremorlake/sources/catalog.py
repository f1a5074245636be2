"""The catalog: one enriched document per event id.

A catalog location is either a versioned directory written by this module or a read-only
plain Parquet dataset with the event fields.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.events import location, severity
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.rows import (
    drop_fields,
    empty_as_null,
    lookup_filter,
    select_fields,
)
from tremorlake.schema import (
    ANALYSIS_FIELDS,
    ARRIVAL_TYPE,
    DOCUMENT_FIELDS,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    to_ddl,
)
from tremorlake.sources.files import Location
from tremorlake.sources.store import Draft, Table, load_current_version, is_versioned

CATALOG = Table(
    "catalog",
    f"{to_ddl(DOCUMENT_FIELDS)}, arrival {ARRIVAL_TYPE}, month string",
    key=["id"],
    partition_by=["month"],
    sort_by=["id"],
)

NO_FILES = "UNABLE_TO_INFER_SCHEMA"

# Metadata fields that message transports add to a document.
TRANSPORT_METADATA = ("@version", "event.original", "event")


def enrich(events: DataFrame) -> DataFrame:
    """Add the event timestamp, location and severity, and drop transport metadata."""
    derived_columns = {
        "event_timestamp": F.col("time"),
        "location": location(),
        "severity": severity(),
    }
    return drop_fields(events, TRANSPORT_METADATA).withColumns(derived_columns)


def flatten(documents: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten the location struct into two columns, for output formats without nested types."""
    location_exprs = ("location.lat AS location_lat", "location.lon AS location_lon")
    return documents.selectExpr(
        *leading_columns, *EVENT_FIELDS, "event_timestamp", *location_exprs, "severity"
    )


def read_documents(
    spark: SparkSession, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read a snapshot of the documents; later writes are not visible. A missing catalog reads as empty.

    `months` (yyyy-MM) keeps only the events of those months and prunes the other partitions.
    """
    if is_plain_parquet(spark, path):
        catalog_df = _with_month(enrich(spark.read.schema(EVENT_SCHEMA).parquet(path)))
    else:
        catalog_df = load_current_version(spark, path).read(CATALOG)
    if months is not None:
        catalog_df = catalog_df.filter(F.col("month").isin(*months))
    return catalog_df.select(*DOCUMENT_FIELDS)


def read_analysis_table(
    spark: SparkSession,
    path: str,
    include: Sequence[str] = tuple(ANALYSIS_FIELDS),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Read the selected fields of every document, converting empty strings to null except in the id."""
    return empty_as_null(
        select_fields(read_documents(spark, path), include, exclude), keep=["id"]
    )


def find_missing_fields(spark: SparkSession, path: str) -> list[str]:
    """Return the event fields missing from the files, which an explicit schema would silently read as null."""
    if not is_plain_parquet(spark, path):
        return []
    try:
        stored_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != NO_FILES:
            raise
        return []
    return [name for name in EVENT_FIELDS if name not in stored_columns]


def is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is not a versioned catalog."""
    return Location(spark, path).exists() and not is_versioned(spark, path)


def replace_documents(draft: Draft, events: DataFrame) -> None:
    """Overwrite the catalog with `events`, which must be unique by id. Any upsert supersedes these rows."""
    documents = enrich(events.select(*EVENT_FIELDS)).withColumn(
        "arrival", F.lit(None).cast(ARRIVAL_TYPE)
    )
    draft.replace(CATALOG, _with_month(documents))


def upsert_documents(draft: Draft, events: DataFrame, arrival_source: str) -> DataFrame:
    """Upsert the latest event per id, unless the stored row has the same or a later arrival.

    Only changed rows are written and returned. Only stored rows at or after the batch's earliest
    position can take precedence, so Parquet statistics let an in-order batch skip the catalog scan.
    A small batch reads only the Parquet pages containing its ids, even if its partitions' offsets are far apart.
    """
    if draft.notes.setdefault("arrived_by", arrival_source) != arrival_source:
        raise ValueError(
            f"{draft.root} follows the {draft.notes['arrived_by']}, whose order cannot be compared with that "
            f"of the {arrival_source}; start a new catalog from it instead"
        )
    min_position = events.agg(F.min("arrival.position")).scalar()
    stored_df = draft.read(CATALOG).filter(
        lookup_filter(events, "id") & (F.col("arrival.position") >= min_position)
    )
    is_stale = (F.col("id") == F.col("stored_id")) & (
        F.col("arrival") <= F.col("stored_arrival")
    )
    updates_df = latest_per_key(
        events.select(*EVENT_FIELDS, "arrival"), "id", "arrival"
    ).join(
        stored_df.selectExpr("id AS stored_id", "arrival AS stored_arrival"),
        is_stale,
        "left_anti",
    )
    return draft.update(CATALOG, _with_month(enrich(updates_df)))


def _with_month(documents: DataFrame) -> DataFrame:
    return documents.withColumn("month", utc.month_key(utc.day("time")))
