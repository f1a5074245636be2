"""JSON dumps of the catalog: legacy JSON array exports and the library's own snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators.rows import empty_as_null, with_column_evaluated_once
from tremorlake.schema import ANALYSIS_FIELDS, EVENT_FIELDS, EXPORT_FILE_SCHEMA, to_ddl
from tremorlake.sources.files import Location
from tremorlake.sources.json_text import raw_event_schema, typed_field, with_parsed_json
from tremorlake.sources.results import read_json, write_json
from tremorlake.sources.store import Table, load_current_version, next_version
from tremorlake.sources.tables import read_whole_files, repartition_if_needed

# Provenance columns, in the sort order used to find the most recently written document.
ORIGIN_COLUMNS = ("written_at", "file_id", "doc_no")

# A null `doc_no` means the whole file was rejected.
EXPORT_REJECTS = Table(
    "export_rejects", "file_id bigint, doc_no int, reject_reason string"
)

SNAPSHOT_COLUMN_NAMES = {"event_timestamp": "@timestamp"}
SNAPSHOT_SCHEMA = to_ddl(
    {
        SNAPSHOT_COLUMN_NAMES.get(name, name): data_type
        for name, data_type in ANALYSIS_FIELDS.items()
    }
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per export file, from either a Parquet table or raw .json files."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no export at {path}")
    files = read_whole_files(spark, path, ".json")
    return (
        repartition_if_needed(
            spark.read.schema(EXPORT_FILE_SCHEMA).parquet(path), "file_id"
        )
        if files is None
        else files
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse exports into one row per array element or malformed file, converting empty strings to null.

    `reject_reason` is null for a document, 'not_an_object' for any other element, and
    'not_an_array' for a file that is not one complete JSON array.
    """
    elements = (
        with_parsed_json(files, "elements", F.col("body"), "array<variant>")
        .withColumn("unusable", F.isnull("elements"))
        .selectExpr(
            "written_at",
            "file_id",
            "unusable",
            "posexplode_outer(elements) AS (position, element)",
        )
        .filter("position IS NOT NULL OR unusable")
    )
    parsed_df = with_column_evaluated_once(
        elements, "raw", _parse_raw_event("element")
    ).select(
        "written_at",
        "file_id",
        F.expr("position + 1 AS doc_no"),
        *(typed_field("raw", name) for name in EVENT_FIELDS),
        F.expr(
            "CASE WHEN unusable THEN 'not_an_array' WHEN raw IS NULL THEN 'not_an_object' END AS reject_reason"
        ),
    )
    return empty_as_null(parsed_df)


def documents(parsed_df: DataFrame) -> DataFrame:
    """Return the origin columns and event fields of every accepted document, with or without an id."""
    return parsed_df.filter("reject_reason IS NULL").select(
        *ORIGIN_COLUMNS, *EVENT_FIELDS
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and elements in the `EXPORT_REJECTS` schema."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "file_id", "doc_no", "reject_reason"
    )


def write_snapshot(catalog_documents: DataFrame, path: str) -> None:
    """Publish documents as JSON Lines, which unlike a single array can be written and read in parallel."""
    with next_version(catalog_documents.sparkSession, path) as draft:
        write_json(
            catalog_documents.withColumnsRenamed(SNAPSHOT_COLUMN_NAMES),
            draft.path("documents"),
        )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysis fields of the latest snapshot, exactly as they were written."""
    return read_json(
        spark, load_current_version(spark, path).path("documents"), SNAPSHOT_SCHEMA
    ).toDF(*ANALYSIS_FIELDS)


def _parse_raw_event(variant_column: str) -> Column:
    """Cast a variant to the raw event schema, nulling timestamps that are not JSON strings or integers.

    The type is checked here because a variant drops a number's trailing '.0' when cast to a string.
    """
    raw_event = F.col(variant_column).try_cast(raw_event_schema())
    for name in (
        name for name, data_type in EVENT_FIELDS.items() if data_type == "timestamp"
    ):
        value = F.variant_get(variant_column, f"$.{name}", "variant")
        raw_event = raw_event.withField(
            name,
            F.when(
                F.schema_of_variant(value).isin("STRING", "BIGINT"),
                value.cast("string"),
            ),
        )
    return raw_event
