"""Read landed GeoJSON feed responses and flatten their pages into events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.functions.conversions import (
    convert,
    from_epoch_millis,
    strict_variant_get,
)
from tremorlake.operators.rows import with_column_evaluated_once
from tremorlake.schema import EVENT_FIELDS, FEED_PAGE_SCHEMA
from tremorlake.session import built_once
from tremorlake.sources.json_text import with_parsed_json
from tremorlake.sources.store import Table
from tremorlake.sources.tables import (
    read_whole_files,
    repartition_if_needed,
    stream_whole_files,
)

PAGE_BODY_SCHEMA = "struct<features: variant>"

# Used to check that a body is a complete JSON object without materializing its features.
ANY_OBJECT_SCHEMA = "struct<type: string>"

# Values are read as strings and converted individually, or as variants where their JSON type matters.
FEATURE_SCHEMA = """struct<
    id: variant,
    properties: struct<
        mag: string, place: string, time: variant, updated: variant, type: string, title: string,
        status: string, tsunami: string, sig: string, net: string, nst: string, dmin: string,
        rms: string, gap: string, magType: string, url: string>,
    geometry: struct<coordinates: array<string>>>"""

# Event fields that have a different name in the feed or come from its coordinates array, and
# default values for missing properties.
PROPERTY_NAMES = {"magnitude": "mag", "mag_type": "magType"}
COORDINATES = ("longitude", "latitude", "depth")
DEFAULTS = {
    "place": "",
    "type": "earthquake",
    "title": "",
    "status": "",
    "tsunami": 0,
    "sig": 0,
    "net": "",
    "mag_type": "",
    "url": "",
}

# Provenance columns, in the sort order used to find the version of an event that arrived last.
ORIGIN_COLUMNS = ("fetched_at", "page_id", "feature_no")

# A null `feature_no` means the whole page was rejected.
FEED_REJECTS = Table(
    "feed_rejects",
    "page_id bigint, feature_no int, reject_reason string, payload string",
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a Parquet table, or read downloaded .geojson files as successful history pages."""
    files = read_whole_files(spark, path, ".geojson")
    if files is None:
        return repartition_if_needed(
            spark.read.schema(FEED_PAGE_SCHEMA).parquet(path), "page_id"
        )
    return _as_pages(files, "history")


def stream_responses(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Stream a directory of downloaded .geojson files as successful live pages."""
    return _as_pages(
        stream_whole_files(spark, directory, ".geojson", files_per_batch), "live"
    )


def with_page_status(pages: DataFrame, schema: str = PAGE_BODY_SCHEMA) -> DataFrame:
    """Add the parsed `page` and its reject reason, `page_problem`: 'http_status', 'body' or null if valid."""
    is_http_ok = F.col("http_status").eqNullSafe(200)
    parsed_df = with_parsed_json(
        pages, "page", F.when(is_http_ok, F.col("body")), schema
    )
    return parsed_df.withColumn(
        "page_problem",
        F.when(~is_http_ok, "http_status").when(F.isnull("page"), "body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse batch or streaming pages into one row per feature or invalid page.

    Each row has the origin columns, the phase, the event fields and a `reject_reason`, which is null
    for an accepted feature. Rejected rows keep their JSON as `payload`.
    """
    # Drop the body of valid pages before exploding the features, to avoid copying it into every row.
    elements = (
        with_page_status(pages)
        .withColumn("rejected_body", F.expr("if(page_problem IS NULL, NULL, body)"))
        .selectExpr(
            "*",
            "posexplode_outer(try_cast(page.features AS array<variant>)) AS (position, element)",
        )
        .filter("position IS NOT NULL OR page_problem IS NOT NULL")
        .select(
            "fetched_at",
            "page_id",
            "phase",
            "page_problem",
            "rejected_body",
            "position",
            "element",
        )
    )
    features = with_column_evaluated_once(
        elements, "feature", F.col("element").try_cast(FEATURE_SCHEMA)
    )
    reject_reason_expr = """CASE WHEN page_problem IS NOT NULL THEN page_problem
                     WHEN id IS NULL THEN 'id'
                     WHEN time IS NULL OR updated IS NULL THEN 'time'
                     WHEN coalesce(array_size(feature.geometry.coordinates), 0) < 3 THEN 'coordinates' END"""
    return features.select("*", *_event_fields()).selectExpr(
        "fetched_at",
        "page_id",
        "phase",
        "position + 1 AS feature_no",
        *EVENT_FIELDS,
        f"{reject_reason_expr} AS reject_reason",
        "if(reject_reason IS NULL, NULL, coalesce(rejected_body, to_json(element))) AS payload",
    )


def accepted_features(parsed_df: DataFrame) -> DataFrame:
    """Return the origin columns and event fields of the accepted features."""
    return parsed_df.filter("reject_reason IS NULL").select(
        *ORIGIN_COLUMNS, *EVENT_FIELDS
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected pages and features in the `FEED_REJECTS` schema."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "page_id", "feature_no", "reject_reason", "payload"
    )


def _as_pages(files: DataFrame, phase: str) -> DataFrame:
    pages = files.toDF("page_id", "fetched_at", "body").withColumns(
        {"phase": F.lit(phase), "http_status": F.lit(200)}
    )
    return pages.to(StructType.fromDDL(FEED_PAGE_SCHEMA))


@built_once
def _event_fields() -> tuple[Column, ...]:
    feature = F.col("feature")

    def extract_field(name: str, data_type: str) -> Column:
        if name == "id":
            return strict_variant_get(feature["id"], "string")
        if name in COORDINATES:
            return convert(
                F.get(feature["geometry"]["coordinates"], COORDINATES.index(name)),
                data_type,
            )
        key = PROPERTY_NAMES.get(name, name)
        raw_value = feature["properties"][key]
        if data_type == "timestamp":
            return from_epoch_millis(strict_variant_get(raw_value, "bigint"))
        if name in DEFAULTS:
            # A variant preserves an explicit JSON null; only a missing key returns SQL NULL.
            is_missing = F.isnull(
                F.variant_get("element", f"$.properties.{key}", "variant")
            )
            raw_value = F.coalesce(raw_value, F.when(is_missing, str(DEFAULTS[name])))
        return convert(raw_value, data_type)

    return tuple(
        extract_field(name, data_type).alias(name)
        for name, data_type in EVENT_FIELDS.items()
    )
