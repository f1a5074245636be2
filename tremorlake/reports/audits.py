"""Ingestion audits: topic contents, feed coverage gaps, and reconciliation against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.operators.latest import latest_per_key
from tremorlake.operators.rows import empty_as_null, drop_nulls
from tremorlake.operators.series import running_sums
from tremorlake.schema import EVENT_FIELDS
from tremorlake.sources import exports, feed, messages
from tremorlake.sources.scratch import materialized


def audit_topic(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, invalid and keyless messages, replays and distinct ids per partition.

    Deliveries are rolled up by message, then by value, then by id. Each step partially aggregates before
    its shuffle, so the work is spread across all tasks even if the topic has few partitions.
    """
    hashed = deliveries.withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
    decoded = messages.decode(hashed, ["id"]).selectExpr(
        *messages.POSITION,
        "msg_key IS NULL AS keyless",
        "if(reject_reason IS NULL, id, NULL) AS id",
        "if(reject_reason IS NULL, digest, NULL) AS digest",
    )
    per_message = decoded.groupBy(decoded.columns).agg(F.count("*").alias("deliveries"))
    per_value = per_message.groupBy("msg_partition", "id", "digest").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if("keyless").alias("keyless"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    rollup_measures = [
        *(F.sum(name).alias(name) for name in ("deliveries", "messages", "keyless")),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    per_id = per_value.groupBy("msg_partition", "id").agg(
        *rollup_measures, F.count("*").alias("variants")
    )
    per_partition = per_id.groupBy("msg_partition").agg(
        *rollup_measures,
        F.expr("sum(if(id IS NULL, messages, 0)) AS invalid"),
        F.expr("sum(if(id IS NULL, 0, messages - variants)) AS replays"),
        F.count("id").alias("distinct_ids"),
    )
    return per_partition.selectExpr(
        "msg_partition",
        "deliveries",
        "messages",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - messages AS missing_offsets",
        "invalid",
        "keyless",
        "replays",
        "distinct_ids",
    )


def find_coverage_gaps(pages: DataFrame) -> DataFrame:
    """Return event-time intervals not covered by any usable page, with the failed request count for each.

    A sweep line over the window bounds keeps running counts of opened and closed windows. All instants
    within or bounding a gap share the number of usable windows opened before it, which serves as the gap id.
    """
    windows = feed.with_page_status(
        pages.filter("window_end > window_start"), feed.ANY_OBJECT_SCHEMA
    )
    bounds = windows.selectExpr(
        "page_problem IS NULL AS usable",
        "stack(2, window_start, true, window_end, false) AS (instant, opens)",
    )
    conditions = {
        "opened": "usable AND opens",
        "closed": "usable AND NOT opens",
        "failed_opened": "NOT usable AND opens",
        "failed_closed": "NOT usable AND NOT opens",
    }
    instants = bounds.groupBy("instant").agg(
        *(F.expr(f"count_if({cond}) AS {k}_now") for k, cond in conditions.items())
    )
    counts = {name: F.col(f"{name}_now") for name in conditions}
    running_counts = running_sums(
        materialized(instants), ["instant"], utc.hour_start("instant"), counts
    )
    gap_no = """CASE WHEN opened = closed THEN opened
                     WHEN opened - opened_now = closed - closed_now THEN opened - opened_now END"""
    return (
        drop_nulls(running_counts.withColumn("gap_no", F.expr(gap_no)), "gap_no")
        .groupBy("gap_no")
        .agg(
            F.min("instant").alias("gap_start"),
            F.max("instant").alias("gap_end"),
            F.expr(
                "max(failed_opened - failed_opened_now) - min(failed_closed) AS failed_pages"
            ),
        )
        .filter("gap_end > gap_start")
        .drop("gap_no")
    )


def find_missed_revisions(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return feed events that are absent from the catalog ('missing') or stale in it ('outdated')."""
    features = feed.accepted_features(feed.parse_pages(pages)).filter("id != ''")
    feed_df = features.selectExpr(
        "id",
        "updated AS feed_updated",
        "magnitude AS feed_magnitude",
        "page_id",
        "feature_no",
    )
    catalog_df = catalog.selectExpr(
        "id",
        "true AS stored",
        "updated AS catalog_updated",
        "magnitude AS catalog_magnitude",
    )
    return (
        latest_per_key(feed_df, "id", "feed_updated", "page_id", "feature_no")
        .join(catalog_df, "id", "left")
        .filter("catalog_updated IS NULL OR catalog_updated < feed_updated")
        .withColumn("finding", F.expr("if(stored, 'outdated', 'missing')"))
        .select(
            "id",
            "finding",
            "feed_updated",
            "feed_magnitude",
            "catalog_updated",
            "catalog_magnitude",
        )
    )


def find_export_drift(export_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ids whose records differ between the export and the catalog, with the changed fields."""
    fields = sorted(name for name in EVENT_FIELDS if name != "id")
    documents = drop_nulls(
        exports.documents(exports.parse_export_files(export_files)), "id"
    )
    export_df = latest_per_key(documents, "id", *exports.ORIGIN_COLUMNS).select(
        "id", F.struct(*fields).alias("exported")
    )
    catalog_df = empty_as_null(catalog, keep=["id"]).select(
        "id", F.struct(*fields).alias("stored")
    )
    field_diffs = ", ".join(
        f"if(exported.{name} <=> stored.{name}, NULL, '{name}')" for name in fields
    )
    drift = "CASE WHEN stored IS NULL THEN 'only_export' WHEN exported IS NULL THEN 'only_catalog' ELSE 'changed' END"
    return (
        export_df.join(catalog_df, "id", "full")
        .selectExpr(
            "id",
            f"{drift} AS drift",
            f"if(drift = 'changed', concat_ws(',', {field_diffs}), NULL) AS fields",
        )
        .filter("fields IS DISTINCT FROM ''")
        .withColumnRenamed("fields", "changed_fields")
    )
