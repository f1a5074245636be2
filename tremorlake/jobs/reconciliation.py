"""Verify that ingestion is complete by reconciling every landed feature against the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs.backfill import Backfill
from tremorlake.operators.latest import latest_per_key
from tremorlake.schema import EVENT_FIELDS
from tremorlake.session import run_concurrently
from tremorlake.sources import catalog, feed
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table, Version, next_version
from tremorlake.streaming.publisher import is_publishable

log = logging.getLogger(__name__)

FEATURE_OUTCOMES = ("rejected", "filtered", "empty_id", "superseded", "stored", "lost")

PAGES = Table(
    "pages",
    "page_id bigint, phase string, usable boolean, features bigint, "
    + ", ".join(f"{outcome} bigint" for outcome in FEATURE_OUTCOMES),
)
LOST = Table("lost", "page_id bigint, feature_no int, id string")
UNEXPLAINED = Table("unexplained", "id string")


def reconcile(
    spark: SparkSession, pages: str, source: str, target: str, plan: Backfill
) -> Version:
    """Publish per-page feature outcome counts, the `LOST` features and the catalog's `UNEXPLAINED` ids.

    The actual and expected catalog row counts are recorded in the version's `notes`.
    """
    raw_pages = feed.read_pages(spark, pages)
    parsed = materialized(
        feed.parse_pages(raw_pages).withColumn("passes", is_publishable(plan))
    )
    latest = latest_per_key(
        feed.accepted_features(parsed.filter("passes AND id != ''")),
        "id",
        *feed.ORIGIN_COLUMNS,
    )
    expected = latest.select(
        "id", "page_id", "feature_no", F.struct(*EVENT_FIELDS).alias("expected")
    )
    actual = catalog.read_documents(spark, source).select(
        "id", F.struct(*EVENT_FIELDS).alias("held")
    )
    comparison = expected.join(actual, "id", "full").selectExpr(
        "id",
        "page_id",
        "feature_no",
        "held IS NOT NULL AS is_held",
        "expected <=> held AS is_stored",
    )
    comparison = materialized(comparison)
    with next_version(spark, target) as draft:
        row_counts, *_ = run_concurrently(
            spark,
            comparison.selectExpr(
                "count_if(is_held) AS catalog_rows", "count(page_id) AS expected_rows"
            ).first,
            lambda: draft.replace(
                PAGES, _count_outcomes_by_page(raw_pages, parsed, comparison)
            ),
            lambda: draft.replace(
                LOST, comparison.filter("page_id IS NOT NULL AND NOT is_stored")
            ),
            lambda: draft.replace(UNEXPLAINED, comparison.filter("page_id IS NULL")),
        )
        draft.notes.update(row_counts.asDict())
    log.info("The catalog has %d rows, where %d were expected", *row_counts)
    return draft


def _count_outcomes_by_page(
    raw_pages: DataFrame, parsed: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Count feature outcomes per page.

    A published feature that is not the latest for its id is superseded, so that count is derived
    by subtraction and needs no join.
    """
    parse_counts = parsed.groupBy("page_id").agg(
        F.expr("count(feature_no) = count(*) AS usable"),
        F.expr("count(feature_no) AS features"),
        F.expr(
            "count_if(feature_no IS NOT NULL AND reject_reason IS NOT NULL) AS rejected"
        ),
        F.expr("count_if(reject_reason IS NULL AND NOT passes) AS filtered"),
        F.expr("count_if(reject_reason IS NULL AND passes AND id = '') AS empty_id"),
    )
    load_counts = comparison.groupBy("page_id").agg(
        F.expr("count_if(is_stored) stored"), F.expr("count_if(NOT is_stored) lost")
    )
    page_counts = (
        raw_pages.select("page_id", "phase")
        .join(parse_counts, "page_id", "left")
        .join(load_counts, "page_id", "left")
    )
    superseded_count = F.expr(
        "features - rejected - filtered - empty_id - stored - lost"
    )
    return page_counts.fillna(0).fillna(True).withColumn("superseded", superseded_count)
