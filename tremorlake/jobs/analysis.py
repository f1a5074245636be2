"""Batch analysis job: load and validate the events, run the analyses and export their results."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs import catalogs
from tremorlake.jobs.backfill import Backfill
from tremorlake.operators.rows import empty_as_null
from tremorlake.operators.validation import validate
from tremorlake.reports import analyses
from tremorlake.session import run_concurrently
from tremorlake.sources import catalog, exports
from tremorlake.sources.results import export_result
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import load_current_version, next_version

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("magnitude", "depth")
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class AnalysisExport:
    """Export settings for an analysis: its function, its key column, and whether to also write CSV."""

    compute: analyses.Analysis
    key: str | None = None
    as_csv: bool = True


ANALYSES = {
    "global_stats": AnalysisExport(analyses.global_stats),
    "top_regions": AnalysisExport(analyses.top_regions, "region"),
    "daily_activity": AnalysisExport(analyses.daily_activity, "event_date"),
    "magnitude_depth_correlation": AnalysisExport(
        analyses.magnitude_depth_correlation, as_csv=False
    ),
    "depth_profile": AnalysisExport(analyses.depth_profile, "depth_band"),
    "magnitude_types": AnalysisExport(analyses.magnitude_types, "mag_type"),
}


def run_analyses(
    spark: SparkSession, catalog_path: str, fallback_path: str, target: str
) -> DataFrame:
    """Publish all results to `target` atomically, and return them as read back from storage.

    The output has one row per measure of each result row: analysis, row_key, measure and amount.
    """
    return run_with_fallback(
        spark, catalog_path, fallback_path, partial(_publish_results, target)
    )


def run_from_feed(
    spark: SparkSession, pages_path: str, work_dir: str, plan: Backfill
) -> DataFrame:
    """Run the full pipeline under `work_dir`: ingest, store, snapshot and analyse."""
    catalogs.ingest_feed(
        spark, pages_path, f"{work_dir}/catalog", f"{work_dir}/ingest", plan
    )
    catalogs.export_snapshot(spark, f"{work_dir}/catalog", f"{work_dir}/snapshot")
    return run_analyses(
        spark, f"{work_dir}/catalog", f"{work_dir}/snapshot", f"{work_dir}/results"
    )


def run_with_fallback(
    spark: SparkSession,
    catalog_path: str,
    fallback_path: str,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `job` on the validated catalog, or on the validated fallback if the catalog is unreadable.

    Reads are lazy, so a corrupt file only surfaces when `job` fails. Only then is the catalog
    scanned separately, to distinguish read errors from other failures. An empty or missing catalog
    counts as readable, so it fails validation instead of falling back.
    """
    try:
        return job(validate(_read_catalog(spark, catalog_path), REQUIRED_COLUMNS))
    except SPARK_ERRORS:
        read_error = _find_read_error(spark, catalog_path)
        if read_error is None:
            raise
    log.warning(
        "Cannot read the catalog at %s, so using %s instead: %s",
        catalog_path,
        fallback_path,
        read_error,
    )
    fallback_df = materialized(
        _read_fallback(spark, fallback_path).select(*analyses.ANALYSED_COLUMNS)
    )
    return job(validate(fallback_df, REQUIRED_COLUMNS))


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.read_analysis_table(
        spark, path, analyses.ANALYSED_COLUMNS, catalog.find_missing_fields(spark, path)
    )


def _find_read_error(spark: SparkSession, path: str) -> str | None:
    """Scan the full catalog and return the first line of the error, or None if the scan succeeds."""
    try:
        _read_catalog(spark, path).write.format("noop").mode("append").save()
    except SPARK_ERRORS as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return cause.partition("\n")[0]
    return None


def _read_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot at `path` if one was published, otherwise parse the export files there."""
    if load_current_version(spark, path).exists:
        return empty_as_null(exports.read_snapshot(spark, path))
    return exports.documents(
        exports.parse_export_files(exports.read_export_files(spark, path))
    )


def _publish_results(target: str, events: DataFrame) -> DataFrame:
    def export_analysis(name: str, spec: AnalysisExport) -> DataFrame:
        return export_result(draft, name, reports[spec.compute], spec.as_csv)

    reports = analyses.analyse_together(
        events, [spec.compute for spec in ANALYSES.values()]
    )
    with next_version(events.sparkSession, target) as draft:
        exported_dfs = run_concurrently(
            draft.spark, *(partial(export_analysis, *item) for item in ANALYSES.items())
        )
    return reduce(DataFrame.unionByName, map(_unpivot_measures, ANALYSES, exported_dfs))


def _unpivot_measures(name: str, result: DataFrame) -> DataFrame:
    key = ANALYSES[name].key
    row_key = F.col(key).cast("string") if key else F.lit("all")
    measures = [
        F.col(column).cast("double") for column in result.columns if column != key
    ]
    wide_df = result.select(
        F.lit(name).alias("analysis"), row_key.alias("row_key"), *measures
    )
    return wide_df.unpivot(["analysis", "row_key"], None, "measure", "amount")
