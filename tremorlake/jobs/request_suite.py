"""Run the five standard search and aggregation requests against a single catalog snapshot."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.reports import profiles, timelines
from tremorlake.search import requests
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.scoring import Corpus
from tremorlake.session import run_concurrently
from tremorlake.sources import catalog
from tremorlake.sources.results import export_result
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Draft, next_version
from tremorlake.sources.tables import repartition_if_needed


@dataclass(frozen=True)
class RequestOutput:
    """An output table of a request: its input, its transformation and the column used for its control total."""

    request_no: int
    source: str
    compute: Callable[..., DataFrame]
    control_column: str = "events"


OUTPUTS = {
    "ranked_search": RequestOutput(1, "corpus", requests.ranked_search, "score"),
    "profile_by_type": RequestOutput(2, "events", profiles.by_type),
    "profile_by_depth": RequestOutput(2, "events", profiles.by_depth),
    "profile_percentiles": RequestOutput(
        2, "events", profiles.magnitude_percentiles, "magnitude"
    ),
    "facet_hits": RequestOutput(3, "matches", requests.strongest_matches, "magnitude"),
    "facet_stats": RequestOutput(
        3, "matches", profiles.magnitude_stats, "sum_magnitude"
    ),
    "facet_places": RequestOutput(3, "matches", requests.frequent_places),
    "facet_histogram": RequestOutput(3, "matches", requests.magnitude_histogram),
    "fuzzy_search": RequestOutput(4, "corpus", requests.fuzzy_search, "score"),
    "weekly_timeline": RequestOutput(5, "days", timelines.weekly),
    "weekly_types": RequestOutput(5, "days", timelines.weekly_types),
    "monthly_timeline": RequestOutput(5, "days", timelines.monthly),
    "monthly_types": RequestOutput(5, "days", timelines.monthly_types),
    "timeline_stats": RequestOutput(5, "days", timelines.overall, "sum_magnitude"),
}


def run_requests(
    spark: SparkSession, source: str, target: str, analyzer: WordAnalyzer
) -> DataFrame:
    """Publish each output as JSON under its name, then publish and return a summary of all outputs.

    The catalog's files are immutable and listed once, so all requests see the same events. The searches
    share the term dictionary, the facets share the matches, and the timelines share the daily totals.
    """
    events = catalog.read_documents(spark, source)
    corpus = Corpus(repartition_if_needed(events, "id"), analyzer)
    corpus, matches, daily_totals, catalog_rows = run_concurrently(
        spark,
        partial(corpus.with_dictionary, requests.TEXT_FIELDS),
        partial(_materialize_facet_matches, corpus),
        partial(shared_days, events),
        events.count,
    )
    inputs = {
        "events": events,
        "corpus": corpus,
        "matches": matches,
        "days": daily_totals,
    }
    with next_version(spark, target) as draft:
        save_tasks = (
            partial(
                _save_output,
                draft,
                name,
                partial(output.compute, inputs[output.source]),
            )
            for name, output in OUTPUTS.items()
        )
        saved = dict(zip(OUTPUTS, run_concurrently(spark, *save_tasks)))
        return _save_output(
            draft, "recap", partial(_summarize_outputs, saved, catalog_rows)
        )


def shared_days(events: DataFrame) -> DataFrame:
    """Materialize the daily totals and coalesce them to a single partition.

    There is only one row per date and magnitude type, so downstream reports can run without a shuffle.
    """
    return materialized(timelines.daily_totals(events)).coalesce(1)


def _materialize_facet_matches(corpus: Corpus) -> DataFrame:
    return materialized(requests.facet_matches(corpus).select(*requests.FACET_COLUMNS))


def _save_output(
    draft: Draft, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    return export_result(draft, name, compute())


def _summarize_outputs(saved: Mapping[str, DataFrame], catalog_rows: int) -> DataFrame:
    """Return each output's row count, total hits and control total. A request without a hit list matches every event."""

    def summarize_output(name: str, df: DataFrame) -> DataFrame:
        output = OUTPUTS[name]
        return df.selectExpr(
            f"{output.request_no} AS request_no",
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{'coalesce(max(total_hits), 0)' if 'total_hits' in df.columns else 'bigint(NULL)'} AS total_hits",
            f"coalesce(sum(double({output.control_column})), 0) AS control_sum",
        )

    summaries = reduce(
        DataFrame.unionByName,
        (summarize_output(name, df) for name, df in saved.items()),
    )
    request_total_hits = F.max("total_hits").over(Window.partitionBy("request_no"))
    return summaries.withColumn(
        "total_hits", F.coalesce(request_total_hits, F.lit(catalog_rows))
    )
