"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs import analysis, catalogs, conversions, reconciliation, refresh
from tremorlake.jobs.backfill import Backfill, publish_history
from tremorlake.jobs.dashboard import publish_dashboard
from tremorlake.jobs.request_suite import run_requests
from tremorlake.jobs.search_requests import run_searches, search_from_feed
from tremorlake.plans.registry import named_queries
from tremorlake.schema import SAVED_SEARCH_SCHEMA, STOP_WORD_SCHEMA
from tremorlake.search.analyzers import Analyzer, GramAnalyzer, WordAnalyzer
from tremorlake.search.index import TextIndex
from tremorlake.search.indexed_catalog import GRAMS, WORDS, indexed_corpus, indexes_of
from tremorlake.search.requests import TEXT_FIELDS
from tremorlake.search.saved import responses
from tremorlake.search.scoring import Corpus
from tremorlake.session import build_session
from tremorlake.sources.catalog import read_documents
from tremorlake.sources.store import load_current_version
from tremorlake.sources.tables import literal_table
from tremorlake.streaming import (
    alerts,
    bursts,
    collector,
    indexer,
    lag,
    publisher,
    rollups,
)
from tremorlake.streaming.runner import AVAILABLE_NOW_TRIGGER, POLL_TRIGGER

MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 60

LIVE_VIEWS = {
    "weeks": partial(rollups.keep_rollup_live, rollup=rollups.WEEKLY_ROLLUP),
    "severity-changes": alerts.track_severity_changes,
    "lag": lag.monitor_ingest_lag,
    "bursts": bursts.detect_bursts,
}

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def backfill(
    spark: SparkSession,
    pages: str,
    target: str,
    as_of: date,
    slices: int = 12,
    min_magnitude: float = 2.0,
) -> DataFrame:
    """Publish historical events before a date as messages, in 30-day slices."""
    plan = Backfill(as_of, slices, min_magnitude=min_magnitude)
    return publish_history(spark, pages, target, plan, slices_per_commit=1)


@command
def collect(
    spark: SparkSession,
    target: str,
    as_of: date,
    pages: str | None = None,
    answers: str | None = None,
    kafka: str | None = None,
    follow: bool = False,
) -> None:
    """Publish the history before a date and the live events, from pages or .geojson responses, to TARGET/topic."""
    publisher.publish_feed(
        spark,
        pages,
        target,
        Backfill(as_of),
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
        answers,
        kafka,
    )


@command
def follow_feed(
    spark: SparkSession, pages: str, target: str, progress: str, follow: bool = False
) -> None:
    """Stage events from the available live pages for `ingest`; with --follow, poll every 60 seconds."""
    collector.follow_feed(
        spark,
        pages,
        target,
        progress,
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
    )


@command
def enrich(
    spark: SparkSession, topic: str, target: str, progress: str, follow: bool = False
) -> None:
    """Append every valid message in a topic to a directory as an enriched document."""
    indexer.enrich_topic(
        spark,
        topic,
        target,
        progress,
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
    )


@command
def upsert(
    spark: SparkSession,
    topic: str,
    catalog: str,
    progress: str,
    start_from: str | None = None,
    index: str | None = None,
    stop_words: str | None = None,
    follow: bool = False,
) -> None:
    """Stream a topic and upsert the latest version of each event into the catalog and its text indexes."""
    analyzer = _build_word_analyzer(spark, stop_words)
    indexer.index_topic(
        spark,
        topic,
        catalog,
        progress,
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
        start_from,
        index,
        analyzer,
    )


@command
def merge(
    spark: SparkSession, topic: str, catalog: str, start_from: str | None = None
) -> DataFrame:
    """Merge an entire topic into the catalog in one batch, and count the outcomes."""
    return (
        catalogs.merge_topic(spark, topic, catalog, start_from)
        .groupBy("outcome")
        .count()
    )


@command
def ingest(
    spark: SparkSession,
    pages: str,
    catalog: str,
    work: str,
    as_of: date,
    follow: bool = False,
) -> None:
    """Build the catalog from feed pages: backfill the history before a date, then ingest the live pages."""
    catalogs.ingest_feed(
        spark,
        pages,
        catalog,
        work,
        Backfill(as_of),
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
    )


@command
def create_catalog(spark: SparkSession, export: str, catalog: str) -> None:
    """Overwrite the catalog with the documents from an export."""
    catalogs.create_from_export(spark, export, catalog)


@command
def compact(spark: SparkSession, catalog: str) -> None:
    """Compact pending changes into the catalog, and print the obsolete directories."""
    print(*catalogs.compact(spark, catalog), sep="\n")


@command
def snapshot(spark: SparkSession, catalog: str, target: str) -> None:
    """Export a JSON snapshot of the catalog, used as the fallback input for the analyses."""
    catalogs.export_snapshot(spark, catalog, target)


@command
def replay(spark: SparkSession, catalog: str, target: str) -> None:
    """Publish every catalog event as a keyed message to a directory or a kafka:// topic."""
    conversions.encode_catalog(spark, catalog, target)


@command
def sample(spark: SparkSession, topic: str, target: str, every: int = 100) -> DataFrame:
    """Count the messages in a topic and save every Nth message (every 100th by default)."""
    return conversions.sample_topic(spark, topic, target, every)


@command
def analyse(
    spark: SparkSession, catalog: str, fallback: str, results: str
) -> DataFrame:
    """Run the batch analyses and export them as JSON and CSV."""
    return analysis.run_analyses(spark, catalog, fallback, results)


@command
def run_all(spark: SparkSession, pages: str, work: str, as_of: date) -> DataFrame:
    """Run the full pipeline from feed pages to exported analyses."""
    return analysis.run_from_feed(spark, pages, work, Backfill(as_of))


@command
def requests(
    spark: SparkSession, catalog: str, results: str, stop_words: str | None = None
) -> DataFrame:
    """Run the five standard search and aggregation requests and save their outputs."""
    return run_requests(
        spark, catalog, results, _build_word_analyzer(spark, stop_words)
    )


@command
def build_index(
    spark: SparkSession,
    catalog: str,
    index: str,
    stop_words: str | None = None,
    grams: bool = False,
) -> None:
    """Build a word index on place and title or, with --grams, an n-gram index for partial matches."""
    _open_text_index(spark, index, stop_words, grams).build(
        read_documents(spark, catalog)
    )


@command
def refresh_index(
    spark: SparkSession,
    topic: str,
    index: str,
    stop_words: str | None = None,
    grams: bool = False,
) -> None:
    """Refresh a stored index with the event inserts and updates from a topic."""
    refresh.refresh_index(_open_text_index(spark, index, stop_words, grams), topic)


@command
def search(
    spark: SparkSession,
    catalog: str,
    text: str,
    stop_words: str | None = None,
    index: str | None = None,
    fuzzy: bool = False,
    grams: bool = False,
    min_magnitude: float | None = None,
    event_type: str | None = None,
    size: int = 10,
    results: str | None = None,
) -> None:
    """Search place and title using whole-word, fuzzy (--fuzzy) or n-gram (--grams) matching."""
    request = {
        "query_text": text,
        "min_magnitude": min_magnitude,
        "max_hits": size,
        "event_type": event_type,
    }
    searches_df = literal_table(
        spark,
        f"{SAVED_SEARCH_SCHEMA}, event_type string",
        [{"search_id": 1, **request}],
    )
    corpus = _load_corpus(spark, catalog, index, stop_words, grams)
    hits = (
        run_searches(corpus, searches_df, results, fuzzy)
        if results
        else responses(corpus, searches_df, fuzzy)
    )
    hits.drop("search_id").orderBy("hit_rank").show(
        max(size, 1), truncate=MAX_COLUMN_WIDTH
    )


@command
def search_all(
    spark: SparkSession,
    catalog: str,
    searches: str,
    results: str,
    stop_words: str | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Run a table of saved searches, and write the requests, the responses and a readable summary."""
    searches_df = _read_saved_searches(spark, searches).withColumn(
        "event_type", F.lit(event_type).cast("string")
    )
    return run_searches(
        _load_corpus(spark, catalog, None, stop_words, grams=False),
        searches_df,
        results,
    )


@command
def search_feed(
    spark: SparkSession,
    pages: str,
    searches: str,
    work: str,
    as_of: date,
    stop_words: str | None = None,
) -> DataFrame:
    """Run the full pipeline from feed pages to stored hits for a table of saved searches."""
    analyzer = _build_word_analyzer(spark, stop_words)
    return search_from_feed(
        spark,
        pages,
        work,
        Backfill(as_of),
        _read_saved_searches(spark, searches),
        analyzer,
    )


@command
def dashboard(
    spark: SparkSession,
    catalog: str,
    searches: str,
    results: str,
    stop_words: str | None = None,
    since: date | None = None,
    before: date | None = None,
    severities: str = "",
) -> None:
    """Save the dashboard panels for all events and each search; --severities takes a list like light,major."""
    searches_df = _read_saved_searches(spark, searches)
    analyzer = _build_word_analyzer(spark, stop_words)
    publish_dashboard(
        spark,
        catalog,
        results,
        searches_df,
        analyzer,
        since,
        before,
        severities.replace(",", " ").split(),
    )


@command
def reconcile(
    spark: SparkSession, pages: str, catalog: str, results: str, as_of: date
) -> DataFrame:
    """Reconcile landed features against the catalog, and save those that are missing from it."""
    report = reconciliation.reconcile(spark, pages, catalog, results, Backfill(as_of))
    return (
        report.read(reconciliation.PAGES)
        .groupBy("phase")
        .sum("features", *reconciliation.FEATURE_OUTCOMES)
    )


@command
def watch(
    spark: SparkSession,
    view: str,
    topic: str,
    target: str,
    progress: str,
    follow: bool = False,
) -> None:
    """Maintain a live view of a topic."""
    LIVE_VIEWS[view](
        spark,
        topic,
        target,
        progress,
        POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER,
    )


@command
def watch_map(
    spark: SparkSession,
    catalog: str,
    topic: str,
    target: str,
    progress: str,
    follow: bool = False,
) -> None:
    """Maintain a catalog's world map rollup as a topic inserts events and updates their locations."""
    trigger = POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER
    rollups.keep_rollup_live(
        spark,
        topic,
        target,
        progress,
        trigger,
        rollup=rollups.MAP_CELL_ROLLUP,
        start_from=catalog,
    )


@command
def watch_searches(
    spark: SparkSession,
    searches: str,
    topic: str,
    target: str,
    progress: str,
    stop_words: str | None = None,
    follow: bool = False,
) -> None:
    """Maintain one alert per saved search and matching incoming event."""
    searches_df = _read_saved_searches(spark, searches)
    analyzer = _build_word_analyzer(spark, stop_words)
    trigger = POLL_TRIGGER if follow else AVAILABLE_NOW_TRIGGER
    alerts.alert_saved_searches(
        spark, topic, target, progress, trigger, searches=searches_df, analyzer=analyzer
    )


@command
def show(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Show a stored table of a catalog, index or live view, such as its rejects."""
    version = load_current_version(spark, location)
    if table not in version.tables:
        raise SystemExit(
            f"The tables at {location} are: {', '.join(version.tables) or 'none'}"
        )
    return version.read(version.tables[table])


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on the tables in a directory; show the result or write it to a new Parquet directory."""
    result = named_queries()[name](spark, data_dir)
    return result.write.parquet(output) if output else result


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = COMMANDS[options.pop("command")](spark or build_session(), **options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tremorlake", description="Ingest, search and analyse seismic events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=function.__doc__,
            description=function.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = {int: int, float: float, date: date.fromisoformat}.get(param_type, str)
    if parameter.name == "name":
        query_help = "\n".join(
            f"{name}: {function.__doc__}" for name, function in named_queries().items()
        )
        parser.add_argument(
            "name", choices=named_queries(), metavar="name", help=query_help
        )
    elif parameter.name == "view":
        parser.add_argument("view", choices=LIVE_VIEWS)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(option, type=converter, default=parameter.default)


def _read_saved_searches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SAVED_SEARCH_SCHEMA).parquet(path)


def _load_corpus(
    spark: SparkSession,
    catalog: str,
    index: str | None,
    stop_words: str | None,
    grams: bool,
) -> Corpus:
    """Load the search corpus, preferring the catalog's own indexes because they are the most up to date."""
    if indexes_of(version := load_current_version(spark, catalog)):
        return indexed_corpus(version, GRAMS if grams else WORDS)
    if index:
        return _open_text_index(spark, index, stop_words, grams).corpus(
            read_documents(spark, catalog)
        )
    return Corpus(
        read_documents(spark, catalog), _build_analyzer(spark, stop_words, grams)
    )


def _build_word_analyzer(spark: SparkSession, stop_words: str | None) -> WordAnalyzer:
    return (
        WordAnalyzer.from_table(spark.read.schema(STOP_WORD_SCHEMA).parquet(stop_words))
        if stop_words
        else WordAnalyzer()
    )


def _build_analyzer(
    spark: SparkSession, stop_words: str | None, grams: bool
) -> Analyzer:
    return GramAnalyzer() if grams else _build_word_analyzer(spark, stop_words)


def _open_text_index(
    spark: SparkSession, path: str, stop_words: str | None, grams: bool
) -> TextIndex:
    return TextIndex(
        spark, path, _build_analyzer(spark, stop_words, grams), TEXT_FIELDS
    )
