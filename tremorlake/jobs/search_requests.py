"""Jobs that run searches and save the results."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs.backfill import Backfill
from tremorlake.search import saved
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.highlights import format_digest_line
from tremorlake.search.indexed_catalog import GRAMS, WORDS, indexed_corpus
from tremorlake.search.requests import FIELD_BOOSTS, TEXT_FIELDS
from tremorlake.search.scoring import Corpus
from tremorlake.session import run_concurrently
from tremorlake.sources.catalog import CATALOG
from tremorlake.sources.results import export_result
from tremorlake.sources.store import load_current_version, next_version
from tremorlake.streaming.indexer import index_topic
from tremorlake.streaming.publisher import publish_feed

SUMMARY_HITS = 10

# Maps each saved-search mode to its index, its field boosts and whether fuzzy matching is enabled.
SEARCH_MODES: Mapping[str, tuple[str, Mapping[str, float], bool]] = {
    "word": (WORDS, FIELD_BOOSTS, False),
    "fuzzy": (WORDS, {"place": 1.0}, True),
    "partial": (GRAMS, {"place": 1.0}, False),
}


def run_searches(
    corpus: Corpus, searches: DataFrame, target: str, fuzzy: bool = False
) -> DataFrame:
    """Publish the searches and their `saved.responses` as JSON, and a summary as text; return the responses."""
    with next_version(searches.sparkSession, target) as draft:
        searches = export_result(draft, "requests", searches)
        responses = export_result(
            draft, "responses", saved.responses(corpus, searches, fuzzy)
        )
        _format_summary(searches, responses).write.text(draft.path("summary.txt"))
    return responses


def search_from_feed(
    spark: SparkSession,
    pages: str,
    work_dir: str,
    plan: Backfill,
    searches: DataFrame,
    analyzer: WordAnalyzer,
) -> DataFrame:
    """Incrementally ingest and index new feed pages under `work_dir`, then save the hits for every search mode."""
    publish_feed(spark, pages, f"{work_dir}/collector", plan)
    catalog_path = f"{work_dir}/catalog"
    topic = f"{work_dir}/collector/topic"
    index_topic(
        spark,
        topic,
        catalog_path,
        f"{work_dir}/indexer-progress",
        index=f"{work_dir}/index",
        analyzer=analyzer,
    )
    catalog = load_current_version(spark, catalog_path)

    def run_search_mode(
        mode: str, index: str, boosts: Mapping[str, float], fuzzy: bool
    ) -> DataFrame:
        hits = saved.top_hits(indexed_corpus(catalog, index), searches, boosts, fuzzy)
        return hits.select(F.lit(mode).alias("search_mode"), "*")

    hits_per_mode = run_concurrently(
        spark,
        *(
            partial(run_search_mode, mode, *config)
            for mode, config in SEARCH_MODES.items()
        ),
    )
    hits = reduce(DataFrame.unionByName, hits_per_mode)
    with next_version(spark, f"{work_dir}/hits") as draft:
        enriched_hits = hits.join(catalog.read(CATALOG), "id").select(
            *hits.columns, "magnitude", "place"
        )
        return export_result(draft, "hits", enriched_hits)


def _format_summary(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Format each search as a heading with its hit count, followed by its top hits and their highlights."""
    heading = F.format_string(
        "Search %d, '%s': %d hits",
        "search_id",
        F.ifnull("query_text", F.lit("")),
        "total_hits",
    )
    highlights = (
        F.concat(F.lit(" " * 6), f"{field}_highlight") for field in TEXT_FIELDS
    )
    rank = F.col("hit_rank")
    lines = F.concat_ws(
        "\n",
        F.when(rank <= 1, heading),
        F.when(rank >= 1, format_digest_line(F.col("score"))),
        *highlights,
    )
    top_hits = responses.filter(rank <= SUMMARY_HITS).join(searches, "search_id")
    return top_hits.orderBy("search_id", "hit_rank").select(lines)
