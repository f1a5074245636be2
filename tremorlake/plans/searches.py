"""Queries for text analysis, persisted indexes and ranked search."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.jobs.refresh import refresh_index
from tremorlake.jobs.request_suite import run_requests
from tremorlake.jobs.search_requests import run_searches, search_from_feed
from tremorlake.operators.ranking import score_ordering, top_hits
from tremorlake.operators.rows import filter_term, filter_range
from tremorlake.plans import _inputs as inputs
from tremorlake.plans.ingest import HISTORY_PLAN
from tremorlake.reports.profiles import magnitude_stats
from tremorlake.search import highlights, requests, saved, terms
from tremorlake.search.combining import boolean_query, field_value_factor
from tremorlake.search.index import TextIndex
from tremorlake.search.indexed_catalog import indexed_fields
from tremorlake.search.scoring import Corpus, Match
from tremorlake.session import run_concurrently
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.store import load_current_version
from tremorlake.streaming.indexer import index_topic

LONG_TEXT_QUERY = "thing hehely orantion"


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the place and title fields and return each token with its position."""
    corpus = inputs.word_corpus(spark, data_dir)
    return terms.occurrences(corpus.rows, corpus.analyzer, requests.TEXT_FIELDS)


def ngram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partial-match index and return its n-grams."""
    dictionary = _build_index(inputs.ngram_corpus(spark, data_dir)).dictionary()
    return terms.drop_field_totals(dictionary).withColumnRenamed("term", "gram")


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index and return its terms with per-field statistics."""
    return terms.with_field_statistics(
        _build_index(inputs.word_corpus(spark, data_dir)).dictionary()
    )


def term_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term statistics after upserting the topic's events, along with the previous document frequencies."""
    index = _build_index(inputs.word_corpus(spark, data_dir))
    previous_doc_freqs = index.dictionary().selectExpr(
        "field_name", "term", "doc_freq AS previous_doc_freq"
    )
    refresh_index(index, inputs.topic_path(data_dir))
    current_stats = terms.with_field_statistics(index.dictionary())
    return current_stats.join(
        previous_doc_freqs, ["field_name", "term"], "left"
    ).fillna(0, "previous_doc_freq")


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index and score places against 'Oklahoma Junction' using only its postings."""
    return _build_index(inputs.word_corpus(spark, data_dir)).lookup(
        "place", "Oklahoma Junction"
    )


def match_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BM25 scores for places that match any term in 'Alaska Islands'."""
    return (
        inputs.word_corpus(spark, data_dir)
        .scored(score=Match("place", "Alaska Islands"))
        .select("id", "score")
    )


def multi_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search place and title for 'California quarry blast', scoring each hit by its best boosted field."""
    hits = requests.search_best_field(
        inputs.word_corpus(spark, data_dir), "California quarry blast"
    )
    return hits.select("id", "place_score", "title_score", "score")


def bool_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed M2.5+ Alaska events that match 'Islands Gulf', have a high magnitude or are tsunami-flagged."""
    clauses = {
        "in_alaska": Match("place", "Alaska"),
        "offshore": Match("title", "Islands Gulf"),
    }
    hits = inputs.word_corpus(spark, data_dir).scored(**clauses)
    filtered = filter_term(filter_range(hits, "magnitude", 2.5), "status", "reviewed")
    combined = boolean_query(
        filtered,
        ["in_alaska"],
        ["offshore", *requests.notability_boosts()],
        minimum_should_match=1,
    )
    return combined.select("id", "optional_matched", "score")


def function_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search places for 'Oklahoma' and scale the relevance scores by magnitude."""
    hits = inputs.word_corpus(spark, data_dir).scored(
        text_score=Match("place", "Oklahoma")
    )
    return hits.select(
        "id", "text_score", field_value_factor("text_score", "magnitude").alias("score")
    )


def fuzzy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuzzy expansions of each saved search term in the place field."""
    return saved.fuzzy_expansions(
        inputs.word_corpus(spark, data_dir),
        inputs.saved_searches(spark, data_dir),
        "place",
    )


def fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places against the misspelled query 'Califronia Alsaka' using fuzzy matching."""
    hits = inputs.word_corpus(spark, data_dir).scored(
        score=Match("place", "Califronia Alsaka", fuzzy=True)
    )
    return hits.selectExpr(
        "id", "size(array_distinct(place_terms)) AS matched_terms", "score"
    )


def ngram_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places that share an n-gram with 'Alas'."""
    return (
        inputs.ngram_corpus(spark, data_dir)
        .scored(score=Match("place", "Alas"))
        .select("id", "score")
    )


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 documents most relevant to `LONG_TEXT_QUERY`."""
    corpus = Corpus(
        inputs.long_texts(spark, data_dir),
        inputs.word_analyzer(spark, data_dir),
        long_texts=True,
    )
    hits = corpus.scored(score=Match("text", LONG_TEXT_QUERY))
    return top_hits(hits.select("doc_id", "score"), 15, score_ordering("doc_id"))


def highlight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a highlighted fragment from each document that matches any term in `LONG_TEXT_QUERY`."""
    analyzer = inputs.word_analyzer(spark, data_dir)
    return highlights.extract_fragments(
        inputs.long_texts(spark, data_dir), analyzer, "text", LONG_TEXT_QUERY
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most relevant California earthquakes, with boosts and highlights."""
    return requests.ranked_search(inputs.word_corpus(spark, data_dir))


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hits for four fuzzy clauses, with magnitude-scaled scores and highlights."""
    return requests.fuzzy_search(inputs.word_corpus(spark, data_dir))


def facet_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 Alaska events by magnitude, with highlights."""
    return requests.strongest_matches(_facet_matches(spark, data_dir))


def facet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extended magnitude statistics for all matching Alaska events."""
    return magnitude_stats(_facet_matches(spark, data_dir))


def facet_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent Alaska places and the total event count for the remaining places."""
    return requests.frequent_places(_facet_matches(spark, data_dir))


def facet_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude histogram for all matching Alaska events."""
    return requests.magnitude_histogram(_facet_matches(spark, data_dir))


def hit_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 10 hits of each of the three standard searches as one-line summaries."""
    corpus = inputs.word_corpus(spark, data_dir).with_dictionary(requests.TEXT_FIELDS)
    ranked_hits, fuzzy_hits = run_concurrently(
        spark,
        partial(requests.ranked_search, corpus),
        partial(requests.fuzzy_search, corpus),
    )
    strongest_hits = requests.strongest_matches(requests.facet_matches(corpus))
    return requests.digest(
        {
            "ranked_search": ranked_hits,
            "facet_hits": strongest_hits,
            "fuzzy_search": fuzzy_hits,
        }
    )


def request_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard requests, write their 14 outputs and return a summary."""
    analyzer = inputs.word_analyzer(spark, data_dir)
    return run_requests(
        spark, inputs.catalog_path(data_dir), work_folder(spark, "requests"), analyzer
    )


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and capped hit counts for each saved search."""
    corpus = inputs.word_corpus(spark, data_dir)
    return saved.hit_counts(
        corpus.rows, inputs.saved_searches(spark, data_dir), corpus.analyzer
    )


def search_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the matches for each saved search by month."""
    corpus = inputs.word_corpus(spark, data_dir)
    return saved.monthly_matches(
        corpus.rows, inputs.saved_searches(spark, data_dir), corpus.analyzer
    )


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved search across the place and title fields."""
    return saved.top_hits(
        inputs.word_corpus(spark, data_dir),
        inputs.saved_searches(spark, data_dir),
        requests.FIELD_BOOSTS,
    )


def batch_fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved search, using fuzzy matching on the place field."""
    searches = inputs.saved_searches(spark, data_dir)
    return saved.top_hits(
        inputs.word_corpus(spark, data_dir), searches, {"place": 1.0}, fuzzy=True
    )


def batch_partial_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved search, using n-gram matching on the place field."""
    return saved.top_hits(
        inputs.ngram_corpus(spark, data_dir),
        inputs.saved_searches(spark, data_dir),
        {"place": 1.0},
    )


def search_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search over earthquakes and write the responses with boosted scores, highlights and hit counts."""
    earthquake_searches = inputs.saved_searches(spark, data_dir).withColumn(
        "event_type", F.lit("earthquake")
    )
    return run_searches(
        inputs.word_corpus(spark, data_dir),
        earthquake_searches,
        work_folder(spark, "responses"),
    )


def feed_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and index the feed pages, then run the saved searches in word, fuzzy and partial modes."""
    searches = inputs.saved_searches(spark, data_dir)
    analyzer = inputs.word_analyzer(spark, data_dir)
    work_dir = work_folder(spark, "search-service")
    return search_from_feed(
        spark, inputs.pages_path(data_dir), work_dir, HISTORY_PLAN, searches, analyzer
    )


def stream_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each stored place and title with its indexed terms and n-gram counts."""
    work_dir = work_folder(spark, "indexer")
    analyzer = inputs.word_analyzer(spark, data_dir)
    options = {
        "start_from": inputs.catalog_path(data_dir),
        "index": f"{work_dir}/index",
        "analyzer": analyzer,
    }
    index_topic(
        spark,
        inputs.topic_path(data_dir),
        f"{work_dir}/catalog",
        f"{work_dir}/progress",
        **options,
    )
    return indexed_fields(load_current_version(spark, f"{work_dir}/catalog"))


def _build_index(corpus: Corpus) -> TextIndex:
    spark = corpus.rows.sparkSession
    index = TextIndex(
        spark, work_folder(spark, "index"), corpus.analyzer, requests.TEXT_FIELDS
    )
    index.build(corpus.rows)
    return index


def _facet_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.facet_matches(inputs.word_corpus(spark, data_dir))
