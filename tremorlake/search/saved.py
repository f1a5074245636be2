"""Batch execution of a table of saved searches in one job.

Events are matched to searches by an equi-join on terms, so the number of catalog scans does not depend on the
number of searches. Before that join, events that are equivalent for every search are aggregated or pruned.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import text, utc
from tremorlake.functions.measures import weighted_mean
from tremorlake.operators.buckets import fill_calendar, summarise
from tremorlake.operators.ranking import score_ordering, top_k_per_group
from tremorlake.operators.rows import drop_nulls, collect_if_small
from tremorlake.operators.series import running_total
from tremorlake.search import terms
from tremorlake.search.analyzers import Analyzer, WordAnalyzer
from tremorlake.search.combining import max_score, sum_scores
from tremorlake.search.expansion import expand_fuzzy_terms, expand_exact_terms
from tremorlake.search.highlights import with_highlights
from tremorlake.search.requests import (
    FIELD_BOOSTS,
    SHOWN_FIELDS,
    TEXT_FIELDS,
    notability_boosts,
)
from tremorlake.search.scoring import Corpus
from tremorlake.session import shuffle_partitions
from tremorlake.sources.scratch import materialized

DEFAULT_MAX_HITS = 10
REPORTED_HITS_CAP = 10_000

# Up to this many search terms are inlined into the event scan, which lets more events be grouped
# before the join. Above the limit the joins do all the filtering, with the same result.
MAX_INLINED_TERMS = 20_000

PASSES_FLOOR = "min_magnitude IS NULL OR magnitude >= min_magnitude"


def top_hits(
    catalog: Corpus,
    searches: DataFrame,
    boosts: Mapping[str, float],
    fuzzy: bool = False,
) -> DataFrame:
    """Return each search's top `max_hits` events that meet its `min_magnitude`, scored by their best boosted field."""
    active_searches = searches.fillna(DEFAULT_MAX_HITS, ["max_hits"]).filter(
        "max_hits > 0"
    )
    batch = _SearchBatch(catalog, active_searches, boosts, fuzzy)
    return batch.first_of(batch.scores(), score_ordering("id")).select(
        "search_id", "hit_rank", "id", "score"
    )


def responses(catalog: Corpus, searches: DataFrame, fuzzy: bool = False) -> DataFrame:
    """Run every search like `requests.ranked_search`, filtering by its `event_type` unless that is null.

    A search that returns no hits gets a single row of rank 0, which holds only its total.
    """
    batch = _SearchBatch(
        catalog, searches.fillna(DEFAULT_MAX_HITS, ["max_hits"]), FIELD_BOOSTS, fuzzy
    )

    def filter_event_type(df: DataFrame) -> DataFrame:
        joined = df.join(searches.select("search_id", "event_type"), "search_id")
        return joined.filter("event_type IS NULL OR type = event_type")

    scores = filter_event_type(batch.scores(telling=["magnitude", "tsunami", "type"]))
    boosted = scores.withColumn("score", sum_scores("score", *notability_boosts()))
    ranked = batch.first_of(
        boosted, score_ordering(F.desc_nulls_last("magnitude"), "id")
    )
    hits = ranked.select("search_id", "hit_rank", "id", "score").join(
        catalog.rows, "id"
    )
    hit_terms = {
        f"{f}_terms": F.array_intersect(
            F.expr(catalog.analyzer.tokens(f)), f"{f}_terms"
        )
        for f in TEXT_FIELDS
    }
    highlighted = with_highlights(
        hits.join(batch.terms(), "search_id").withColumns(hit_terms), *TEXT_FIELDS
    )

    totals = (
        filter_event_type(batch.counts(["type"]))
        .groupBy("search_id")
        .agg(F.sum("events").alias("total_hits"))
    )
    results = (
        searches.select("search_id")
        .join(totals, "search_id", "left")
        .join(highlighted, "search_id", "left")
    )
    hit_columns = [
        "id",
        "score",
        *SHOWN_FIELDS,
        "tsunami",
        *(f"{field}_highlight" for field in TEXT_FIELDS),
    ]
    return results.fillna(0, ["hit_rank", "total_hits"]).select(
        "search_id", "hit_rank", "total_hits", *hit_columns
    )


def fuzzy_expansions(catalog: Corpus, searches: DataFrame, field: str) -> DataFrame:
    """Return the fuzzy expansions found in `field` for every token of any search."""
    expansions = _expand_query_tokens(
        catalog, _with_tokens(searches, catalog.analyzer), [field], fuzzy=True
    )
    return terms.drop_field_totals(expansions).select(
        "query_term", "term", "edits", "weight", "doc_freq"
    )


def hit_counts(
    events: DataFrame,
    searches: DataFrame,
    analyzer: WordAnalyzer,
    cap: int = REPORTED_HITS_CAP,
) -> DataFrame:
    """Return each search's exact match count and the count shown on a result page, limited to `cap`."""
    event_counts = summarise(
        with_searched_terms(events, searches, analyzer), ["held", "magnitude"]
    )
    totals = (
        matches(event_counts, searches, analyzer)
        .groupBy("search_id")
        .agg(F.sum("events").alias("found"))
    )
    return searches.join(totals, "search_id", "left").selectExpr(
        "search_id",
        "coalesce(found, 0) AS total_hits",
        f"least(total_hits, {cap}) AS reported_hits",
        f"if(total_hits > {cap}, 'gte', 'eq') AS relation",
    )


def monthly_matches(
    events: DataFrame, searches: DataFrame, analyzer: WordAnalyzer
) -> DataFrame:
    """Count each search's matches per month, from its first matching month to its last, with a running total."""
    event_counts = summarise(
        with_searched_terms(drop_nulls(events, "time"), searches, analyzer),
        ["held", "magnitude", utc.period_start("time", "month").alias("month")],
    )
    months = (
        matches(event_counts, searches, analyzer)
        .groupBy("search_id", "month")
        .agg(
            F.sum("events").alias("events"),
            weighted_mean("magnitude", "events").alias("mean_magnitude"),
        )
    )
    return fill_calendar(months, "month", "month", by=["search_id"]).select(
        "search_id",
        utc.month_key("month").alias("month_key"),
        "events",
        "mean_magnitude",
        running_total("events", "month", by=["search_id"]).alias("running_total"),
    )


def with_searched_terms(
    events: DataFrame, searches: DataFrame, analyzer: WordAnalyzer
) -> DataFrame:
    """Return the events that may match a search, with the distinct terms of place and title as `held`."""
    search_terms = _collect_search_terms(_with_tokens(searches, analyzer), analyzer)
    concatenated = events.withColumn("all_text", F.concat_ws(" ", *TEXT_FIELDS))
    matching = terms.filter_by_terms(concatenated, analyzer, {"all_text": search_terms})
    return matching.select(
        *events.columns, F.expr("sort_array(array_distinct(all_text_terms)) AS held")
    )


def matches(
    events: DataFrame, searches: DataFrame, analyzer: WordAnalyzer
) -> DataFrame:
    """Return each row of `with_searched_terms` once per search that it matches. Supports streaming input.

    The join emits one row per shared term. Keeping only the row for the smallest shared term
    deduplicates the pairs without a shuffle.
    """
    search_terms = _with_tokens(searches, analyzer).withColumn(
        "term", F.explode("tokens")
    )
    return (
        events.withColumn("term", F.explode("held"))
        .join(search_terms, "term")
        .filter(PASSES_FLOOR)
        .filter("term = array_min(array_intersect(held, tokens))")
        .select("search_id", *events.drop("held").columns)
    )


class _SearchBatch:
    """The term weights of a batch of searches, and the events that contain any of those terms."""

    def __init__(
        self,
        catalog: Corpus,
        searches: DataFrame,
        boosts: Mapping[str, float],
        fuzzy: bool,
    ):
        self._fields = list(boosts)
        self._weights = materialized(
            _weights(catalog, _with_tokens(searches, catalog.analyzer), boosts, fuzzy)
        )
        rows = collect_if_small(
            self._weights.select("term", "min_magnitude", "max_hits"), MAX_INLINED_TERMS
        )
        if rows is None:
            search_terms, self._floors, hit_limits = (
                None,
                None,
                self._weights.agg(F.max("max_hits")).first(),
            )
        else:
            search_terms = {row.term for row in rows}
            self._floors = {row.min_magnitude for row in rows} - {None}
            hit_limits = [row.max_hits for row in rows]
        self._joinable_weights = (
            self._weights if rows is None else F.broadcast(self._weights)
        )
        self._most_hits = max([1, *hit_limits])
        self._matching = terms.filter_by_terms(
            catalog.rows, catalog.analyzer, dict.fromkeys(boosts, search_terms)
        )

    def scores(self, telling: Sequence[str] = ()) -> DataFrame:
        """Score the candidate hits, assuming that ranking depends only on the score and the `telling` columns."""
        hit_keys = ["id", "search_id", "max_hits", *telling]
        candidates = _top_hit_candidates(
            self._matching, self._fields, self._floors, self._most_hits, telling
        )
        field_scores = (
            F.expr(f"sum(if(field_name = '{field}', score, NULL))")
            for field in self._fields
        )
        return (
            self._meetings(candidates, "id", "tie_rank", *telling)
            .filter("tie_rank <= max_hits")
            .groupBy(
                *hit_keys, "field_name", "unit", "weight", "field_length", "mean_length"
            )
            .agg(F.expr(f"weight * {text.bm25_tf('count(*)')} AS score"))
            .groupBy(*hit_keys)
            .agg(max_score(*field_scores).alias("score"))
        )

    def first_of(self, scores: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        return top_k_per_group(
            scores, ["search_id"], self._most_hits, order, "hit_rank"
        ).filter("hit_rank <= max_hits")

    def counts(self, by: Sequence[str]) -> DataFrame:
        """Return rows of search_id, the `by` columns and `events`, counting each match of a search once."""
        group_keys = [
            "magnitude",
            *by,
            *(
                f"{field}_{suffix}"
                for field in self._fields
                for suffix in ("terms", "length")
            ),
        ]
        grouped = summarise(self._matching, group_keys).withColumn(
            "kind", F.struct(*group_keys)
        )
        return (
            self._meetings(grouped, "kind", "events", *by)
            .select("search_id", "kind", "events", *by)
            .distinct()
        )

    def terms(self) -> DataFrame:
        """Return each search's terms per field as <field>_terms."""
        term_sets = (
            F.expr(f"collect_set(if(field_name = '{f}', term, NULL)) AS {f}_terms")
            for f in self._fields
        )
        return self._weights.groupBy("search_id").agg(*term_sets)

    def _meetings(self, df: DataFrame, *keep: str) -> DataFrame:
        """Join each row's terms to the search weights on field and term, then apply each search's `min_magnitude`."""
        fields = terms.explode_fields(
            df, self._fields, *dict.fromkeys(["magnitude", *keep])
        )
        exploded = fields.withColumn("term", F.explode("terms"))
        return exploded.join(self._joinable_weights, ["field_name", "term"]).filter(
            PASSES_FLOOR
        )


def _with_tokens(searches: DataFrame, analyzer: Analyzer) -> DataFrame:
    return searches.selectExpr(
        "* EXCEPT (query_text)",
        f"array_distinct({analyzer.tokens('query_text')}) AS tokens",
    )


def _collect_search_terms(searches: DataFrame, analyzer: Analyzer) -> set[str] | None:
    """Collect the terms of the tokenized searches, or return None if there are too many to inline in a query plan."""
    rows = collect_if_small(
        searches.selectExpr(f"explode({analyzer.terms('tokens')}) AS term"),
        MAX_INLINED_TERMS,
    )
    return None if rows is None else {row.term for row in rows}


def _expand_query_tokens(
    catalog: Corpus, searches: DataFrame, fields: Sequence[str], fuzzy: bool
) -> DataFrame:
    """Expand each query token to its dictionary rows in each field, and include the field totals."""
    queries = (
        searches.select(
            F.explode(F.array_append("tokens", terms.FIELD_TOTAL_TERM)).alias(
                "query_term"
            )
        )
        .distinct()
        .withColumn("field_name", F.explode(F.lit(list(fields))))
    )
    if fuzzy:
        return expand_fuzzy_terms(queries, catalog.frequencies(dict.fromkeys(fields)))
    search_terms = _collect_search_terms(searches, catalog.analyzer)
    return expand_exact_terms(
        queries,
        catalog.frequencies(dict.fromkeys(fields, search_terms)),
        catalog.analyzer,
    )


def _weights(
    catalog: Corpus, searches: DataFrame, boosts: Mapping[str, float], fuzzy: bool
) -> DataFrame:
    """Compute each term's weight per search and field. Terms that share a `unit` are counted together."""
    boost = f"map({', '.join(f'{text.to_sql_literals(field)}, {float(value)}D' for field, value in boosts.items())})[field_name]"
    total_sql = f"max(if(term = '{terms.FIELD_TOTAL_TERM}', {{}}, NULL)) OVER (PARTITION BY field_name)".format
    stats = {
        "field_docs": F.expr(total_sql("doc_freq")),
        "mean_length": F.expr(total_sql("occurrences / doc_freq")),
    }
    max_doc_freq = F.max("doc_freq").over(
        Window.partitionBy("field_name", "query_term")
    )
    return (
        terms.drop_field_totals(
            _expand_query_tokens(catalog, searches, list(boosts), fuzzy).withColumns(
                stats
            )
        )
        .withColumn("doc_freq", max_doc_freq)
        .join(searches.withColumn("query_term", F.explode("tokens")), "query_term")
        .selectExpr(
            *(
                "search_id",
                "min_magnitude",
                "max_hits",
                "field_name",
                "term",
                "mean_length",
            ),
            (
                "query_term AS unit"
                if catalog.analyzer.pools_terms
                else "query_term || ' ' || term AS unit"
            ),
            f"{boost} * weight * {text.bm25_idf()} AS weight",
        )
    )


def _top_hit_candidates(
    matching: DataFrame,
    fields: Sequence[str],
    thresholds: Collection[float] | None,
    max_hits: int,
    telling: Sequence[str],
) -> DataFrame:
    """Return the events that can rank in the top `max_hits` of any search.

    Events with the same search terms and field lengths that meet the same magnitude thresholds tie in every
    search. Ties are broken by ascending id, so only the lowest ids of each such group can be hits.
    """
    if thresholds is None:
        magnitude_bucket = "magnitude"
    else:
        magnitude_bucket = f"size(filter(array({', '.join(f'{t!r}D' for t in sorted(thresholds))}), at -> magnitude >= at))"
    key_parts = ", '|', ".join(
        f"if(size({f}_terms) > 0, string({f}_length), ''), sort_array({f}_terms)"
        for f in fields
    )
    keyed = matching.selectExpr(
        "*", f"concat_ws(' ', {key_parts}) AS kind", f"{magnitude_bucket} AS passed"
    )
    candidates = top_k_per_group(
        keyed, ["kind", "passed", *telling], max_hits, ["id"], "tie_rank"
    )
    # Repartition by id so that the downstream sums over each event's terms need no further shuffle.
    return candidates.repartition(shuffle_partitions(candidates.sparkSession), "id")
