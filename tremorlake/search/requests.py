"""Ranked, fuzzy and faceted searches over the event catalog."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.events import has_tsunami_flag
from tremorlake.operators.buckets import histogram, top_terms
from tremorlake.operators.ranking import score_ordering, top_hits
from tremorlake.operators.rows import filter_term, filter_range
from tremorlake.search.combining import (
    max_score,
    constant_score,
    field_value_factor,
    sum_scores,
)
from tremorlake.search.highlights import format_digest_line, with_highlights
from tremorlake.search.scoring import Corpus, Match

# The searched fields and the boost applied to a match in each.
FIELD_BOOSTS = {"place": 3.0, "title": 2.0}
TEXT_FIELDS = tuple(FIELD_BOOSTS)

# Default queries for the three standard searches.
RANKED_QUERY = "California"
FACET_QUERY = "Alaska"
FUZZY_CLAUSES = (
    Match("place", "California", boost=2.0, fuzzy=True),
    Match("place", "Alaska", boost=1.5, fuzzy=True),
    Match("place", "Oklahoma", fuzzy=True),
    Match("title", "seismic earthquake", boost=1.2, fuzzy=True),
)

SHOWN_FIELDS = ("title", "magnitude", "place", "time", "depth")
FACET_COLUMNS = ("id", *SHOWN_FIELDS, "latitude", "longitude", "place_terms")


def search_best_field(
    catalog: Corpus,
    query: str,
    boosts: Mapping[str, float] = FIELD_BOOSTS,
    fuzzy: bool = False,
) -> DataFrame:
    """Return the events that match in any field, with each <field>_score and their maximum as `score`."""
    clauses = {
        f"{field}_score": Match(field, query, boost, fuzzy)
        for field, boost in boosts.items()
    }
    return catalog.scored(**clauses).withColumn("score", max_score(*clauses))


def notability_boosts() -> list[Column]:
    """Return optional clauses that boost high-magnitude and tsunami-flagged events."""
    return [
        constant_score(F.col("magnitude") >= 4.5, 2.0),
        constant_score(has_tsunami_flag(), 3.0),
    ]


def ranked_search(
    catalog: Corpus,
    query: str = RANKED_QUERY,
    min_magnitude: float = 2.5,
    size: int = 15,
) -> DataFrame:
    """Return the most relevant earthquakes by place or title, with highlights and a boost for notable ones."""
    hits = filter_term(
        filter_range(search_best_field(catalog, query), "magnitude", min_magnitude),
        "type",
        "earthquake",
    )
    score = sum_scores("score", *notability_boosts()).alias("score")
    boosted = hits.select(
        "id", score, *SHOWN_FIELDS, "tsunami", "place_terms", "title_terms"
    )
    ranked = with_highlights(
        top_hits(boosted, size, score_ordering(F.desc("magnitude"), "id")), *TEXT_FIELDS
    )
    return ranked.select(
        "hit_rank",
        "id",
        "score",
        *SHOWN_FIELDS,
        "tsunami",
        "place_highlight",
        "title_highlight",
        "total_hits",
    )


def fuzzy_search(
    catalog: Corpus,
    clauses: Sequence[Match] = FUZZY_CLAUSES,
    min_magnitude: float = 1.5,
    size: int = 20,
) -> DataFrame:
    """Return the top events that fuzzy-match any clause, with relevance scaled by magnitude."""
    named_clauses = {f"clause_{i}": clause for i, clause in enumerate(clauses)}
    fields = sorted({clause.field for clause in clauses})
    hits = filter_range(catalog.scored(**named_clauses), "magnitude", min_magnitude)
    score = field_value_factor(sum_scores(*named_clauses), "magnitude").alias("score")
    scaled = hits.select(
        "id", score, *SHOWN_FIELDS, "mag_type", *(f"{field}_terms" for field in fields)
    )
    ranked = with_highlights(top_hits(scaled, size, score_ordering("id")), *fields)
    highlights = [f"{field}_highlight" for field in fields]
    return ranked.select(
        "hit_rank", "id", "score", *SHOWN_FIELDS, "mag_type", *highlights, "total_hits"
    )


def facet_matches(
    catalog: Corpus, query: str = FACET_QUERY, min_magnitude: float = 2.0
) -> DataFrame:
    """Return the events whose place contains a query term, as input for the facets below."""
    return filter_range(catalog.matching("place", query), "magnitude", min_magnitude)


def strongest_matches(matches: DataFrame, size: int = 50) -> DataFrame:
    """Return the top matches by magnitude, with the place highlighted."""
    ranked = with_highlights(
        top_hits(matches.select(*FACET_COLUMNS), size, [F.desc("magnitude"), "id"]),
        "place",
    )
    return ranked.select(
        "hit_rank",
        "id",
        *SHOWN_FIELDS,
        "latitude",
        "longitude",
        "place_highlight",
        "total_hits",
    )


def frequent_places(matches: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent exact place values among the matches, and the count of the remaining matches."""
    return top_terms(matches, "place", size, "place_rank")


def magnitude_histogram(matches: DataFrame, width: float = 0.5) -> DataFrame:
    """Count the matches per magnitude bucket, including empty interior buckets."""
    return histogram(matches, "magnitude", width)


def digest(hits_by_request: Mapping[str, DataFrame], size: int = 10) -> DataFrame:
    """Return a summary line for each of the top `size` hits of each request."""
    labeled_hits = (
        hits.withColumn("request_name", F.lit(name))
        for name, hits in hits_by_request.items()
    )
    hits = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_hits
    )
    score = F.col("score") if "score" in hits.columns else F.lit(None).cast("double")
    top_ranked = hits.filter(F.col("hit_rank") <= size)
    return top_ranked.select(
        "request_name", "hit_rank", "id", format_digest_line(score).alias("line")
    )
