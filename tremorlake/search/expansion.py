"""Query expansion: map query tokens to matching dictionary terms.

These functions take (field_name, query_term) pairs and return them joined to dictionary rows, with
a `weight` that measures how closely the term matches the query term.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.spelling import allowed_edits, blocking_keys, edit_distance
from tremorlake.functions.text import to_sql_literals
from tremorlake.operators.ranking import top_k_per_group
from tremorlake.operators.rows import with_column_evaluated_once
from tremorlake.search.analyzers import Analyzer
from tremorlake.search.terms import FIELD_TOTAL_TERM

# A fuzzy query term expands to at most this many of its closest matches.
MAX_EXPANSIONS = 50


def expand_exact_terms(
    queries: DataFrame, dictionary: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Expand each query token to the terms the analyzer derives from it: the word itself or its n-grams."""
    tokens_sql = "array(query_term)"
    terms_sql = f"if(query_term = '{FIELD_TOTAL_TERM}', {tokens_sql}, array_distinct({analyzer.terms(tokens_sql)}))"
    terms = queries.selectExpr("*", f"explode({terms_sql}) AS term", "1D AS weight")
    return terms.join(dictionary, ["field_name", "term"])


def expand_fuzzy_terms(
    queries: DataFrame, dictionary: DataFrame, max_expansions: int = MAX_EXPANSIONS
) -> DataFrame:
    """Expand each query term to its closest dictionary terms within the allowed edit distance (`edits`).

    Candidates are joined on blocking keys, so the cost scales with the vocabulary size and query
    count rather than their product. Edit distance is then computed on the full words.
    """
    keyed_terms = dictionary.selectExpr(
        "*", f"explode({blocking_keys('term')}) AS block"
    )
    keyed_queries = queries.selectExpr(
        "*", f"explode(array_distinct({blocking_keys('query_term')})) AS block"
    )
    candidates = (
        keyed_terms.join(keyed_queries, ["field_name", "block"])
        .filter(
            f"abs(length(term) - length(query_term)) <= {allowed_edits('query_term')}"
        )
        .drop("block")
        .distinct()
    )
    return _top_expansions(candidates, max_expansions)


def expand_fuzzy_terms_by_scan(
    queries: Iterable[tuple[str, str]], dictionary: DataFrame
) -> DataFrame:
    """Like `expand_fuzzy_terms`, but scan for one search's few (field, term) pairs without blocking keys or a join."""
    structs = ", ".join(
        f"struct({to_sql_literals(field)} AS asked_in, {to_sql_literals(term)} AS query_term)"
        for field, term in queries
    )
    max_edits = allowed_edits("query_term")
    # A transposition costs two Levenshtein edits, so doubling the limit drops no valid matches.
    prefilter = f"abs(length(term) - length(query_term)) <= {max_edits} AND levenshtein(term, query_term) <= 2 * {max_edits}"
    candidates = dictionary.selectExpr("*", f"inline(array({structs}))").filter(
        f"asked_in = field_name AND {prefilter}"
    )
    return _top_expansions(candidates, MAX_EXPANSIONS)


def _top_expansions(candidates: DataFrame, max_expansions: int) -> DataFrame:
    edits = F.expr(f"if(query_term = term, 0, {edit_distance('query_term', 'term')})")
    matches = (
        with_column_evaluated_once(candidates, "edits", edits)
        .filter(f"edits <= {allowed_edits('query_term')}")
        .selectExpr(
            "*",
            "if(edits = 0, 1D, 1 - edits / least(length(query_term), length(term))) AS weight",
        )
    )
    order = [F.desc("weight"), "term"]
    return top_k_per_group(
        matches, ["field_name", "query_term"], max_expansions, order, "closeness"
    ).drop("closeness")
