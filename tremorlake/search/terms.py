"""Term tables: the occurrences, postings and dictionary of text fields.

A dictionary has one row per field and term with its `doc_freq` and `occurrences`. Each field also
has a totals row with the sentinel term `FIELD_TOTAL_TERM`: its `doc_freq` is the number of rows with
a token in the field and its `occurrences` is their total token count. This lets term-level and
field-level statistics share the same aggregation and update logic.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import text
from tremorlake.search.analyzers import Analyzer, WordAnalyzer

FIELD_TOTAL_TERM = ""

# Maps each field to the terms to keep, or to None to keep all terms.
TermFilter = Mapping[str, Collection[str] | None]


def occurrences(
    df: DataFrame, analyzer: WordAnalyzer, fields: Sequence[str]
) -> DataFrame:
    """Return one row per term occurrence, with its position in the field (counting stop words)."""
    return (
        df.unpivot("id", list(fields), "field_name", "text")
        .selectExpr(
            "id", "field_name", f"posexplode({text.words('text')}) AS (position, term)"
        )
        .filter(f"NOT {text.is_one_of('term', analyzer.stop_words)}")
        .selectExpr("id", "field_name", "position + 1 AS word_no", "term")
    )


def with_terms(df: DataFrame, analyzer: Analyzer, term_filter: TermFilter) -> DataFrame:
    """Add <field>_length (the token count) and <field>_terms (matching terms, including duplicates)."""
    for field, terms in term_filter.items():
        df = _with_field_terms(df, analyzer, field, field, terms)
    return df


def filter_by_terms(
    df: DataFrame, analyzer: Analyzer, term_filter: TermFilter
) -> DataFrame:
    """Add the `with_terms` columns, keeping only rows that contain a matching term.

    Most fields without a matching term are never tokenised, so their length is unreliable.
    """
    prefilters = {
        field: "true" if terms is None else text.may_contain_any(field, terms)
        for field, terms in term_filter.items()
    }
    df = df.filter(" OR ".join(prefilters.values()))
    for field, terms in term_filter.items():
        source_expr = (
            field
            if len(term_filter) == 1
            else f"if({prefilters[field]}, {field}, NULL)"
        )
        df = _with_field_terms(df, analyzer, field, source_expr, terms)
    return df.filter(has_terms(term_filter))


def has_terms(fields: Collection[str]) -> str:
    """Return a SQL predicate that checks whether a `with_terms` row has a term in any of the fields."""
    return " OR ".join(f"size({field}_terms) > 0" for field in fields)


def explode_fields(
    analysed_df: DataFrame, fields: Collection[str], *keep: str
) -> DataFrame:
    """Unpivot `with_terms` output to one row per field with tokens: `keep`, field_name, field_length, terms."""
    stack_args = ", ".join(
        f"'{field}', {field}_length, {field}_terms" for field in fields
    )
    stack_expr = (
        f"stack({len(fields)}, {stack_args}) AS (field_name, field_length, terms)"
    )
    return analysed_df.selectExpr(*keep, stack_expr).filter("field_length > 0")


def document_frequencies(analysed_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Build a minimal dictionary for scoring from `with_terms` output. Only totals rows have `occurrences`."""
    term_expr = (
        f"explode(array_append(array_distinct(terms), '{FIELD_TOTAL_TERM}')) AS term"
    )
    return (
        explode_fields(analysed_df, fields)
        .selectExpr("field_name", "field_length", term_expr)
        .groupBy("field_name", "term")
        .agg(
            F.expr("count(*) AS doc_freq"),
            F.expr(
                f"sum(if(term = '{FIELD_TOTAL_TERM}', field_length, NULL)) AS occurrences"
            ),
        )
    )


def drop_field_totals(dictionary: DataFrame) -> DataFrame:
    """Remove the per-field totals rows from a dictionary."""
    return dictionary.filter(F.col("term") != FIELD_TOTAL_TERM)


def with_field_statistics(dictionary: DataFrame) -> DataFrame:
    """Return the term rows with `field_docs` (count of rows with a token in the field) and their `mean_length`."""
    totals_df = dictionary.filter(F.col("term") == FIELD_TOTAL_TERM)
    stats_exprs = ("doc_freq AS field_docs", "occurrences / doc_freq AS mean_length")
    field_stats_df = totals_df.selectExpr("field_name", *stats_exprs)
    return drop_field_totals(dictionary).join(F.broadcast(field_stats_df), "field_name")


def _with_field_terms(
    df: DataFrame,
    analyzer: Analyzer,
    field: str,
    source_expr: str,
    terms: Collection[str] | None,
) -> DataFrame:
    """Add one field's length and terms, using a generator so that downstream filters do not re-tokenise."""
    tokens_expr = f"transform(array(coalesce({source_expr}, '')), source -> {analyzer.tokens('source')})"
    struct_fields = f"size(tokens) AS {field}_length, {analyzer.terms('tokens', terms)} AS {field}_terms"
    return df.selectExpr(
        "*", f"inline(transform({tokens_expr}, tokens -> struct({struct_fields})))"
    )
