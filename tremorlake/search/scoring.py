"""BM25 scoring of a table against a single query.

A search has two phases. The first computes statistics for the query terms over the whole
table, or looks them up in a stored dictionary; the result is at most 50 rows per query word. The
second scores each row independently with those statistics. No row is shuffled, however frequent a term
is, and filters on the hits are pushed down to the scan without affecting the statistics.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tremorlake.functions import text
from tremorlake.operators.rows import MAX_LOOKUP_VALUES, any_of, lookup_filter
from tremorlake.search import terms
from tremorlake.search.analyzers import AnalysedQuery, Analyzer
from tremorlake.search.expansion import expand_fuzzy_terms_by_scan
from tremorlake.sources.scratch import materialized


@dataclass(frozen=True)
class Match:
    """A clause that matches if the field contains any term of the text; the term scores are summed."""

    field: str
    text: str
    boost: float = 1.0
    fuzzy: bool = False


@dataclass(frozen=True)
class Corpus:
    """A searchable table.

    A stored index's `dictionary` avoids the statistics scan, and its `postings` let a search for
    rare terms read only the rows that contain them. Set `long_texts` when tokenizing costs far more
    than materializing the matched terms: both phases then share one pass, and the hits omit
    the searched text columns.
    """

    rows: DataFrame
    analyzer: Analyzer
    dictionary: DataFrame | None = None
    postings: DataFrame | None = None
    long_texts: bool = False

    def frequencies(self, term_filter: terms.TermFilter) -> DataFrame:
        """Return a dictionary covering at least the terms in `term_filter`, computing it if none is stored."""
        if self.dictionary is not None:
            return self.dictionary
        return terms.document_frequencies(
            terms.with_terms(self.rows, self.analyzer, term_filter), term_filter
        )

    def with_dictionary(self, fields: Sequence[str]) -> "Corpus":
        """Return a copy of this corpus with a materialized dictionary of `fields`, for reuse across searches."""
        return replace(
            self, dictionary=materialized(self.frequencies(dict.fromkeys(fields)))
        )

    def matching(self, field: str, query: str) -> DataFrame:
        """Return the unscored rows whose field contains any term of `query`, with those terms as <field>_terms."""
        [tokens] = self.analyzer.analyse(self.rows.sparkSession, [query])
        return terms.filter_by_terms(
            self.rows, self.analyzer, {field: set(chain(*tokens.values()))}
        )

    def scored(self, **clauses: Match) -> DataFrame:
        """Return the rows that match any clause, with one BM25 score column per clause.

        A score is null where its clause does not match. For each searched field, <field>_terms
        lists the row's terms that match any clause on that field.
        """
        texts = [clause.text for clause in clauses.values()]
        queries = dict(
            zip(clauses.values(), self.analyzer.analyse(self.rows.sparkSession, texts))
        )
        term_filter = _terms_to_count(queries)
        if self.long_texts:
            analysed = materialized(
                terms.with_terms(self.rows, self.analyzer, term_filter).drop(
                    *term_filter
                )
            )
            weights = _Weights(
                queries,
                terms.document_frequencies(analysed, term_filter),
                self.analyzer,
            )
            hit_terms = {
                f"{f}_terms": F.expr(text.filter_terms(f"{f}_terms", term_set))
                for f, term_set in weights.wanted().items()
            }
            hits = analysed.withColumns(hit_terms).filter(terms.has_terms(term_filter))
        else:
            weights = _Weights(queries, self.frequencies(term_filter), self.analyzer)
            hits = terms.filter_by_terms(
                self._candidates(weights), self.analyzer, weights.wanted()
            )
        return hits.selectExpr(
            "*",
            *(f"{weights.score(clause)} AS {name}" for name, clause in clauses.items()),
        )

    def _candidates(self, weights: "_Weights") -> DataFrame:
        """Prefilter the rows using the postings, if any. Once matches span most pages, a full scan is cheaper."""
        if self.postings is None or weights.most_matches() > MAX_LOOKUP_VALUES:
            return self.rows
        query_postings = self.postings.filter(
            any_of("term", set().union(*weights.wanted().values()))
        )
        return self.rows.filter(
            lookup_filter(
                query_postings.filter(F.col("field_name").isin(*weights.wanted())), "id"
            )
        )


def _terms_to_count(queries: Mapping[Match, AnalysedQuery]) -> terms.TermFilter:
    """Return each field's query terms, or None (all terms) for a field that needs fuzzy expansion."""
    terms_by_field = defaultdict(set)
    for clause, tokens in queries.items():
        terms_by_field[clause.field].update(*tokens.values())
    return {
        **terms_by_field,
        **{clause.field: None for clause in queries if clause.fuzzy},
    }


@dataclass(frozen=True)
class _TermGroup:
    """Terms whose occurrences are combined and scored as a single term."""

    terms: frozenset[str]
    weight: float
    doc_freq: int


class _Weights:
    """Builds the scoring expressions for a set of clauses from their dictionary statistics."""

    def __init__(
        self,
        queries: Mapping[Match, AnalysedQuery],
        dictionary: DataFrame,
        analyzer: Analyzer,
    ):
        self._found = self._look_up(queries, dictionary)
        self._units = {
            clause: [
                group
                for token_terms in tokens.values()
                for group in self._units_of(clause, token_terms, analyzer.pools_terms)
            ]
            for clause, tokens in queries.items()
        }

    def wanted(self) -> terms.TermFilter:
        """Return the terms searched in each field, across all clauses."""
        terms_by_field = defaultdict(set)
        for clause, groups in self._units.items():
            terms_by_field[clause.field].update(*(group.terms for group in groups))
        return terms_by_field

    def most_matches(self) -> int:
        return sum(
            row.doc_freq
            for (_, term), rows in self._found.items()
            if term != terms.FIELD_TOTAL_TERM
            for row in rows
        )

    def score(self, clause: Match) -> str:
        """Return SQL that sums the scores of the term groups a row matches, or yields null if it matches none."""
        groups = self._units[clause]
        if not groups:
            return "double(NULL)"
        group_ids = defaultdict(list)
        for group_id, group in enumerate(groups):
            for term in sorted(group.terms):
                group_ids[term].append(str(group_id))
        map_args = ", ".join(
            f"{text.to_sql_literals(term)}, array({', '.join(ids)})"
            for term, ids in group_ids.items()
        )
        matched = f"flatten(transform({clause.field}_terms, term -> coalesce(map({map_args})[term], array())))"

        [total] = self._found[clause.field, terms.FIELD_TOTAL_TERM]
        weights = ", ".join(
            f"{group.weight!r}D * {text.bm25_idf(group.doc_freq, total.doc_freq)}"
            for group in groups
        )
        mean_length = f"{total.occurrences / total.doc_freq!r}D"
        term_count = "size(held) - size(array_remove(held, unit))"
        saturation = text.bm25_tf(term_count, f"{clause.field}_length", mean_length)
        add_score = f"(score, unit) -> score + array({weights})[unit] * {saturation}"
        return text.let(
            "held",
            matched,
            f"if(size(held) = 0, NULL, aggregate(array_distinct(held), 0D, {add_score}))",
        )

    @staticmethod
    def _look_up(
        queries: Mapping[Match, AnalysedQuery], dictionary: DataFrame
    ) -> dict[tuple[str, str], list[Row]]:
        """Map each (field, query term) to its exact dictionary row, plus fuzzy expansions if any clause is fuzzy."""
        lookup_keys = {
            (clause.field, term)
            for clause, tokens in queries.items()
            for term in chain([terms.FIELD_TOTAL_TERM], *tokens.values())
        }
        if any(clause.fuzzy for clause in queries):
            entries = expand_fuzzy_terms_by_scan(sorted(lookup_keys), dictionary)
        else:
            exact_matches = dictionary.filter(
                text.is_one_of("term", {term for _, term in lookup_keys})
            )
            entries = exact_matches.selectExpr(
                "*", "term AS query_term", "1D AS weight"
            )
        entries_by_key = defaultdict(list)
        for row in sorted(entries.collect(), key=lambda row: row.term):
            entries_by_key[row.field_name, row.query_term].append(row)
        return entries_by_key

    def _units_of(
        self, clause: Match, token_terms: Sequence[str], pooled: bool
    ) -> list[_TermGroup]:
        """Build the term groups for one query token.

        All its expansions share the highest document frequency among them, so that a rare misspelling does not
        outrank the exact term.
        """
        entries = [
            row
            for term in token_terms
            for row in self._found[clause.field, term]
            if clause.fuzzy or row.term == term
        ]
        groups = [entries] if pooled and entries else [[row] for row in entries]
        return [
            _TermGroup(
                terms=frozenset(row.term for row in group),
                weight=clause.boost * max(row.weight for row in group),
                doc_freq=max(row.doc_freq for row in entries),
            )
            for group in groups
        ]
