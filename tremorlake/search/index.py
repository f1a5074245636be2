"""Persistent inverted index: postings and a term dictionary, always committed together."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions import text
from tremorlake.operators.rows import lookup_filter
from tremorlake.schema import ARRIVAL_TYPE
from tremorlake.search import terms
from tremorlake.search.analyzers import Analyzer
from tremorlake.search.scoring import Corpus
from tremorlake.search.segments import build_posting_lists
from tremorlake.session import cached
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import (
    Table,
    Version,
    load_current_version,
    next_version,
    load_version,
)
from tremorlake.sources.tables import literal_table

# A lookup reads one page of each segment that contains the term. After compaction, files hold term ranges,
# and sorting by id lets a very frequent term span several files.
POSTINGS = Table(
    "postings",
    "id string, field_name string, term string, term_count int, field_length int",
    key=["id"],
    sort_by=["term", "id"],
    packed_as="ids",
)
DICTIONARY = Table(
    "dictionary",
    "field_name string, term string, doc_freq bigint, occurrences bigint",
    key=["field_name", "term"],
    sort_by=["term"],
)
ARRIVALS = Table(
    "arrivals", f"id string, arrival {ARRIVAL_TYPE}", key=["id"], sort_by=["id"]
)


@dataclass(frozen=True)
class TextIndex:
    """An inverted index of catalog text fields, stored at `path`. Reads the latest version unless `version` is set."""

    spark: SparkSession
    path: str
    analyzer: Analyzer
    fields: Sequence[str]
    version: int | None = None

    def dictionary(self) -> DataFrame:
        """Return the term dictionary, which a `Corpus` can use instead of scanning for statistics."""
        return self._current().read(DICTIONARY)

    def postings(self) -> DataFrame:
        return terms.drop_field_totals(self._current().read(POSTINGS))

    def per_event(self, *aggregates: Column) -> DataFrame:
        """Aggregate the postings by event id. Most of the aggregation runs locally, where they are stored."""
        version = self._current()
        return version.read_summaries(
            POSTINGS,
            lambda df: terms.drop_field_totals(df).groupBy("id").agg(*aggregates),
        )

    def corpus(self, events: DataFrame) -> Corpus:
        """Return a `Corpus` of the indexed events, backed by this index."""
        version = self._current()
        return Corpus(
            events, self.analyzer, version.read(DICTIONARY), version.read(POSTINGS)
        )

    def build(self, events: DataFrame) -> int:
        """Index `events`, overwriting any existing index, and return the new version number."""
        with next_version(self.spark, self.path, based_on=0) as draft:
            draft.notes["recipe"] = self._recipe()
            posting_lists = draft.replace(
                POSTINGS, build_posting_lists(events, self.analyzer, self.fields)
            )
            draft.replace(
                DICTIONARY, materialized(_summed(_dictionary_deltas(posting_lists, +1)))
            )
        return draft.number

    def refresh(self, changed: DataFrame, previous: DataFrame | None = None) -> int:
        """Upsert new and updated events, one row per id, into the index and return the new version number.

        Only their terms are recounted. Their old postings are removed first, so a refresh is idempotent.
        Passing the `previous` rows of these ids avoids reading the stored postings for that step.
        If the events have an `arrival` column, an earlier arrival never overwrites a later one.
        """
        with next_version(
            self.spark, self.path, based_on=self._current().number
        ) as draft:
            if "arrival" in changed.columns:
                arrivals = (
                    draft.read(ARRIVALS)
                    .filter(lookup_filter(changed, "id"))
                    .toDF("id", "indexed_arrival")
                )
                changed = changed.join(arrivals, "id", "left").filter(
                    "(arrival <= indexed_arrival) IS NOT TRUE"
                )
                draft.update(ARRIVALS, changed)
            ids = changed.select("id")
            if previous is None:
                old = (
                    draft.read(POSTINGS)
                    .join(ids, "id", "left_semi")
                    .withColumn("ids", F.array("id"))
                )
            else:
                old = build_posting_lists(previous, self.analyzer, self.fields)
            new = draft.update(
                POSTINGS,
                build_posting_lists(changed, self.analyzer, self.fields),
                clear=ids,
            )
            with cached(
                _summed(
                    _dictionary_deltas(new, +1).unionByName(_dictionary_deltas(old, -1))
                )
            ) as deltas:
                stored = draft.read(DICTIONARY).join(
                    deltas, list(DICTIONARY.key), "left_semi"
                )
                draft.update(
                    DICTIONARY,
                    _summed(stored.unionByName(deltas)).filter("doc_freq > 0"),
                    clear=deltas,
                )
        return draft.number

    def lookup(self, field: str, query: str) -> DataFrame:
        """Return (id, score) for the matching events, using only the postings of the query terms.

        No event rows are read, so this is the fastest way to search for rare terms.
        """
        [tokens] = self.analyzer.analyse(self.spark, [query])
        pairs = [
            {"query_term": token, "term": term}
            for token, token_terms in tokens.items()
            for term in token_terms
        ]
        is_query_term = (F.col("field_name") == field) & F.col("term").isin(
            *(pair["term"] for pair in pairs)
        )
        version = self._current()
        term_stats = (
            terms.with_field_statistics(version.read(DICTIONARY))
            .filter(is_query_term)
            .join(
                literal_table(self.spark, "query_term string, term string", pairs),
                "term",
            )
            .withColumn(
                "doc_freq", F.max("doc_freq").over(Window.partitionBy("query_term"))
            )
        )
        return (
            version.read(POSTINGS)
            .filter(is_query_term)
            .join(F.broadcast(term_stats), "term")
            .groupBy(
                "id",
                "query_term",
                "field_length",
                "doc_freq",
                "field_docs",
                "mean_length",
            )
            .agg(
                F.expr(
                    f"{text.bm25_idf()} * {text.bm25_tf('sum(term_count)')} AS score"
                )
            )
            .groupBy("id")
            .agg(F.sum("score").alias("score"))
        )

    def _recipe(self) -> dict:
        return {"fields": list(self.fields), "terms": self.analyzer.description()}

    def _current(self) -> Version:
        """Load and validate the index: one built by a different analyzer would silently give wrong scores."""
        if self.version is None:
            version = load_current_version(self.spark, self.path)
        else:
            version = load_version(self.spark, self.path, self.version)
        if version.notes.get("recipe") != self._recipe():
            raise ValueError(
                f"{self.path} holds no index of these fields by this analyzer"
            )
        return version


def _dictionary_deltas(posting_lists: DataFrame, sign: int) -> DataFrame:
    delta = f"{sign}L * size(ids)"
    return posting_lists.selectExpr(
        "field_name",
        "term",
        f"{delta} AS doc_freq",
        f"{delta} * term_count AS occurrences",
    )


def _summed(deltas: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("doc_freq", "occurrences"))
    return deltas.groupBy(*DICTIONARY.key).agg(*totals)
