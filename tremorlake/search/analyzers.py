"""Analyzers that convert text to search terms. The same analyzer is applied to fields and queries."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions import text
from tremorlake.operators.rows import collect_if_small

MAX_STOP_WORDS = 50_000

# Maps each distinct query token to its distinct terms.
AnalysedQuery = dict[str, list[str]]


class Analyzer(ABC):
    """Tokenizes text and derives terms from the tokens. A field's length is its token count."""

    # Whether the terms of one query token are scored together as variants of a single term.
    pools_terms: bool

    @abstractmethod
    def tokens(self, text_sql: str) -> str:
        """Return SQL for the ordered array of tokens in a text; null input yields null."""

    @abstractmethod
    def terms(
        self, tokens_sql: str, allowed_terms: Collection[str] | None = None
    ) -> str:
        """Return SQL for the terms of a token array, keeping duplicates, optionally filtered to `allowed_terms`."""

    @abstractmethod
    def terms_of(self, word: str) -> list[str]:
        """Return what `terms` produces for one lowercase word, or an empty list if it is not a valid token."""

    def description(self) -> dict[str, list]:
        """Return the analyzer's settings as recorded in a stored index."""
        return {name: sorted(values) for name, values in vars(self).items()}

    def analyse(
        self, spark: SparkSession, queries: Sequence[str]
    ) -> list[AnalysedQuery]:
        """Analyse queries with the same expressions used for fields. Does not trigger a Spark job."""
        tokens_sql = f"array_distinct({self.tokens('query')})"
        pairs_sql = f"transform({tokens_sql}, token -> (token, array_distinct({self.terms('array(token)')})))"
        placeholders = ", ".join("(?)" for _ in queries)
        queries_df = spark.sql(
            f"VALUES {placeholders} AS queries(query)",
            args=[query or "" for query in queries],
        )
        return [
            dict(map(tuple, pairs))
            for [pairs] in queries_df.selectExpr(pairs_sql).collect()
        ]


@dataclass(frozen=True)
class WordAnalyzer(Analyzer):
    """Splits text into lowercase words and removes stop words, without stemming or accent folding."""

    stop_words: frozenset[str] = frozenset()
    pools_terms = False

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> "WordAnalyzer":
        """Load stop words from a table's `word` column. The list is configuration, embedded in every query plan."""
        rows = collect_if_small(stop_words.select("word"), MAX_STOP_WORDS)
        if rows is None:
            raise ValueError(f"A stop list may have at most {MAX_STOP_WORDS} words")
        return cls(frozenset(row.word for row in rows if row.word))

    def tokens(self, text_sql: str) -> str:
        return f"filter({text.words(text_sql)}, word -> NOT {text.is_one_of('word', self.stop_words)})"

    def terms(
        self, tokens_sql: str, allowed_terms: Collection[str] | None = None
    ) -> str:
        return text.filter_terms(tokens_sql, allowed_terms)

    def terms_of(self, word: str) -> list[str]:
        return [] if word in self.stop_words else [word]


@dataclass(frozen=True)
class GramAnalyzer(Analyzer):
    """Generates character n-grams for every word, including stop words, to support partial name matching."""

    sizes: tuple[int, ...] = (3, 4)
    pools_terms = True

    def tokens(self, text_sql: str) -> str:
        return (
            f"filter({text.words(text_sql)}, word -> length(word) >= {min(self.sizes)})"
        )

    def terms(
        self, tokens_sql: str, allowed_terms: Collection[str] | None = None
    ) -> str:
        return text.grams(tokens_sql, self.sizes, allowed_terms)

    def terms_of(self, word: str) -> list[str]:
        return [
            word[start : start + size]
            for size in self.sizes
            for start in range(len(word) - size + 1)
        ]
