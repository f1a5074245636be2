"""Tokenization, character n-grams, relevance scoring and highlighting.

These functions take and return Spark SQL. Search expressions nest lambdas and list hundreds of
words, and as `Column` objects they would take longer to build than a small search takes to run.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby, islice

# A word is a run of letters, marks, numbers and '_', optionally joined by single periods or
# apostrophes. The outer quantifier is possessive to avoid a stack overflow on very long words.
WORD_PATTERN = r"[{0}]+(?:[.'’][{0}]+)*+"
WORD_OR_SEPARATOR_PATTERN = WORD_PATTERN + "|[^{0}]+"
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"

# The ASCII subset of WORD_CHARACTERS, which matches more than twice as fast.
ASCII_WORD_CHARACTERS = r"\w"

# BM25 (Robertson and Zaragoza, 2009): term frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Scanning raw text for up to this many substrings is cheaper than tokenizing it.
MAX_STEMS = 24
STEM_LENGTH = 3

MARK_START, MARK_END = "<em>", "</em>"


def to_sql_literals(*values: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate for `value`, or `false` if `choices` is empty."""
    literals = to_sql_literals(*sorted(choices))
    return f"({value} IN ({literals}))" if literals else "false"


def words(text: str) -> str:
    """Tokenize text into an array of lowercase words, preserving order."""
    ascii_tokens = _find_all(
        f"lower({text})", WORD_PATTERN.format(ASCII_WORD_CHARACTERS)
    )
    unicode_tokens = f"transform({_find_all(text, WORD_PATTERN.format(WORD_CHARACTERS))}, word -> lower(word))"
    return _if_ascii(text, ascii_tokens, unicode_tokens)


def filter_terms(term_array: str, vocabulary: Collection[str] | None) -> str:
    """Filter an array to the terms in `vocabulary`, keeping duplicates. None disables the filter."""
    return (
        term_array
        if vocabulary is None
        else f"filter({term_array}, term -> {is_one_of('term', vocabulary)})"
    )


def grams(
    word_array: str, sizes: Sequence[int], vocabulary: Collection[str] | None = None
) -> str:
    """Extract each word's n-grams of the given sizes, keeping duplicates and optionally filtering to `vocabulary`."""

    def extract_ngrams(size: int) -> str:
        pattern = (
            f"[^ ]{{{size}}}"
            if vocabulary is None
            else _build_gram_pattern(sorted(g for g in vocabulary if len(g) == size))
        )
        return (
            f"regexp_extract_all(joined, {to_sql_literals(f'(?=({pattern}))[^ ]')}, 1)"
        )

    return let(
        "joined",
        f"array_join({word_array}, ' ')",
        f"concat({', '.join(map(extract_ngrams, sizes))})",
    )


def may_contain_any(text: str, terms: Collection[str]) -> str:
    """Build a cheap prefilter for text containing any term. It allows false positives but no false negatives."""
    # Greek sigma may be lowercased differently in context than in a lone word, so truncate terms before it.
    stems = list(
        islice(
            _covering_stems({re.split("[σς]", term)[0] for term in terms}),
            MAX_STEMS + 1,
        )
    )
    if len(stems) > MAX_STEMS:
        return "true"
    if len(stems) == 1:
        return f"contains(lower({text}), {to_sql_literals(*stems)})"
    return let(
        "lowered",
        f"lower({text})",
        f"exists(array({to_sql_literals(*stems)}), stem -> contains(lowered, stem))",
    )


def bm25_idf(doc_freq: object = "doc_freq", field_docs: object = "field_docs") -> str:
    """Compute the BM25 inverse document frequency, which gives rarer terms a higher weight."""
    return f"log1p(({field_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"


def bm25_tf(
    term_count: str,
    field_length: str = "field_length",
    mean_length: str = "mean_length",
) -> str:
    """Compute the BM25 term frequency factor, with saturation and field length normalization."""
    return f"({BM25_K1 + 1}D / (1 + {BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * {field_length} / {mean_length}) / ({term_count})))"


def pieces(text: str) -> str:
    """Split text into word and separator tokens that concatenate back to the original."""
    patterns = (
        WORD_OR_SEPARATOR_PATTERN.format(characters)
        for characters in (ASCII_WORD_CHARACTERS, WORD_CHARACTERS)
    )
    return _if_ascii(text, *(_find_all(text, pattern) for pattern in patterns))


def marked(token: str, is_match: str) -> str:
    """Wrap the token in highlight tags if it matches, otherwise return it unchanged."""
    return f"if({is_match}, '{MARK_START}' || {token} || '{MARK_END}', {token})"


def highlight(text: str, term_array: str) -> str:
    """Return the full text with the words in `term_array` highlighted, or null if the array is empty."""
    tagged_token = marked("piece", f"array_contains({term_array}, lower(piece))")
    return f"if(size({term_array}) > 0, array_join(transform({pieces(text)}, piece -> {tagged_token}), ''), NULL)"


def _build_gram_pattern(sorted_grams: Sequence[str]) -> str:
    """Build a regex matching any of the n-grams, grouped by first character to limit the alternatives tried."""
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(gram[1:]) for gram in group)})"
        for first_char, group in groupby(sorted_grams, key=lambda gram: gram[0])
    )
    return "|".join(branches) or "(?!)"


def _covering_stems(terms: set[str]) -> Iterator[str]:
    """Greedily yield substrings until every term contains one. A few cover all spelling variants of a word."""
    while terms:
        terms_by_stem = defaultdict(set)
        for term in terms:
            for start in range(max(len(term) - STEM_LENGTH, 0) + 1):
                terms_by_stem[term[start : start + STEM_LENGTH]].add(term)
        stem = max(
            sorted(terms_by_stem), key=lambda candidate: len(terms_by_stem[candidate])
        )
        yield stem if len(terms_by_stem[stem]) > 1 else min(terms_by_stem[stem])
        terms = terms - terms_by_stem[stem]


def _find_all(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {to_sql_literals(pattern)}, 0)"


def _if_ascii(text: str, ascii_expr: str, unicode_expr: str) -> str:
    return f"if(length({text}) = octet_length({text}), {ascii_expr}, {unicode_expr})"
