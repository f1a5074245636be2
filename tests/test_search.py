"""Test text analysis and search against brute-force Python implementations. All texts are synthetic."""

import math
import random
from functools import cache
from itertools import product

import pytest
import regex

from tests.compare import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.samples import (
    collect_column,
    events,
    append_table_file,
    with_event_ids,
    records,
    stored,
    create_df,
)
from tremorlake.functions import spelling, text
from tremorlake.plans import searches
from tremorlake.search import highlights, saved
from tremorlake.search.analyzers import GramAnalyzer, WordAnalyzer
from tremorlake.search.combining import field_value_factor
from tremorlake.search.index import DICTIONARY, TextIndex
from tremorlake.search.scoring import Corpus, Match

WORDS = WordAnalyzer(frozenset({"of", "the", "l'"}))
WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:[.'’][\p{L}\p{M}\p{N}_]+)*")

PLACES = [
    "Gulf of Alaska, ALASKA",
    "12 km S of Alsaka",
    "L'Anse-aux-Loups, Alaska",
    "the Alaskan shelf off Atlas",
    "ΟΔΟΣ:Αθηνών",
    "of the",
    "",
    None,
]


@pytest.fixture(scope="module")
def places(spark):
    return events(
        spark, [{"place": place, "magnitude": i} for i, place in enumerate(PLACES)]
    )


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    transposition = (
        [1 + edits(a[2:], b[2:])] if len(a) > 1 and a[:2] == b[:2][::-1] else []
    )
    return min(
        edits(a[1:], b[1:]) + (a[0] != b[0]),
        1 + edits(a[1:], b),
        1 + edits(a, b[1:]),
        *transposition,
    )


def reference_bm25(query_terms):
    fields = [
        [
            w.lower()
            for w in WORD.findall(place or "")
            if w.lower() not in WORDS.stop_words
        ]
        for place in PLACES
    ]
    non_empty_fields = [field for field in fields if field]
    mean_length = sum(map(len, non_empty_fields)) / len(non_empty_fields)

    def score(field, term):
        doc_freq = sum(term in other for other in non_empty_fields)
        term_freq = field.count(term)
        idf = math.log(1 + (len(non_empty_fields) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(field) / mean_length))
        )

    totals = {
        f"e{i:04d}": sum(score(field, term) for term in query_terms)
        for i, field in enumerate(fields)
    }
    return {event_id: total for event_id, total in totals.items() if total}


def scores(hits_df):
    return dict(hits_df.select("id", "score").collect())


def test_tokenizer_preserves_inner_periods_apostrophes_and_combining_marks(spark):
    cases = {
        "M 2.7 - Severo-Kuril’sk, l'anse.": [
            "m",
            "2.7",
            "severo",
            "kuril’sk",
            "l'anse",
        ],
        "Pāhala PĀHALA a..b 'c' d_e": ["pāhala", "pāhala", "a", "b", "c", "d_e"],
        "震源🌋𐐀x ΟΔΟΣ:Α": ["震源", "𐐨x", "οδος", "α"],
        "a." * 20_000: ["a." * 19_999 + "a"],
        "?!": [],
    }
    result_df = create_df(spark, "source string", zip(cases)).selectExpr(
        f"{text.words('source')} AS words"
    )
    assert collect_column(result_df, "words") == list(cases.values())


def test_queries_are_analysed_like_fields(spark):
    assert WORDS.analyse(spark, ["The Ridge of ridge ${env:HOME} it's", None]) == [
        {word: [word] for word in ("ridge", "env", "home", "it's")},
        {},
    ]
    assert GramAnalyzer().analyse(spark, ["of Alas a𐐨𐐨"]) == [
        {"alas": ["ala", "las", "alas"], "a𐐨𐐨": ["a𐐨𐐨"]}
    ]


def test_edit_distance_and_blocking_match_brute_force(spark):
    rng = random.Random(3)

    def add_typo(word):
        pos = rng.randrange(len(word) - 1)
        char, next_char = word[pos : pos + 2]
        typos = [next_char, "𐐨" + next_char, "b" + char + next_char, next_char + char]
        return word[:pos] + rng.choice(typos) + word[pos + 2 :]

    short_words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ab", repeat=size)
    ]
    pairs = [*product(short_words, repeat=2), ("ca", "abc")]
    for word in (
        "".join(rng.choices("abc𐐨", k=rng.randint(5, 12))) for _ in range(1_500)
    ):
        with_two_typos = add_typo(add_typo(word))
        pairs += [(word, with_two_typos), (add_typo(with_two_typos), word)]
    result_df = (
        create_df(spark, "a string, b string", pairs)
        .repartition(8)
        .selectExpr(
            "*",
            f"least({spelling.edit_distance('a', 'b')}, 3)",
            f"arrays_overlap({spelling.blocking_keys('a')}, {spelling.blocking_keys('b')})",
        )
    )
    for a, b, distance, shares_blocking_key in result_df.collect():
        assert distance == min(edits(a, b), 3), (a, b)
        assert shares_blocking_key or distance == 3, (a, b)


@pytest.mark.parametrize(
    ("query", "terms"),
    [
        ("the alaska GULF, Alaska", ["alaska", "gulf"]),
        ("l'anse", ["l'anse"]),
        ("οδος", ["οδος"]),
        ("of", []),
        ("zz", []),
    ],
)
@pytest.mark.parametrize("long_texts", [False, True])
def test_scores_match_reference_bm25(spark, places, query, terms, long_texts):
    hits_df = Corpus(places, WORDS, long_texts=long_texts).scored(
        score=Match("place", query)
    )
    assert scores(hits_df) == pytest.approx(reference_bm25(terms))


def test_filter_does_not_change_scores(places):
    hits_df = (
        Corpus(places, WORDS)
        .scored(score=Match("place", "alaska"))
        .filter("magnitude >= 2")
    )
    assert scores(hits_df) == pytest.approx(
        {"e0002": reference_bm25(["alaska"])["e0002"]}
    )


def test_exact_and_fuzzy_clauses_on_same_field_are_independent(places):
    hits_df = Corpus(places, WORDS).scored(
        exact=Match("place", "Alsaka"), close=Match("place", "Alsaka", fuzzy=True)
    )
    assert collect_column(hits_df.filter("exact > 0"), "id") == ["e0001"]
    assert collect_column(
        highlights.with_highlights(hits_df.filter("close > 0"), "place"),
        "place_highlight",
        "id",
    ) == [
        "Gulf of <em>Alaska</em>, <em>ALASKA</em>",
        "12 km S of <em>Alsaka</em>",
        "L'Anse-aux-Loups, <em>Alaska</em>",
        "the <em>Alaskan</em> shelf off Atlas",
    ]


@pytest.mark.parametrize("analyzer", [WORDS, GramAnalyzer()], ids=["words", "grams"])
def test_refreshed_index_matches_rebuild_and_full_scan_scores(
    spark, places, tmp_path, analyzer
):
    new_places = {"e0000": None, "e0001": "lalala Alaska", "new": "Atlas"}
    updates_df = events(
        spark,
        [{"id": event_id, "place": place} for event_id, place in new_places.items()],
    )
    merged_df = places.join(updates_df, "id", "left_anti").unionByName(updates_df)
    index, rebuilt = (
        TextIndex(spark, str(tmp_path / name), analyzer, ["place"])
        for name in ("index", "fresh")
    )
    rebuilt.build(merged_df)
    index.build(places)
    index.refresh(updates_df)
    index.refresh(updates_df)
    assert_same_rows(index.dictionary(), rebuilt.dictionary())

    with pytest.raises(ValueError, match="no index"):
        TextIndex(spark, index.path, WordAnalyzer(), ["place"]).dictionary()

    clause = Match("place", "Alaska atlas")
    full_scan_scores = pytest.approx(
        scores(Corpus(merged_df, analyzer).scored(score=clause))
    )
    assert scores(index.lookup(clause.field, clause.text)) == full_scan_scores
    assert (
        scores(Corpus(merged_df, analyzer, index.dictionary()).scored(score=clause))
        == full_scan_scores
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a dataset with many tied events, over fifty fuzzy variants of one word, and edge-case searches."""
    rng = random.Random(4)
    folder = tmp_path_factory.mktemp("crowded")
    names = [
        "Tarn Ridge",
        "ridge of the ridge",
        "Tarn",
        *(f"Norv{a}{b}h" for a in "abcdefgh" for b in "qrstuvwx"),
    ]
    catalog = [
        {
            "place": rng.choice(names if i % 2 else names[:3]),
            "title": rng.choice([None, "", "Ridge blast"]),
            "magnitude": rng.choice([None, -1, 2.2, 2.3, 5]),
        }
        for i in range(600)
    ]
    append_table_file(folder, "quake_catalog", with_event_ids(catalog))
    append_table_file(folder, "stop_words", [("of", "en"), ("the", "en"), ("of", "fr")])
    saved_searches = [
        ("ridge", None, 3),
        ("Ridge ridge tran", 2.3, None),
        ("norvath", -1, 7),
        ("tarn blast", 5, 4),
        ("ridge", None, 0),
        ("ridge", 9, 5),
        ("of the", None, -1),
        (None, None, 5),
    ]
    append_table_file(
        folder,
        "saved_searches",
        [(i, *search) for i, search in enumerate(saved_searches)],
    )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        searches.batch_search,
        searches.batch_fuzzy_search,
        searches.batch_partial_search,
        searches.hit_count,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize(
    "inlined", [saved.MAX_INLINED_TERMS, 0], ids=["few searches", "too many to inline"]
)
def test_grouping_tied_events_preserves_all_hits(
    spark, crowded_dir, monkeypatch, query, inlined
):
    monkeypatch.setattr(saved, "MAX_INLINED_TERMS", inlined)
    assert_matches_sql(
        query(spark, crowded_dir), load_reference_sql(query), crowded_dir
    )


def assert_valid_fragments(rows, texts, terms):
    spans = {
        key: [m.span() for m in WORD.finditer(body or "") if m[0].lower() in terms]
        for key, body in texts.items()
    }
    assert sorted(row["doc_id"] for row in rows) == sorted(
        key for key, matches in spans.items() if matches
    )
    for row in rows:
        body, matches = texts[row["doc_id"]], spans[row["doc_id"]]
        assert (row["matches"], row["first_offset"]) == (
            len(matches),
            matches[0][0] + 1,
        )
        start = matches[0][0] - row["fragment"].index("<em>")
        end = start + min(len(body), 100)
        expected = body[start:end]
        for first, last in reversed(
            [(a - start, b - start) for a, b in matches if b <= end]
        ):
            expected = (
                f"{expected[:first]}<em>{expected[first:last]}</em>{expected[last:]}"
            )
        assert row["fragment"] == expected and 0 <= start and end <= len(body)


def test_fragment_boundary_cases(spark):
    bodies = [None, "", "Thing", "things a.thing", "🌋 " * 200 + "THING", "thing " * 50]
    bodies += [f"thing{' ' * gap}thingy thing and more" for gap in range(80, 96)]
    result_df = highlights.extract_fragments(
        create_df(spark, "doc_id int, text string", enumerate(bodies)),
        WORDS,
        "text",
        "the thing",
    )
    assert_valid_fragments(records(result_df), dict(enumerate(bodies)), {"thing"})


def test_extracts_fragments_from_long_documents(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    result_rows = records(searches.highlight_documents(spark, data_dir))
    assert_valid_fragments(result_rows, texts, searches.LONG_TEXT_QUERY.split())


@pytest.mark.parametrize(
    "boost, length, magnitude, expected",
    [(3, 4, None, 19.1234), (3, 5, None, 17.5698), (2, 5, 3.8, 25.0125)],
)
def test_scores_match_known_values_for_fixed_corpus_statistics(
    spark, boost, length, magnitude, expected
):
    statistics = [
        ("place", "", 42_635, round(42_635 * 5.06006)),
        ("place", "california", 125, 125),
    ]
    event_df = events(
        spark,
        [{"place": "word " * (length - 1) + "California", "magnitude": magnitude}],
    )
    corpus = Corpus(event_df, WORDS, create_df(spark, DICTIONARY.schema, statistics))
    hit_df = corpus.scored(score=Match("place", "California", boost))
    [score] = hit_df.select(
        field_value_factor("score", "magnitude") if magnitude else "score"
    ).first()
    assert score == pytest.approx(expected, abs=1e-4)
