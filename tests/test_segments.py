"""Test posting list storage and check postings against the analyzers' SQL. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from tremorlake.search import segments, terms
from tremorlake.search.analyzers import GramAnalyzer, WordAnalyzer
from tremorlake.search.index import TextIndex
from tremorlake.sources import store

FIELDS = ["place", "title"]
TEXTS = [
    None,
    "",
    "of",
    "Gulf of Alaska, ALASKA",
    "lalala la",
    "ΟΔΟΣ:Αθηνών İzmir",
    "𠮷𠮷𠮷𠮷 l'anse 2.7",
    "ab" * 300,
]


def create_texts_df(spark, rows):
    return spark.createDataFrame(
        rows, "id string, place string, title string"
    ).coalesce(2)


def expected_postings(df, analyzer):
    analysed_df = terms.explode_fields(
        terms.with_terms(df, analyzer, dict.fromkeys(FIELDS)), FIELDS, "id"
    )
    return Counter(
        (row.id, row.field_name, term, count, row.field_length)
        for row in analysed_df.collect()
        for term, count in Counter(row.terms).items()
    )


@pytest.mark.parametrize(
    "analyzer",
    [WordAnalyzer(frozenset({"of"})), GramAnalyzer()],
    ids=["words", "grams"],
)
def test_index_stores_all_postings_compactly(spark, tmp_path, analyzer):
    texts_df = create_texts_df(
        spark, [(str(i), TEXTS[i % 8], TEXTS[i % 7]) for i in range(3_000)]
    )
    index = TextIndex(spark, str(tmp_path), analyzer, FIELDS)
    index.build(texts_df)
    expected = expected_postings(texts_df, analyzer)
    assert Counter(map(tuple, index.postings().collect())) == expected
    [part_path] = tmp_path.glob("v*/postings-*")
    assert spark.read.parquet(str(part_path)).count() < len(expected) / 20


def test_compaction_preserves_postings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    index = TextIndex(spark, str(tmp_path), GramAnalyzer(), FIELDS)
    index.build(create_texts_df(spark, [("a", None, "of")]))
    index.refresh(
        create_texts_df(
            spark, [("a", "Alaska", None), ("b", "Alaska", "Atlas"), ("c", "Atlas", "")]
        )
    )
    index.refresh(create_texts_df(spark, [("b", "lalala", None), ("c", None, None)]))
    final_df = create_texts_df(spark, [("a", "Alaska", None), ("b", "lalala", None)])
    assert Counter(map(tuple, index.postings().collect())) == expected_postings(
        final_df, GramAnalyzer()
    )


def test_segments_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 10_000)
    batch = pa.record_batch({"words": [["alaska"]] * 1_200})
    assert [len(segment) for segment in segments._iter_segments([batch, batch])] == [
        1_000,
        1_200,
        200,
    ]
