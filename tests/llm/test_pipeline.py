"""End-to-end pipeline tests on sample documents with injected test cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
)
from tremorlake.llm import queries
from tremorlake.sources.scratch import materialized


def write_input_tables(input_dir, docs_df, labels_df, benchmark_df):
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


@pytest.fixture
def no_labels(spark):
    return spark.range(0).selectExpr("id AS doc_id", "1 AS quality")


def test_stages_remove_targeted_content_and_preserve_other_data(
    spark, tmp_path, no_labels, expected_ids
):
    footer = generate_text(100, 12)
    benchmark_text = generate_text(101, 20)
    injected_rows = [(n, f"{generate_text(n, 80)}\n{footer}") for n in range(1, 6)]
    injected_rows += [
        (6, generate_text(1, 78)),
        (7, f"{generate_text(7, 30)}: {benchmark_text.upper().replace('É', 'é')}!"),
        (0, f"{footer}\n"),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, injected_rows + edge_case_documents())
    )
    docs_df = docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        "'mine' AS n_dropped",
        "'mine' AS n_removed",
    )
    input_dir = write_input_tables(
        tmp_path, docs_df, no_labels, corpus(spark, [(1, benchmark_text)], "item_id")
    )

    cleaned_df = queries.read_parquet_table(spark, input_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialized(stage(spark, cleaned_df, input_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
    expected = {(n, generate_text(n, 80)) for n in range(1, 5)} | {
        injected_rows[4],
        (7, f"{generate_text(7, 30)}: !"),
    }
    expected |= {row for row in edge_case_documents() if row[0] != 2**62}
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(expected)
    assert cleaned_df.filter(
        "NOT n_chars <=> length(text) OR n_dropped != 'mine' OR n_removed != 'mine'"
    ).isEmpty()

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, cleaned_df, input_dir).collect()
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )
    actual = Counter((row.doc_id, *row.token_ids) for row in encoded_rows)
    assert actual == Counter((doc_id, *expected_ids(text)) for doc_id, text in expected)


def test_drops_low_quality_and_retains_high_quality_documents(spark, data_dir):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    labels = queries.read_parquet_table(spark, data_dir, "labels").collect()
    high_quality_ids, low_quality_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (1, 0)
    )
    assert len(retained_ids & high_quality_ids) > 0.8 * len(high_quality_ids) and len(
        retained_ids & low_quality_ids
    ) < 0.05 * len(low_quality_ids)


def test_empty_tables(spark, tmp_path, no_labels):
    input_dir = write_input_tables(
        tmp_path, corpus(spark, []), no_labels, corpus(spark, [], "item_id")
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )
