"""Tests for the quality classifier, including held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
    corpus,
    edge_case_documents,
    generate_text,
)
from tremorlake.llm import queries
from tremorlake.llm.boosted_trees import BoostedTrees, BoostingParams
from tremorlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from tremorlake.llm.text_statistics import STATISTICS, text_statistics


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 4))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 2] > -0.3)).astype(float)
    model = BoostedTrees.fit(features[:2_000], labels[:2_000], BoostingParams(trees=40))
    assert (
        np.mean((model.probabilities(features[2_000:]) >= 0.5) == labels[2_000:]) > 0.97
    )

    def get_leaf_value(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(tree, row) for tree in range(40))
            for row in features[:50]
        ]
    )
    assert model.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_statistics_are_computed_independently_per_text():
    texts = [
        "Ab ab ab ###\nAb ab ab ###",
        None,
        "",
        *(text for _, text in edge_case_documents()),
    ]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all() and not batch_stats[1:3].any()
    assert batch_stats == pytest.approx(
        np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts])
    )
    first_text_stats = dict(zip(STATISTICS, batch_stats[0], strict=True))
    expected = {
        "words": 8,
        "symbol_share": 6 / 25,
        "top_word_share": 0.5,
        "lines": 2,
        "distinct_line_share": 0.5,
    }
    assert {name: first_text_stats[name] for name in expected} == expected


def test_held_out_accuracy(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.read_parquet_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, data_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_parquet_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    models = queries.quality_model(docs_df, data_dir), queries.quality_model(
        docs_df.repartition(3), str(tmp_path)
    )
    assert np.array_equal(models[0].leaves, models[1].leaves)


def test_handles_edge_case_documents_and_labels(spark):
    # The low-quality documents are synthetic.
    rows = [
        (doc_id, generate_text(doc_id, 60) if doc_id % 2 else "$$$ WIN " * (doc_id + 9))
        for doc_id in range(80)
    ]
    labels_df = create_labels_df(
        spark,
        [(i, i % 2) for i in range(80)]
        + [(None, 1), (1, None), (2, 1), (3, 7), (5_000, 0)],
    )
    docs_df = corpus(spark, rows + edge_case_documents())
    scores = collect_multiset(
        score_quality(docs_df, train_quality_model(docs_df, labels_df, max_rows=60)),
        "doc_id",
        "score",
        "predicted",
    )
    assert scores.total() == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    scores_by_id = {doc_id: (score, predicted) for doc_id, score, predicted in scores}
    assert [scores_by_id[doc_id][1] for doc_id in range(80)] == [0, 1] * 40
    assert (
        scores_by_id[-3] == scores_by_id[-1] and scores[(905, *scores_by_id[905])] == 2
    )


def test_retains_all_documents_when_labels_are_empty(spark):
    docs_df = with_conflicting_columns(corpus(spark, edge_case_documents())).selectExpr(
        "*", "'mine' score", "'mine' predicted"
    )
    model = train_quality_model(docs_df, create_labels_df(spark, []))
    assert_columns_preserved(drop_low_quality(docs_df, model), docs_df)
    assert collect_multiset(score_quality(docs_df, model), "score", "predicted") == {
        (0.5, 1): len(edge_case_documents())
    }
    empty_df = corpus(spark, [])
    assert score_quality(
        empty_df, train_quality_model(empty_df, create_labels_df(spark, [(1, 1)]))
    ).isEmpty()
