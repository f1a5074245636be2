"""A model-based quality filter that uses gradient-boosted trees over document-level text statistics.

The model is trained on a bounded sample of the labelled documents. Scoring is a single pass with no
shuffle, in which each task evaluates all trees on all of its documents at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import list_array, struct_array
from tremorlake.llm.batches import batched_udf
from tremorlake.llm.boosted_trees import BoostedTrees, BoostingParams
from tremorlake.llm.corpus import with_result_columns
from tremorlake.llm.text_statistics import STATISTICS, text_statistics
from tremorlake.sources.scratch import materialized

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a classifier on `labels` (doc_id, quality) with at most `max_rows` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. If labels conflict, the
    lower one is used. With no labels, the model scores every text 0.5, so all pass the default threshold.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = materialized(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # The hash filter downsamples labels within each partition; the single-task limit only trims the excess.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(matched_labels.count(), 1)))
    sampled_labels = (
        matched_labels.filter(sample_key < max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = labelled.select(
        "doc_id",
        "quality",
        batched_udf(_extract_features, "array<double>", "text").alias("statistics"),
    )
    # Apply the limit again, since an id may have many rows.
    sample = (
        features.distinct()
        .orderBy(sample_key, "doc_id", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return BoostedTrees.fit(
        feature_matrix, sample["quality"].to_numpy().astype(float), params
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score` (the probability of good quality) and `predicted` (1 if score >= `min_score`) to `docs`.

    The score depends only on the text, so duplicates get the same score. A null text is scored as an empty one.
    """

    def classify(texts: pa.Array) -> pa.StructArray:
        scores = model.probabilities(text_statistics(texts))
        return struct_array(
            score=scores, predicted=(scores >= min_score).astype(np.int32)
        )

    return with_result_columns(
        docs, batched_udf(classify, "score double, predicted int", "text")
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, min_score
    )
    return scored.filter("predicted = 1").select("row.*")


def _extract_features(texts: pa.Array) -> pa.ListArray:
    return list_array(
        text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
    )
