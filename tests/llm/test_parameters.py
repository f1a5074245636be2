"""Test that invalid parameters raise at call time instead of producing wrong results or failing in a task."""

import pytest

from tests.llm.samples import corpus
from tremorlake.llm.line_dedup import drop_common_lines
from tremorlake.llm.near_dedup import near_duplicate_groups
from tremorlake.llm.neighbours import NeighbourIndex
from tremorlake.llm.substring_dedup import drop_repeated_passages


@pytest.mark.parametrize(
    ("operator", "name", "value"),
    [
        (drop_common_lines, "min_documents", 0),
        (near_duplicate_groups, "threshold", 85),
        (near_duplicate_groups, "threshold", 0),
        (near_duplicate_groups, "shingle_words", 0),
        (near_duplicate_groups, "miss_rate", 0),
        (drop_repeated_passages, "window", 0),
    ],
)
def test_deduplication_error_names_invalid_parameter(spark, operator, name, value):
    with pytest.raises(ValueError, match=name):
        operator(corpus(spark, []), **{name: value})


def test_search_error_names_invalid_parameter(spark):
    vectors_df = spark.sql("SELECT 1L AS vec_id, array(1F) AS embedding")
    index = NeighbourIndex.build(vectors_df)
    for name, value in {"k": 0, "confidence": 98}.items():
        with pytest.raises(ValueError, match=name):
            index.search(vectors_df, **{name: value})
