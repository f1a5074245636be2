"""Tests for reading a catalog's indexes by event. All texts are synthetic."""

from tests.samples import events, append_table_file, make_message
from tremorlake.search.indexed_catalog import indexed_fields
from tremorlake.session import setting
from tremorlake.sources import catalog
from tremorlake.sources.store import load_current_version, next_version
from tremorlake.streaming.indexer import index_topic


def count_shuffled_records(node):
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_records(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_postings_are_aggregated_before_shuffle(spark, tmp_path):
    words = [f"town{n}" for n in range(10, 60)]
    catalog_path = f"{tmp_path}/catalog"
    with next_version(spark, catalog_path) as pending_version:
        catalog.replace_documents(
            pending_version,
            events(
                spark, [{"id": str(n), "place": " ".join(words)} for n in range(500)]
            ),
        )
    topic_path = append_table_file(
        tmp_path, "quake_messages", [make_message(1, {"id": "7", "title": "Alas"})]
    )
    index_topic(
        spark,
        topic_path,
        catalog_path,
        f"{tmp_path}/progress",
        index=f"{tmp_path}/index",
    )

    fields_df = indexed_fields(load_current_version(spark, catalog_path))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = {row[:2]: row[3:] for row in fields_df.collect()}
    assert actual["7", "place"] == ("", 0, 0) and actual["7", "title"] == ("alas", 3, 3)
    assert actual["8", "place"] == (" ".join(words), 113, 350) and len(actual) == 1_000
    assert (
        count_shuffled_records(fields_df._jdf.queryExecution().executedPlan()) < 6 * 500
    )
