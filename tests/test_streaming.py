"""Test that streaming results are independent of batching, message order, redelivery and restarts."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from time import monotonic, sleep

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    at,
    collect_column,
    feature,
    append_table_file,
    make_message,
    with_event_ids,
    page,
    records,
)
from tremorlake.jobs import catalogs, conversions
from tremorlake.jobs.backfill import Backfill
from tremorlake.plans import ingest, ingest_sql, monitors_sql, searches_sql
from tremorlake.reports import audits, revisions
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.indexed_catalog import indexed_fields, indexes_of
from tremorlake.sources import catalog, messages
from tremorlake.sources.files import Location
from tremorlake.sources.store import load_current_version
from tremorlake.sources.tables import read_table, table_path
from tremorlake.streaming import (
    alerts,
    bursts,
    collector,
    indexer,
    lag,
    publisher,
    rollups,
)
from tremorlake.streaming.runner import TriggerConfig

FILE_BY_FILE = TriggerConfig(files_per_batch=1)


def generate_messy_batches():
    """Generate three batches with out-of-order, revised, replayed, redelivered and malformed messages."""
    rng = random.Random(5)
    sent_messages = []
    versions = []
    for i in range(240):
        event_time = at("2024-11-30T20:00") + timedelta(minutes=30 * rng.randrange(70))
        versions.append(
            {
                "id": "e0000" if i % 3 == 0 else f"e{rng.randrange(40):04d}",
                "magnitude": rng.choice([None, 1.5, 2.3, 4.0, 5.5, 7.25]),
                "time": rng.choice([event_time.isoformat()] * 9 + [None]),
                "updated": rng.choice([event_time.isoformat(), None]),
                "place": rng.choice(
                    ["N of Tarn", "S of Tarn", "Norva Ridge", "", None]
                ),
                "tsunami": rng.choice([0, 1, None]),
                "latitude": rng.choice([90, 0.5, -0.5, 12, 95, None]),
                "longitude": rng.choice([180, -180, 3.2, 44, None]),
            }
        )
        payload = rng.choice([versions[-1]] * 6 + [versions[0]] * 3 + [b"{cut", None])
        sent_messages.append(
            make_message(i // 2 * 5 - 100, payload, i % 2, f"2024-12-01T{i % 5:02d}:10")
        )
    deliveries = sent_messages + rng.choices(sent_messages, k=40)
    rng.shuffle(deliveries)
    return [deliveries[start::3] for start in range(3)]


@pytest.fixture
def data(tmp_path):
    seed_row = {
        "magnitude": 9,
        "latitude": 33,
        "longitude": 33,
        "time": at("2023-01-01"),
    }
    append_table_file(
        tmp_path,
        "quake_catalog",
        [
            *with_event_ids([seed_row] * 3),
            {**seed_row, "id": "untouched", "latitude": 0},
        ],
    )
    append_table_file(
        tmp_path,
        "saved_searches",
        [(1, "tarn of ridge", None, 0), (2, "Norva Ridge", 2.3, 1), (3, "of", None, 1)],
    )
    append_table_file(tmp_path, "stop_words", [("of", "en")])
    return tmp_path


@pytest.fixture
def consume(spark, data, monkeypatch):
    """Run a job over the topic, injecting a crash just after one batch is published so that it is replayed."""

    def run(job, **options):
        def run_once():
            topic = table_path(str(data), "quake_messages")
            job(
                spark,
                topic,
                f"{data}/view",
                f"{data}/progress",
                FILE_BY_FILE,
                **options,
            )

        def create_then_crash(location, text, create=Location.create):
            create(location, text)
            raise OSError("lost before the batch was marked as done")

        first_batch, *remaining_batches = generate_messy_batches()
        append_table_file(data, "quake_messages", first_batch)
        run_once()
        for batch in remaining_batches:
            append_table_file(data, "quake_messages", batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="marked as done"
        ):
            patch.setattr(Location, "create", create_then_crash)
            run_once()
        run_once()
        return load_current_version(spark, f"{data}/view")

    return run


def test_catalog_keeps_latest_message_after_topic_replay(spark, data, consume):
    consume(indexer.index_topic, start_from=table_path(str(data), "quake_catalog"))
    first_batch = f"{data}/quake_messages.parquet/part-000.parquet"
    indexer.index_topic(spark, first_batch, f"{data}/view", f"{data}/new-progress")
    assert_matches_sql(
        catalog.flatten(catalog.read_documents(spark, f"{data}/view")),
        ingest_sql.STREAM_UPSERT,
        data,
    )

    deliveries = sum(generate_messy_batches(), [])
    malformed = {
        (m["msg_partition"], m["msg_offset"])
        for m in deliveries
        if m["msg_value"] in (b"{cut", None)
    }
    rejects_df = load_current_version(spark, f"{data}/view").read(
        messages.MESSAGE_REJECTS
    )
    assert sorted(rejects_df.select(*messages.POSITION).collect()) == sorted(malformed)
    assert catalog.read_documents(spark, f"{data}/view", months=["2023-01"]).select(
        "id"
    ).collect() == [("untouched",)]


def test_weekly_totals_retract_revised_events(data, consume):
    view = consume(rollups.keep_rollup_live, rollup=rollups.WEEKLY_ROLLUP)
    weekly_df = view.read(rollups.WEEKLY_ROLLUP.totals).drop("tsunami_events")
    assert_matches_sql(weekly_df, monitors_sql.STREAM_WEEKLY_TIMELINE, data)


def test_relocated_events_are_removed_from_previous_grid_cells(data, consume):
    seed_path = table_path(str(data), "quake_catalog")
    view = consume(
        rollups.keep_rollup_live, rollup=rollups.MAP_CELL_ROLLUP, start_from=seed_path
    )
    cells_df = view.read(rollups.MAP_CELL_ROLLUP.totals).drop(
        "significant", "mean_magnitude"
    )
    assert_matches_sql(cells_df, monitors_sql.STREAM_GEO_GRID, data)


def test_alerts_use_first_matching_message(spark, data, consume):
    searches_df = read_table(spark, str(data), "saved_searches")
    view = consume(
        alerts.alert_saved_searches,
        searches=searches_df,
        analyzer=WordAnalyzer(frozenset({"of"})),
    )
    assert_matches_sql(
        view.read(alerts.SEARCH_ALERTS), monitors_sql.STREAM_SEARCH_ALERTS, data
    )


def test_severity_change_is_removed_when_event_reverts_to_original_class(data, consume):
    view = consume(alerts.track_severity_changes)
    assert_matches_sql(
        view.read(alerts.SEVERITY_CHANGES), monitors_sql.STREAM_SEVERITY_CHANGES, data
    )


def test_ingest_lag_deduplicates_redeliveries(data, consume):
    view = consume(lag.monitor_ingest_lag)
    assert_matches_sql(
        lag.with_lag_seconds(view.read(lag.HOURS)), monitors_sql.STREAM_INGEST_LAG, data
    )


def test_bursts_include_late_events(data, consume):
    assert_matches_sql(
        bursts.read_bursts(consume(bursts.detect_bursts)),
        monitors_sql.STREAM_REGION_BURSTS,
        data,
    )


def test_enrichment_processes_each_delivery_once_across_restarts(spark, data):
    for batch in generate_messy_batches()[:2]:
        indexer.enrich_topic(
            spark,
            append_table_file(data, "quake_messages", batch),
            f"{data}/out",
            f"{data}/progress",
        )
    enriched_df = catalog.flatten(
        indexer.read_enriched(spark, f"{data}/out"), *messages.POSITION
    )
    assert_matches_sql(enriched_df, ingest_sql.STREAM_ENRICH, data)
    assert enriched_df.count() + spark.read.parquet(
        f"{data}/out/rejects"
    ).count() == sum(map(len, generate_messy_batches()[:2]))


def test_collector_publishes_each_live_feature_once_across_restarts(spark, tmp_path):
    features = [
        feature("a", mag=1.0),
        feature("weak", mag=0.9),
        feature(None),
        feature("a", time="2001-01-01"),
    ]
    for page_id in (1, 2):
        pages = append_table_file(
            tmp_path,
            "feed_pages",
            [page(page_id, features, phase="live"), page(-page_id, features)],
        )
        collector.follow_feed(spark, pages, f"{tmp_path}/out", f"{tmp_path}/progress")
    published_df = collector.read_published(spark, f"{tmp_path}/out").select(
        "page_id", "feature_no"
    )
    assert sorted(published_df.collect()) == [(1, 1), (1, 4), (2, 1), (2, 4)]
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == 2


def test_read_topic_rejects_staged_messages(spark, tmp_path):
    pages = append_table_file(
        tmp_path, "feed_pages", [page(1, [feature("a")], phase="live")]
    )
    collector.follow_feed(spark, pages, f"{tmp_path}/out", f"{tmp_path}/progress")
    with pytest.raises(PySparkException, match="no topic"):
        messages.read_topic(spark, f"{tmp_path}/out/messages").collect()


def test_published_topic_is_ordered_and_reproduces_ingested_catalog(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "work_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(messages, "OFFSETS_PER_BLOCK", 100)
    last_offsets = {}
    partition_by_key = {}
    arrival_counts = Counter()
    for message in records(
        ingest.feed_to_topic(spark, data_dir), "sent_at", "page_id", "feature_no"
    ):
        key = message["msg_key"]
        partition = message["msg_partition"]
        assert message["msg_offset"] > last_offsets.get(partition, -1)
        last_offsets[partition] = message["msg_offset"]
        arrival_counts[key] += 1
        assert message["arrival_no"] == (key and arrival_counts[key])
        assert key is None or partition_by_key.setdefault(key, partition) == partition
    assert last_offsets.keys() == set(range(publisher.PARTITIONS))
    indexer.index_topic(
        spark, f"{tmp_path}/topic", f"{tmp_path}/catalog", f"{tmp_path}/indexer"
    )
    documents_df = catalog.flatten(catalog.read_documents(spark, f"{tmp_path}/catalog"))
    assert_matches_sql(documents_df, ingest_sql.FEED_TO_CATALOG, data_dir)


def test_restarted_collector_appends_late_backfill_without_duplicates(
    spark, tmp_path, monkeypatch
):
    def publish_then_crash(*args, publish=publisher._publish):
        publish(*args)
        raise OSError("lost before the batch was marked as done")

    pages = append_table_file(
        tmp_path, "feed_pages", [page(5, [feature("a"), feature(7)])]
    )
    plan = Backfill(date(2024, 12, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="marked as done"
    ):
        patch.setattr(publisher, "_publish", publish_then_crash)
        publisher.publish_feed(spark, pages, f"{tmp_path}/out", plan)
    append_table_file(
        tmp_path, "feed_pages", [page(1, [feature("a")], fetched_at=at("2024-11-20"))]
    )
    for _ in range(2):
        publisher.publish_feed(spark, pages, f"{tmp_path}/out", plan)
    assert collect_column(
        publisher.read_sent(spark, f"{tmp_path}/out"), "page_id", "msg_offset"
    ) == [5, 1]
    assert spark.read.parquet(f"{tmp_path}/out/rejects/*").count() == 1
    assert (
        conversions.sample_topic(
            spark, f"{tmp_path}/out/topic", f"{tmp_path}/sample", every=1
        ).count()
        == 2
    )


def test_indexes_match_rebuild_after_crash_between_index_and_catalog_commits(
    spark, data, consume
):
    options = {
        "start_from": table_path(str(data), "quake_catalog"),
        "analyzer": WordAnalyzer(frozenset({"of"})),
    }
    view = consume(indexer.index_topic, index=f"{data}/index", **options)
    assert_matches_sql(indexed_fields(view), searches_sql.STREAM_TEXT_INDEX, data)
    for index in indexes_of(view).values():
        rebuilt = replace(index, path=f"{index.path}-fresh", version=None)
        rebuilt.build(view.read(catalog.CATALOG))
        assert_same_rows(index.dictionary(), rebuilt.dictionary())


def test_continuous_ingest_stores_pages_on_arrival(spark, tmp_path):
    pages = append_table_file(tmp_path, "feed_pages", [page(1, [feature("old")])])
    target = f"{tmp_path}/catalog"

    def wait_until(condition):
        deadline = monotonic() + 120
        while not condition():
            assert monotonic() < deadline and not job.done()
            sleep(0.5)

    with ThreadPoolExecutor() as pool:
        plan = Backfill(date(2024, 12, 1))
        trigger = TriggerConfig(every_seconds=1)
        job = pool.submit(
            catalogs.ingest_feed,
            spark,
            pages,
            target,
            f"{tmp_path}/work",
            plan,
            trigger,
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 3)
            append_table_file(
                tmp_path, "feed_pages", [page(2, [feature("new")], phase="live")]
            )
            wait_until(lambda: catalog.read_documents(spark, target).count() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
        job.result()


@pytest.mark.parametrize("offsets_per_block", [1, 40])
def test_revision_history_and_numbering_are_independent_of_block_size(
    spark, data, offsets_per_block
):
    topic = append_table_file(data, "quake_messages", sum(generate_messy_batches(), []))
    history_df = revisions.revision_history(
        messages.read_topic(spark, topic), offsets_per_block
    )
    assert_matches_sql(history_df, ingest_sql.REVISION_HISTORY, data)
    sample_df = conversions.sample_topic(
        spark, topic, f"{data}/sample", offsets_per_block=offsets_per_block
    )
    assert_matches_sql(sample_df, ingest_sql.MESSAGE_SAMPLE, data)
    assert load_current_version(spark, f"{data}/sample").notes == {"messages": 240}


def test_topic_audit_handles_out_of_order_duplicate_and_malformed_messages(spark, data):
    topic = append_table_file(data, "quake_messages", sum(generate_messy_batches(), []))
    assert_matches_sql(
        audits.audit_topic(messages.read_topic(spark, topic)),
        ingest_sql.TOPIC_AUDIT,
        data,
    )
