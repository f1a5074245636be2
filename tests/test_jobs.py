"""Tests for batch job recovery, idempotency and bad input handling. Corrupt files are synthetic."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    at,
    collect_column,
    events,
    feature,
    append_table_file,
    make_message,
    with_event_ids,
    page,
    create_df,
)
from tremorlake.jobs import (
    analysis,
    backfill,
    catalogs,
    conversions,
    reconciliation,
    refresh,
)
from tremorlake.jobs.dashboard import PANELS, publish_dashboard
from tremorlake.jobs.request_suite import run_requests
from tremorlake.operators.validation import ValidationError
from tremorlake.plans import analyses_sql, ingest, ingest_sql
from tremorlake.schema import ANALYSIS_FIELDS, SAVED_SEARCH_SCHEMA
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.index import TextIndex
from tremorlake.sources import catalog, exports, feed, messages, results
from tremorlake.sources.store import load_current_version

PLAN = backfill.Backfill(date(2024, 12, 1))

EVENTS = with_event_ids(
    {
        "magnitude": magnitude,
        "depth": depth,
        "place": place,
        "time": at(day),
        "mag_type": "ml",
    }
    for magnitude, depth, place, day in [
        (2, 5, ' a,"b"\nc ', "2024-05-01"),
        (6, 400, "N of ", "2024-05-03"),
    ]
)


@pytest.fixture
def analyse(spark, tmp_path):
    return lambda source, fallback: analysis.run_analyses(
        spark, source, fallback, str(tmp_path / "results")
    )


def stop(*_):
    raise OSError("stopped")


def measure(report, name):
    return (
        report.filter(f"analysis = 'global_stats' AND measure = '{name}'")
        .first()
        .amount
    )


def test_interrupted_backfill_resumes_without_duplicating_slices(
    spark, tmp_path, monkeypatch
):
    times = [
        "2023-12-06T23:59:59",
        "2023-12-07",
        "2024-01-05T23:59:59",
        "2024-01-06",
        "2024-11-30",
        "2024-12-01",
    ]
    features = [
        *(feature("a", time) for time in times),
        feature("weak", mag=1.9),
        feature("unsized", mag=None),
    ]
    pages = append_table_file(
        tmp_path, "feed_pages", [page(1, features), page(2, "cut {")]
    )
    target = str(tmp_path / "history")

    def fail_after_first_commit(*args, publish=backfill._publish_slices):
        publish(*args)
        monkeypatch.setattr(backfill, "_publish_slices", stop)

    monkeypatch.setattr(backfill, "_publish_slices", fail_after_first_commit)
    with pytest.raises(OSError):
        backfill.publish_history(spark, pages, target, PLAN, slices_per_commit=4)
    assert load_current_version(spark, target).read(backfill.HISTORY).count() == 3

    monkeypatch.undo()
    for _ in range(2):
        report = backfill.publish_history(spark, pages, target, PLAN)
        assert collect_column(report, "events", "slice_no") == [2, 1, *[0] * 9, 1]
    assert collect_column(
        load_current_version(spark, target).read(feed.FEED_REJECTS), "payload"
    ) == ["cut {"]
    with pytest.raises(ValueError, match="another date"):
        backfill.publish_history(
            spark, pages, target, backfill.Backfill(date(2024, 12, 2))
        )


def test_late_arriving_history_page_is_ingested_exactly_once(spark, tmp_path):
    for page_id, day in enumerate(["2024-03-05", "2024-08-05"]):
        pages = append_table_file(
            tmp_path, "feed_pages", [page(page_id, [feature(day, day)])]
        )
        catalogs.ingest_feed(
            spark, pages, f"{tmp_path}/catalog", f"{tmp_path}/work", PLAN
        )
    assert collect_column(
        catalog.read_documents(spark, f"{tmp_path}/catalog"), "id", "id"
    ) == ["2024-03-05", "2024-08-05"]
    assert (
        max(
            collect_column(
                backfill.publish_history(
                    spark, pages, f"{tmp_path}/work/history", PLAN
                ),
                "running_total",
            )
        )
        == 2
    )


def test_conversions_write_rejected_records(spark, tmp_path):
    pages = append_table_file(
        tmp_path, "feed_pages", [page(1, [feature("a"), feature(7)]), page(2, "cut {")]
    )
    rejects = conversions.unpack_feed(spark, pages, f"{tmp_path}/features").read(
        feed.FEED_REJECTS
    )
    assert collect_column(rejects, "reject_reason", "page_id") == ["id", "body"]
    topic = append_table_file(
        tmp_path,
        "quake_messages",
        [make_message(1, {"id": "a"}), *[make_message(2, b"\xff")] * 2],
    )
    rejects = conversions.decode_topic(spark, topic, f"{tmp_path}/events").read(
        messages.MESSAGE_REJECTS
    )
    assert collect_column(rejects, "msg_value") == [b"\xff"]
    export = append_table_file(
        tmp_path,
        "export_files",
        [(1, at("2024-01-01"), "[{}, 5]"), (2, at("2024-01-01"), "[")],
    )
    rejects = conversions.unpack_export(spark, export, f"{tmp_path}/documents").read(
        exports.EXPORT_REJECTS
    )
    assert collect_column(rejects, "reject_reason", "file_id") == [
        "not_an_object",
        "not_an_array",
    ]


def test_index_refresh_ignores_stale_messages(spark, tmp_path):
    index = TextIndex(spark, f"{tmp_path}/index", WordAnalyzer(), ["place"])
    index.build(events(spark, [{"id": "a", "place": "first"}]))
    for offset, place in ((10, "newer"), (5, "older")):
        topic = append_table_file(
            tmp_path / place,
            "quake_messages",
            [make_message(offset, {"id": "a", "place": place})],
        )
        refresh.refresh_index(index, topic)
    assert collect_column(index.postings(), "term") == ["newer"] and collect_column(
        index.dictionary(), "term", "term"
    ) == ["", "newer"]


def test_reconciliation_reports_lost_and_unexplained_records(spark, tmp_path):
    pages = append_table_file(
        tmp_path,
        "feed_pages",
        [page(1, [feature("missing"), feature("altered"), feature("altered")])],
    )
    source = append_table_file(
        tmp_path, "quake_catalog", [{"id": "altered"}, {"id": "stray"}, {"id": "other"}]
    )
    report = reconciliation.reconcile(spark, pages, source, f"{tmp_path}/report", PLAN)
    assert report.read(reconciliation.PAGES).collect() == [
        (1, "history", True, 3, 0, 0, 0, 1, 0, 2)
    ]
    assert sorted(report.read(reconciliation.LOST).collect()) == [
        (1, 1, "missing"),
        (1, 3, "altered"),
    ]
    assert collect_column(report.read(reconciliation.UNEXPLAINED), "id", "id") == [
        "other",
        "stray",
    ]
    assert report.notes == {"catalog_rows": 3, "expected_rows": 2}


def test_request_suite_and_dashboard_reruns_overwrite_results(spark, tmp_path):
    searches = create_df(spark, SAVED_SEARCH_SCHEMA, [(7, "c", None, 1)])
    target = f"{tmp_path}/dashboard"
    for event_count, event in enumerate(EVENTS, 1):
        source = append_table_file(tmp_path, "quake_catalog", [event])
        run_requests(spark, source, f"{tmp_path}/requests", WordAnalyzer())
        stats_df = spark.read.json(
            load_current_version(spark, f"{tmp_path}/requests").path(
                "timeline_stats.json"
            )
        )
        assert collect_column(stats_df, "magnitudes") == [event_count]
    for filters, expected in [
        ({"severities": ["moderate"]}, ["all"]),
        ({"before": date(2024, 5, 3)}, ["7", "all"]),
    ]:
        publish_dashboard(spark, source, target, searches, WordAnalyzer(), **filters)
        assert (
            collect_column(
                load_current_version(spark, target).read(PANELS[-1]),
                "view_name",
                "view_name",
            )
            == expected
        )


def test_pipeline_resumes_after_failure_and_ingests_new_pages(
    spark, tmp_path, monkeypatch
):
    history_page = page(
        5, [feature("a", mag=3), feature("a", mag=4), feature("b"), feature("")]
    )
    pages = append_table_file(tmp_path, "feed_pages", [history_page])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(catalogs, "export_snapshot", stop)
        analysis.run_from_feed(spark, pages, f"{tmp_path}/work", PLAN)

    earlier_page = page(
        9,
        [feature("a", mag=7), feature("c")],
        phase="live",
        fetched_at=at("2024-11-30"),
    )
    later_page = page(
        1,
        [feature("b", "2020-01-01", mag=1)],
        phase="live",
        fetched_at=at("2024-12-02"),
    )
    append_table_file(tmp_path, "feed_pages", [earlier_page, later_page])
    report = analysis.run_from_feed(spark, pages, f"{tmp_path}/work", PLAN)
    assert_matches_sql(report, analyses_sql.FEED_TO_REPORT, tmp_path)
    assert collect_column(
        exports.read_snapshot(spark, f"{tmp_path}/work/snapshot"), "magnitude", "id"
    ) == [4, 1, 3]


def test_rejects_writes_that_would_shadow_rows_or_be_ignored(spark, tmp_path):
    topic = append_table_file(
        tmp_path, "quake_messages", [make_message(1, {"id": "a"})]
    )
    parquet_path = append_table_file(tmp_path, "quake_catalog", EVENTS)
    with pytest.raises(ValueError, match="plain Parquet"):
        catalogs.merge_topic(spark, topic, parquet_path)
    with pytest.raises(ValueError, match="no stored catalog"):
        catalogs.compact(spark, parquet_path)

    pages = append_table_file(tmp_path, "feed_pages", [page(1, [feature("a")])])
    target = str(tmp_path / "catalog")
    catalogs.ingest_feed(spark, pages, target, str(tmp_path / "work"), PLAN)
    with pytest.raises(ValueError, match="follows the feed"):
        catalogs.merge_topic(spark, topic, target)


def test_create_from_export_fully_replaces_existing_catalog(spark, tmp_path):
    target = str(tmp_path / "catalog")
    catalogs.merge_topic(
        spark,
        append_table_file(tmp_path, "quake_messages", [make_message(1, {"id": "old"})]),
        target,
    )
    export = append_table_file(
        tmp_path,
        "export_files",
        [(1, at("2024-01-01"), '[{"id": ""}]'), (2, at("2024-01-01"), "[")],
    )
    catalogs.create_from_export(spark, export, target)
    assert catalog.read_documents(spark, target).isEmpty()
    assert load_current_version(spark, target).tables.keys() == {
        "catalog",
        "export_rejects",
    }
    rejects = load_current_version(spark, target).read(exports.EXPORT_REJECTS)
    assert collect_column(rejects, "reject_reason", "file_id") == [
        "no_id",
        "not_an_array",
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    source = append_table_file(tmp_path, "quake_catalog", EVENTS)
    target = str(tmp_path / "catalog")
    topic = append_table_file(
        tmp_path,
        "quake_messages",
        [make_message(1, {"id": "e0000"}), make_message(2, {"id": "new", "sig": 1})],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(catalog, "upsert_documents", stop)
        catalogs.merge_topic(spark, topic, target, start_from=source)
    assert_same_rows(
        catalog.read_analysis_table(spark, target),
        catalog.read_analysis_table(spark, source),
    )

    merged_df = catalogs.merge_topic(spark, topic, target, start_from=source)
    assert_matches_sql(merged_df, ingest_sql.CATALOG_UPSERT, tmp_path)
    rerun_df = catalogs.merge_topic(spark, topic, target)
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))
    assert collect_column(rerun_df, "outcome", "id") == ["replaced", "kept", "replaced"]

    assert catalogs.compact(spark, target)
    assert_same_rows(
        catalog.read_analysis_table(spark, target, merged_df.columns[:-1]),
        merged_df.drop("outcome"),
    )


def test_read_analysis_table_handles_missing_catalog_and_column_selection(
    spark, tmp_path
):
    empty_df = catalog.read_analysis_table(spark, str(tmp_path / "nowhere"))
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == ANALYSIS_FIELDS
    selected_df = catalog.read_analysis_table(
        spark, str(tmp_path), ["id", "net", "url"], exclude=["net"]
    )
    assert selected_df.columns == ["id", "url"]


def test_results_are_replaced_atomically_and_csv_matches_json(
    spark, tmp_path, monkeypatch
):
    source = append_table_file(tmp_path, "quake_catalog", EVENTS[:1])
    target = str(tmp_path / "results")
    analysis.run_analyses(spark, source, "unused", target)
    append_table_file(tmp_path, "quake_catalog", EVENTS[1:])
    assert (
        measure(analysis.run_analyses(spark, source, "unused", target), "events") == 2
    )
    published = load_current_version(spark, target)

    monkeypatch.setattr(results, "write_json", lambda df, _: df.write.json(source))
    with pytest.raises(AnalysisException, match="already exists"):
        analysis.run_analyses(spark, source, "unused", target)
    assert load_current_version(spark, target).name == published.name

    for name, report in analysis.ANALYSES.items():
        schema = report.compute(events(spark, EVENTS)).schema
        json_df = results.read_json(spark, published.path(f"{name}.json"), schema)
        if name == "magnitude_depth_correlation":
            assert not Path(published.path(f"{name}.csv")).exists()
        else:
            assert_same_rows(
                results.read_csv(spark, published.path(f"{name}.csv"), schema), json_df
            )


def test_analyses_fall_back_to_snapshot_on_corrupt_file(
    spark, analyse, tmp_path, caplog
):
    source = append_table_file(tmp_path, "quake_catalog", EVENTS[:1])
    snapshot = str(tmp_path / "snapshot")
    exports.write_snapshot(catalog.enrich(events(spark, EVENTS)), snapshot)
    Path(source, "part-999.parquet").write_text("not Parquet")
    assert measure(analyse(source, snapshot), "events") == 2
    assert "Cannot read the catalog" in caplog.text and "part-999" in caplog.text

    with pytest.raises(FileNotFoundError):
        analyse(source, str(tmp_path / "nowhere"))
    with pytest.raises(ValidationError, match="no rows"):
        analyse(
            source,
            append_table_file(tmp_path, "export_files", [(1, at("2024-01-01"), "[]")]),
        )


def test_readable_but_invalid_catalog_fails_without_fallback(spark, analyse, tmp_path):
    fallback = append_table_file(
        tmp_path,
        "export_files",
        [(1, at("2024-01-01"), '[{"id": "a", "magnitude": 3}]')],
    )
    events(spark, EVENTS).drop("depth").write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValidationError, match="depth"):
        analyse(str(tmp_path / "flat"), fallback)
    for empty_source in (
        append_table_file(tmp_path, "quake_catalog", []),
        str(tmp_path / "nowhere"),
    ):
        with pytest.raises(ValidationError, match="no rows"):
            analyse(empty_source, fallback)


def test_daily_report_refresh_is_idempotent(spark, tmp_path):
    updated_event = {"id": "e0001", "magnitude": 1, "time": "2024-05-01"}
    topic = append_table_file(
        tmp_path, "quake_messages", [make_message(1, updated_event)]
    )
    target = str(tmp_path / "daily")
    assert (
        refresh.store_daily_report(
            spark, append_table_file(tmp_path, "quake_catalog", EVENTS), target
        ).count()
        == 2
    )
    for _ in range(2):
        assert refresh.refresh_daily_report(spark, topic, target).collect() == [
            (date(2024, 5, 1), 2, 1.5, 2, 2)
        ]


@pytest.mark.parametrize("usable_share", [0, 0.3, 1])
def test_coverage_gaps_with_overlapping_adjacent_and_empty_windows(
    spark, tmp_path, usable_share
):
    rng, pages = random.Random(6), []
    for page_id in range(60):
        start = at("2024-01-01") + timedelta(hours=12 * rng.randrange(60))
        end = start + timedelta(hours=12 * rng.randint(-1, 4))
        pages.append(
            page(
                page_id,
                "{}" if rng.random() < usable_share else "{",
                window_start=start,
                window_end=end,
            )
        )
    append_table_file(tmp_path, "feed_pages", pages)
    assert_matches_sql(
        ingest.feed_coverage_gaps(spark, str(tmp_path)),
        ingest_sql.FEED_COVERAGE_GAPS,
        tmp_path,
    )
