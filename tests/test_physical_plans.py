"""Tests for the physical plan properties that determine performance at scale."""

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.samples import at, append_table_file, make_message
from tremorlake.jobs import catalogs
from tremorlake.jobs.analysis import ANALYSES
from tremorlake.jobs.request_suite import OUTPUTS, shared_days
from tremorlake.operators import buckets
from tremorlake.operators.ranking import top_hits
from tremorlake.operators.rows import lookup_filter
from tremorlake.plans import analyses, dashboards, ingest, searches
from tremorlake.reports.analyses import analyse_together
from tremorlake.schema import EVENT_SCHEMA
from tremorlake.search.analyzers import WordAnalyzer
from tremorlake.search.index import TextIndex
from tremorlake.search.scoring import Match
from tremorlake.session import setting
from tremorlake.sources import catalog, tables
from tremorlake.sources.store import ROWS_PER_SORTED_PAGE, next_version
from tremorlake.streaming import rollups


@pytest.fixture
def plan(capsys):
    def explain_plan(df):
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree, details

    return explain_plan


def count_scanned_records(df):
    """Run the query and return the total number of rows output by its Parquet scans."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def generate_events(spark, count):
    fields = (
        "md5(string(id)) AS id",
        "'near town' || id AS place",
        "timestamp_seconds(id) AS time",
    )
    return (
        spark.range(count, numPartitions=4)
        .selectExpr(*fields)
        .to(StructType.fromDDL(EVENT_SCHEMA))
    )


def test_scoring_pushes_down_filters_without_shuffle_or_join(
    spark, small_data_dir, plan
):
    tree, details = plan(searches.bool_query(spark, small_data_dir))
    assert "Exchange" not in tree and "Join" not in tree
    assert (
        "GreaterThanOrEqual(magnitude,2.5)" in details
        and "EqualTo(status,reviewed)" in details
    )


def test_report_prunes_columns_and_aggregates_before_shuffle(
    spark, small_data_dir, plan
):
    tree, details = plan(analyses.top_regions(spark, small_data_dir))
    assert "ReadSchema: struct<magnitude:float,place:string,depth:float>" in details
    assert (
        tree.count("Exchange") == 1
        and "TakeOrderedAndProject" in tree
        and "partial_count" in details
    )


def test_timeline_fills_gaps_in_single_scan(spark, small_data_dir, plan):
    tree, _ = plan(dashboards.weekly_timeline(spark, small_data_dir))
    assert tree.count("Scan parquet") == 1 and "Join" not in tree


@pytest.mark.parametrize(
    "query", [ingest.normalize_events, ingest.topic_audit, ingest.export_drift]
)
def test_json_is_parsed_once(spark, small_data_dir, plan, query):
    _, details = plan(query(spark, small_data_dir))
    assert details.count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [
        searches.fuzzy_terms,
        searches.batch_search,
        searches.hit_count,
        dashboards.profile_by_depth,
    ],
)
def test_uses_only_equi_joins_and_no_python_udfs(spark, small_data_dir, plan, query):
    tree, _ = plan(query(spark, small_data_dir))
    assert "Join" in tree
    assert not any(
        operator in tree for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


def test_catalog_month_filter_prunes_partitions(spark, tmp_path, plan):
    batch = [
        make_message(
            month, {"id": str(month), "time": at(f"2024-0{month}-01").isoformat()}
        )
        for month in (1, 2)
    ]
    catalogs.merge_topic(
        spark,
        append_table_file(tmp_path, "quake_messages", batch),
        str(tmp_path / "catalog"),
    )
    february_df = catalog.read_documents(
        spark, str(tmp_path / "catalog"), months=["2024-02"]
    )
    assert "PartitionFilters" in plan(february_df)[1]
    assert february_df.select("id").collect() == [("2",)]


def test_unsplittable_file_is_repartitioned_once_after_filtering(
    spark, small_data_dir, plan, monkeypatch
):
    monkeypatch.setattr(tables, "SPREAD_BYTES", range(2**30))
    tree, details = plan(searches.bool_query(spark, small_data_dir))
    assert (
        tree.count("Exchange") == 1
        and "Join" not in tree
        and "EqualTo(status,reviewed)" in details
    )


def test_top_hits_and_total_count_use_single_pass(spark):
    spark.sparkContext.setJobGroup("hits", "one pass")
    hits_df = top_hits(
        spark.range(1_000, numPartitions=4).filter("id % 2 = 1"), 2, ["id"]
    )
    assert hits_df.collect() == [(1, 1, 500), (2, 3, 500)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("hits")) == 1
    assert top_hits(spark.range(2), 5, ["id"]).collect() == [(1, 0, 2), (2, 1, 2)]


def test_profile_by_type_scans_twice(spark, small_data_dir, plan):
    assert (
        plan(dashboards.profile_by_type(spark, small_data_dir))[0].count("Scan parquet")
        == 2
    )


def test_timelines_share_single_catalog_scan(spark, small_data_dir, plan):
    daily_df = shared_days(tables.read_table(spark, small_data_dir, "quake_catalog"))
    outputs = [output for output in OUTPUTS.values() if output.request_no == 5]
    assert [output.source for output in outputs] == ["days"] * 5
    assert not any(
        "quake_catalog" in plan(output.compute(daily_df))[1] for output in outputs
    )


@pytest.mark.parametrize("chosen", ["true", "magnitude IS NULL"])
def test_analyses_share_two_scans_and_match_standalone_runs(
    spark, small_data_dir, plan, monkeypatch, chosen
):
    events_df = tables.read_table(spark, small_data_dir, "quake_catalog").filter(chosen)
    scans = []

    def materialize_spy(df, materialize=buckets.materialized):
        scans.append(df)
        return materialize(df)

    monkeypatch.setattr(buckets, "materialized", materialize_spy)
    reports = analyse_together(events_df, [spec.compute for spec in ANALYSES.values()])
    assert (
        len(reports) == 6
        and len(scans) == 2
        and all(plan(df)[0].count("Scan parquet") <= 1 for df in scans)
    )
    for analysis, report_df in reports.items():
        assert not set(report_df.inputFiles()) & set(events_df.inputFiles())
        assert_same_rows(report_df, analysis(events_df))


@pytest.mark.parametrize("stored_events", [20_000, 200_000])
def test_lookup_scans_at_most_one_page_per_id_regardless_of_table_size(
    spark, tmp_path, stored_events
):
    with next_version(spark, str(tmp_path)) as draft:
        catalog.replace_documents(draft, generate_events(spark, stored_events))
        rollups.WEEKLY_ROLLUP.start(draft, generate_events(spark, stored_events))
    for table in (catalog.CATALOG, rollups.WEEKLY_ROLLUP.members):
        matched_df = draft.read(table).filter(
            lookup_filter(generate_events(spark, 3), "id")
        )
        assert (
            matched_df.count() == 3
            and count_scanned_records(matched_df) <= 3 * ROWS_PER_SORTED_PAGE
        )


def test_rare_term_search_skips_unrelated_postings_and_events(spark, tmp_path):
    with next_version(spark, f"{tmp_path}/catalog") as draft:
        catalog.replace_documents(draft, generate_events(spark, 50_000))
    index = TextIndex(spark, f"{tmp_path}/index", WordAnalyzer(), ["place"])
    index.build(draft.read(catalog.CATALOG))
    hits_df = index.corpus(draft.read(catalog.CATALOG)).scored(
        score=Match("place", "town77")
    )
    assert (
        hits_df.count() == 1 and count_scanned_records(hits_df) <= ROWS_PER_SORTED_PAGE
    )
    assert (
        count_scanned_records(index.postings().filter("term = 'town77'"))
        <= ROWS_PER_SORTED_PAGE
    )
