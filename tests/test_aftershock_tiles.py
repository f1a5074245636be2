"""Test aftershock sequences in dense grid cells against the all-pairs reference SQL."""

import random
from collections import Counter
from datetime import timedelta

from tests.compare import assert_matches_sql
from tests.samples import at
from tests.test_models import (
    create_catalog_df,
    count_intermediate_rows,
    generate_boundary_events,
)
from tremorlake.models import aftershocks
from tremorlake.plans import seismicity_sql


def test_dense_cell_chains_match_sql_with_bounded_intermediate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(aftershocks, "MAX_ROWS_PER_TILE", 100)
    catalog_df = create_catalog_df(
        spark,
        tmp_path,
        generate_boundary_events(random.Random(9), 2_000, 0.9, timedelta(hours=6), 60),
    )

    def build_and_verify_chains():
        chains_df = aftershocks.build_aftershock_chains(catalog_df, block_size=2)
        assert_matches_sql(chains_df, seismicity_sql.AFTERSHOCK_CHAINS, tmp_path)

    assert (
        count_intermediate_rows(monkeypatch, aftershocks, build_and_verify_chains)
        < 3 * 2_000
    )


def test_events_are_materialized_once_when_nearly_all_have_a_parent(
    spark, tmp_path, monkeypatch
):
    sequence = [
        {
            "latitude": 10 + minute % 7 / 100,
            "longitude": 20,
            "time": at("2024-01-01") + timedelta(minutes=minute),
            "magnitude": 3 if minute % 100 else 8 - minute / 1_000,
        }
        for minute in range(2_000)
    ]
    catalog_df = create_catalog_df(spark, tmp_path, sequence)

    def build_and_verify_chains():
        assert_matches_sql(
            aftershocks.build_aftershock_chains(catalog_df),
            seismicity_sql.AFTERSHOCK_CHAINS,
            tmp_path,
        )

    assert (
        count_intermediate_rows(monkeypatch, aftershocks, build_and_verify_chains)
        < 1.1 * 2_000
    )


def test_duplicate_and_null_ids_do_not_fan_out_in_multi_tile_cell(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(aftershocks, "MAX_ROWS_PER_TILE", 1)
    reports = [
        *[("main", 7, "2024-01-01", 10)] * 2,
        *[("after", 6, "2024-01-02", 10)] * 2,
        ("moved", 3, "2024-01-03", 10),
        ("moved", 3, "2024-01-03", 40),
        (None, 3, "2024-01-03", 40),
    ]
    rows = [
        {
            "id": event_id,
            "magnitude": magnitude,
            "time": at(day),
            "latitude": latitude,
            "longitude": 20,
        }
        for event_id, magnitude, day, latitude in reports
    ]
    assert Counter(
        map(
            tuple,
            aftershocks.build_aftershock_chains(
                create_catalog_df(spark, tmp_path, rows)
            ).collect(),
        )
    ) == {
        ("main", None, "main", 0, 3): 2,
        ("after", "main", "main", 1, 3): 1,
        ("moved", "after", "main", 2, 3): 1,
        (None, None, None, 0, 1): 1,
    }
