"""Tests that read-only queries match their reference SQL on edge-case and empty catalogs."""

import os
import random
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, load_reference_sql
from tests.samples import at, append_table_file
from tremorlake.plans import analyses, dashboards, ingest, searches, seismicity
from tremorlake.plans.registry import named_queries
from tremorlake.sources.tables import TABLE_SCHEMAS

QUERIES = [
    *(
        query
        for query in named_queries().values()
        if query.__module__ == dashboards.__name__
    ),
    analyses.global_stats,
    analyses.top_regions,
    analyses.daily_activity,
    analyses.magnitude_depth_correlation,
    analyses.depth_profile,
    analyses.magnitude_types,
    analyses.region_weekly_trend,
    analyses.region_profile,
    analyses.activity_spikes,
    ingest.catalog_scan,
    searches.text_tokens,
    searches.function_score,
    searches.ngram_search,
    searches.ranked_search,
    searches.fuzzy_search,
    searches.facet_places,
    searches.hit_digest,
    searches.search_timelines,
    searches.batch_partial_search,
    searches.search_run,
    seismicity.magnitude_regression,
    seismicity.magnitude_frequency_fit,
    seismicity.declustered_frequency_fit,
]

# Synthetic text: search terms, near matches, and characters that can break quoting, pattern matching or sorting.
WORDS = """Alaska ALASKA Alas Alsaka California Oklahoma seismic of of the 2.7 l'anse d’or 𐐀𐐀𐐀 ￮ é é
    a_b \\ ' " <em> $1 ${x} %s 🌋""".split()
SEPARATORS = [" "] * 6 + [", ", "-", ".", "\n", "\t", " "]


def edge_case_tables():
    rng = random.Random(1)

    def generate_text(max_words):
        words = rng.choices(WORDS, k=rng.randint(1, max_words))
        return rng.choice(
            [
                None,
                "",
                " ",
                *["".join(word + rng.choice(SEPARATORS) for word in words)] * 17,
            ]
        )

    def generate_event(event_id):
        random_time = at("2024-01-01") + timedelta(days=rng.uniform(0, 330))
        choices = {
            "magnitude": [
                None,
                -0.0,
                0,
                -1,
                1.5,
                2,
                2.25,
                2.3,
                2.5,
                4,
                4.5,
                5,
                7,
                rng.uniform(1, 9),
            ],
            "time": [
                None,
                at("2024-06-01"),
                at("2024-12-01"),
                at("2024-03-10T02:30"),
                *[random_time] * 6,
            ],
            "type": [None, "", "Earthquake", *["earthquake"] * 4],
            "tsunami": [None, 0, 1, 2],
            "mag_type": [None, "", " ", "ml", "ML", "𐐀", "￮", *"abcdefg"],
            "latitude": [
                None,
                -90,
                -1e-30,
                -0.0,
                48,
                50.1,
                66,
                90,
                91,
                rng.uniform(-90, 90),
            ],
            "longitude": [
                None,
                -180,
                -140,
                -1e-30,
                0,
                170,
                179.99,
                180,
                181,
                rng.uniform(-180, 180),
            ],
            "depth": [None, -1, -0.0, 0.001, 10, 50, 70, 100, 300, rng.uniform(0, 700)],
        }
        sampled_fields = {name: rng.choice(values) for name, values in choices.items()}
        return {
            "id": event_id,
            "place": generate_text(6),
            "title": generate_text(6),
            **sampled_fields,
        }

    min_magnitudes = [None, -1, 0, 2.3, 5]
    result_limits = [None, -1, 0, 3, 2**31 - 1]
    return {
        "quake_catalog": [
            generate_event(event_id)
            for event_id in ["", " ", "A", "a", "𐐀", "￮", *map(str, range(900))]
        ],
        "saved_searches": [
            (
                search_id,
                generate_text(3),
                rng.choice(min_magnitudes),
                rng.choice(result_limits),
            )
            for search_id in range(-2, 23)
        ],
        "stop_words": [
            ("of", "en"),
            ("the", "en"),
            ("l'anse", "fr"),
            ("", "en"),
            ("\\", "en"),
        ],
    }


@pytest.fixture(scope="module", params=["awkward", "empty"])
def odd_dir(request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd")
    tables = edge_case_tables() if request.param == "awkward" else {}
    for name in TABLE_SCHEMAS:
        append_table_file(base_dir, name, tables.get(name, []))
    return str(base_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(spark, odd_dir, query):
    result = query(spark, odd_dir)
    if sql := load_reference_sql(query):
        assert_matches_sql(result, sql, odd_dir)
    else:
        assert result.isEmpty() == ingest.catalog_scan(spark, odd_dir).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        ingest.geojson_scan,
        ingest.json_scan,
        ingest.catalog_upsert,
        searches.search_run,
        seismicity.aftershock_chains,
    ],
    ids=lambda query: query.__name__,
)
def test_query_handles_sample_tables_with_nulls_and_duplicates(spark, query):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(base_dir):
        pytest.skip("The sample data has no folder called odd")
    assert_matches_sql(query(spark, base_dir), load_reference_sql(query), base_dir)
