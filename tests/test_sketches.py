"""Test that approximate reports stay within their error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.samples import at, append_table_file, with_event_ids, records, stored
from tremorlake.plans import building_blocks, dashboards


@pytest.fixture(scope="module", params=["sample", "many places"])
def folder(request, data_dir, tmp_path_factory):
    """Provide the sample data, or a catalog with edge-case values and more places than any sketch can hold."""
    if request.param == "sample":
        return data_dir
    rng = random.Random(9)
    generated_dir = tmp_path_factory.mktemp("places")
    rows = with_event_ids(
        {
            "place": rng.choice(
                [f"place {i}"] * 6
                + [f"town {int(rng.paretovariate(0.5))}"] * 2
                + ["", None]
            ),
            "mag_type": rng.choice(["ml", "ml", "", None]),
            "time": rng.choice([at("2024-01-31T23:59:59"), at("2024-02-01"), None]),
            "magnitude": rng.choice([rng.random(), None]),
            "net": "xa",
        }
        for i in range(60_000)
    )
    rows += [{"id": "blank", "mag_type": "mb", "place": "", "time": at("2024-01-01")}]
    rows += [{"id": "nameless", "mag_type": "md", "time": at("2024-01-01")}]
    for part in range(4):
        append_table_file(generated_dir, "quake_catalog", rows[part::4])
    return str(generated_dir)


def assert_within_one_percent_of_rank(estimate, values, percentile):
    sorted_values, count = sorted(values), len(values)
    low = max(count * (percentile - 1) // 100, 1)
    high = min(math.ceil(count * (percentile + 1) / 100), count)
    assert estimate in sorted_values[low - 1 : high]


def test_distinct_places(spark, folder):
    places = defaultdict(list)
    for event in stored(folder, "quake_catalog"):
        if event["time"] and event["mag_type"] is not None:
            for period in (f"{event['time']:%Y-%m}", "all"):
                places[event["mag_type"], period].append(event["place"])
    result_rows = records(dashboards.approx_distinct_places(spark, folder))
    assert len(result_rows) == len(places)
    for row in result_rows:
        group = places[row["mag_type"], row["period"]]
        assert row["events"] == len(group)
        assert row["distinct_places"] == pytest.approx(
            len(set(group) - {None}), rel=0.03
        )


def test_percentiles(spark, folder):
    values = defaultdict(list)
    for event in stored(folder, "quake_catalog"):
        for measure in ("magnitude", "depth"):
            if event["mag_type"] is not None and event[measure] is not None:
                values[event["mag_type"], measure].append(event[measure])
    result_rows = records(dashboards.approx_percentiles(spark, folder))
    assert len(result_rows) == 5 * len(values)
    for row in result_rows:
        assert row["value_count"] == len(values[row["mag_type"], row["measure"]])
        assert_within_one_percent_of_rank(
            row["estimate"], values[row["mag_type"], row["measure"]], row["pct"]
        )


def test_median(spark, folder):
    magnitudes = defaultdict(list)
    for event in stored(folder, "quake_catalog"):
        if event["net"] is not None and event["magnitude"] is not None:
            magnitudes[event["net"]].append(event["magnitude"])
    result_rows = records(building_blocks.approx_median(spark, folder))
    assert len(result_rows) == len(magnitudes)
    for row in result_rows:
        assert_within_one_percent_of_rank(
            row["median_magnitude"], magnitudes[row["net"]], 50
        )


def test_top_places(spark, folder):
    counts = Counter(
        event["place"]
        for event in stored(folder, "quake_catalog")
        if event["place"] is not None
    )
    result_rows = records(dashboards.approx_top_places(spark, folder))
    total = counts.total()
    assert {place for place, count in counts.items() if count >= 0.002 * total} <= {
        r["place"] for r in result_rows
    }
    for row in result_rows:
        assert row["total_events"] == total
        assert (
            abs(row["estimated_events"] - counts[row["place"]])
            <= 0.001 * total
            <= counts[row["place"]]
        )
