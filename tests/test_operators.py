"""Tests for generic operators and column expressions, using cases that can be verified by hand."""

import random
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import at, collect_column, events, records, create_df
from tremorlake.functions import measures, utc
from tremorlake.functions.events import location, region, severity
from tremorlake.functions.numbers import floor_div, shortest_decimal
from tremorlake.operators import buckets, graph, quantiles, ranking, rows, series
from tremorlake.operators.skew import salted_join
from tremorlake.operators.validation import ValidationError, completeness


def magnitudes(spark, *values):
    return events(spark, [{"magnitude": value} for value in values])


def evaluate(df, expression):
    return collect_column(df.select(expression.alias("value")), "value")


def test_severity_boundaries(spark):
    actual = evaluate(
        magnitudes(spark, None, -1, 0, 2.99, 3, 4.99, 5, 6.99, 7), severity()
    )
    assert actual == [
        None,
        "minor",
        "minor",
        "minor",
        "light",
        "light",
        "moderate",
        "moderate",
        "major",
    ]


def test_region_extracts_text_after_last_separator(spark):
    cases = {
        "south of the Fiji Islands": "the Fiji Islands",
        "9 km N of Isle of  Man\t ": "Man\t",
        "west of of Tarn": "of Tarn",
        "north of ": "",
        " 5 km N OF Tarn ": " 5 km N OF Tarn ",
        "": "Region inconnue",
        None: "Region inconnue",
    }
    assert evaluate(
        events(spark, [{"place": place} for place in cases]), region()
    ) == list(cases.values())


def test_location_accepts_zero_and_is_null_for_missing_coordinate(spark):
    points = events(spark, [{"latitude": 0, "longitude": 0}, {"latitude": 5}])
    assert evaluate(points, location()) == [{"lat": 0, "lon": 0}, None]


def test_weeks_start_on_monday_in_utc(spark):
    times = events(
        spark,
        [
            {"time": at(t)}
            for t in ("2025-03-09T23:59:59.999", "2025-03-10", "1969-12-28T23:00")
        ],
    )
    mondays = [date(2025, 3, 3), date(2025, 3, 10), date(1969, 12, 22)]
    assert evaluate(times, utc.period_start("time", "week")) == mondays


def test_shortest_decimal_uses_positional_notation_and_round_trips(spark):
    rng = np.random.default_rng(1)
    values = np.float32(
        [0, 10, 2.7, -0.05, 1e-5, 12345678, 3e20, *rng.uniform(-700, 700, 300)]
    )
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(
        magnitudes(spark, *values, None), shortest_decimal(F.col("magnitude"))
    ) == [*expected, None]


def test_range_bounds_use_column_precision(spark):
    filtered_df = rows.filter_range(
        magnitudes(spark, 2.2, 2.3, 4.6, 4.7, None), "magnitude", 2.3, 4.7
    )
    assert collect_column(filtered_df, "id") == ["e0001", "e0002"]


def test_drop_fields_handles_nested_and_missing_fields(spark):
    documents = spark.sql(
        "SELECT 1 id, 2 `@version`, struct(3 original) event, struct(4 original, 5 kind) other"
    )
    result_df = rows.drop_fields(
        documents,
        ["@version", "event.original", "other.original", "absent", "absent.field"],
    )
    assert records(result_df) == [{"id": 1, "other": {"kind": 5}}]


def test_validation_reports_missing_columns_and_rejects_empty_tables(spark):
    with pytest.raises(ValidationError, match="magnitude, depth"):
        completeness(magnitudes(spark, 1).select("id"), ["magnitude", "depth"])
    with pytest.raises(ValidationError, match="no rows"):
        completeness(magnitudes(spark), ["magnitude"])


def test_extended_stats_with_two_one_and_zero_values(spark):
    pair_stats, single_stats, null_stats = (
        magnitudes(spark, *values)
        .agg(*measures.extended_stats("magnitude", "n"))
        .first()
        for values in ((2.2, 2.4), (4.9,), (None,))
    )
    expected = (0.0100000048, 0.0200000095, 2.1000000238, 2.5000001192)
    assert (
        pair_stats.variance_pop,
        pair_stats.variance_sample,
        pair_stats.lower_pop,
        pair_stats.upper_pop,
    ) == pytest.approx(expected, abs=1e-10)
    assert (
        single_stats.variance_pop,
        single_stats.variance_sample,
        single_stats.upper_sample,
    ) == (0, None, None)
    assert (
        null_stats.n,
        null_stats.sum_magnitude,
        null_stats.sum_squares,
        null_stats.mean_magnitude,
    ) == (0, 0, 0, None)


@pytest.mark.parametrize(
    ("values", "percentiles", "median"),
    [
        ((2.2, 2.4, None), (2.25, 2.3, 2.398), 2.2),
        ((5.2, 5.7, 5.8, 5.9, 6.0, 6.1), (5.725, 5.85, 6.095), 5.8),
        ((1, 1, 1, 1, 9), (1, 1, 8.68), 1),
        ((None,), (None, None, None), None),
    ],
)
def test_percentiles_interpolate_but_lower_median_does_not(
    spark, values, percentiles, median
):
    agg_exprs = [
        *(quantiles.percentile("magnitude", p) for p in (25, 50, 99)),
        quantiles.lower_median("magnitude"),
    ]
    actual = (
        quantiles.value_counts(magnitudes(spark, *values), "magnitude")
        .agg(*agg_exprs)
        .first()
    )
    assert tuple(actual) == pytest.approx((*percentiles, median))


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    pairs = [
        ("line", 1, 2),
        ("line", 2, 1),
        ("line", 9, None),
        ("single", 1, 1),
        ("flat", 0.7, None),
    ]
    pairs += [("flat", 0.1, depth) for depth in range(50)]
    grouped = (
        create_df(spark, "name string, x double, y double", pairs)
        .repartition(7)
        .groupBy("name")
    )
    assert dict(grouped.agg(measures.pearson("x", "y")).collect()) == {
        "line": -1,
        "single": None,
        "flat": None,
    }


def test_approximate_cardinality_is_within_tolerance(spark):
    assert spark.range(5_000).agg(measures.cardinality("id", 0.02)).first()[
        0
    ] == pytest.approx(5_000, rel=0.06)


def test_moving_averages_and_running_total(spark):
    df = create_df(
        spark, "step int, amount double", enumerate([10, 20, None, 40, 10, 70])
    )
    assert evaluate(
        df.dropna(), F.round(series.trailing_average("amount", "step"), 1)
    ) == [10, 15, 23.3, 23.3, 40]
    lagged_df = df.withColumn(
        "lagged", F.round(series.lagged_average("amount", "step"), 1)
    )
    assert collect_column(lagged_df, "lagged", "step") == [
        None,
        10,
        None,
        15,
        23.3,
        23.3,
    ]
    assert evaluate(df, series.running_total("amount", "step")) == [
        10,
        30,
        30,
        70,
        80,
        150,
    ]


def test_running_sums_carry_across_blocks(spark):
    steps = sorted(random.Random(2).sample(range(-500, 500), 200))
    df = create_df(spark, "step long", zip(steps)).repartition(5)
    totals_df = series.running_sums(
        df, ["step"], floor_div(F.col("step"), 16), {"total": F.col("step")}
    )
    assert collect_column(totals_df, "total", "step") == list(accumulate(steps))


def test_top_terms_breaks_ties_by_value_and_counts_remaining_rows(spark):
    places = events(
        spark,
        [{"place": place} for place in ("b", "a", "c", "c", "", None, None, None)],
    )
    terms_df = buckets.top_terms(places, "place", 3, "rank")
    assert sorted(terms_df.collect()) == [(1, "c", 2, 1), (2, "", 1, 1), (3, "a", 1, 1)]


def test_top_k_per_group_is_correct_for_large_k(spark):
    df = spark.range(5_000).selectExpr("id", "id % 2 AS parity")
    ranked_df = ranking.top_k_per_group(df, ["parity"], 1_500, ["id"], "rank")
    assert sorted(ranked_df.collect()) == [(n, n % 2, n // 2 + 1) for n in range(3_000)]


def test_histograms_fill_inner_gaps_only(spark):
    histogram_df = buckets.histogram(
        magnitudes(spark, -0.1, 1.0, 1.49, None), "magnitude", 0.5
    )
    assert sorted(histogram_df.collect()) == [(-0.5, 1), (0.0, 0), (0.5, 0), (1.0, 2)]
    assert buckets.histogram(magnitudes(spark, None), "magnitude", 0.5).isEmpty()

    events_df = events(
        spark,
        [
            {"time": at("2023-12-31T23:59"), "sig": 4},
            {"time": at("2024-03-01"), "sig": 6},
        ],
    )
    monthly_df = buckets.date_histogram(
        events_df, "time", "month", "month", [F.max("sig").alias("sig")]
    )
    assert [tuple(row)[1:] for row in sorted(monthly_df.collect())] == [
        (1, 4),
        (0, None),
        (0, None),
        (1, 6),
    ]


def test_range_buckets_include_lower_bound_allow_overlap_and_keep_empty_buckets(spark):
    ranges = {"low": (0, 2), "any": (None, None), "high": (9, None)}
    buckets_df = buckets.range_buckets(
        magnitudes(spark, -1, 0, 2, None), "magnitude", ranges
    )
    assert dict(buckets_df.select("magnitude_range", "events").collect()) == {
        "low": 1,
        "any": 3,
        "high": 0,
    }


@pytest.mark.parametrize("max_edges_per_task", [10, graph.MAX_EDGES_PER_TASK])
def test_connected_components_of_path_star_and_pair(spark, max_edges_per_task):
    edges = [
        *((n, n + 1) for n in range(99)),
        *((n, 200) for n in range(201, 300)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    labels = graph.connected_components(
        create_df(spark, "source long, target long", edges), max_edges_per_task
    )
    members = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(collect_column(members, "nodes")) == [
        list(range(100)),
        list(range(200, 300)),
        [400, 401],
    ]


def test_tree_roots_of_long_chain_and_branching_tree(spark):
    edges = create_df(
        spark,
        "node int, parent int",
        [*((n + 1, n) for n in range(70)), (101, 100), (102, 100)],
    )
    expected = [*((n, 0, n) for n in range(1, 71)), (101, 100, 1), (102, 100, 1)]
    assert sorted(graph.tree_roots(edges).collect()) == expected


def test_tree_roots_salts_key_that_becomes_hot_after_pointer_jumping(
    spark, monkeypatch
):
    salted_flags = []

    def spy_salted_join(*args):
        joined_df = salted_join(*args)
        salted_flags.append(
            "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
        )
        return joined_df

    monkeypatch.setattr(graph, "salted_join", spy_salted_join)
    edges = spark.range(1, 2_500).selectExpr("id AS node", "id DIV 50 AS parent")
    assert sorted(graph.tree_roots(edges).collect()) == [
        (n, 0, 1 + (n >= 50)) for n in range(1, 2_500)
    ]
    assert salted_flags == [False, True]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_salts_hot_key(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = (
        spark.range(20_000).selectExpr("id DIV 2 AS key", "id AS value").hint("merge")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", how)
    assert sorted(joined_df.collect(), key=str) == sorted(
        skewed_df.join(lookup_df, "key", how).collect(), key=str
    )
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()
