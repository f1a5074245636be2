"""Tests comparing zones, aftershock chains and duplicate groups to all-pairs SQL, and fitted models to baselines."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.samples import (
    at,
    collect_column,
    events,
    append_table_file,
    with_event_ids,
    records,
    stored,
)
from tremorlake.models import (
    aftershocks,
    classifiers,
    clusters,
    duplicates,
    forecast,
    zones,
)
from tremorlake.operators import graph
from tremorlake.plans import seismicity, seismicity_sql
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import load_current_version
from tremorlake.sources.tables import read_table


def create_catalog_df(spark, base_dir, rows):
    append_table_file(base_dir, "quake_catalog", with_event_ids(rows))
    return read_table(spark, str(base_dir), "quake_catalog")


def generate_boundary_events(rng, count, spread_degrees, time_step, num_steps):
    """Generate events near the antimeridian and the north pole, with frequent timestamp ties and some duplicates."""
    rows = [
        {
            "latitude": min(
                90,
                rng.choice([0, 0, 90 - spread_degrees / 2])
                + rng.uniform(0, spread_degrees),
            ),
            "longitude": (rng.uniform(-spread_degrees, spread_degrees) % 360) - 180,
            "time": at("1969-12-31T23:59:50") + time_step * rng.randrange(num_steps),
            "magnitude": rng.choice([None, 3, 5, 5, 5.5, rng.uniform(5, 8)]),
            "net": rng.choice(["xa", "xa", "xa", "xb", "XA", "", None]),
        }
        for _ in range(count)
    ]
    return [
        *rows,
        *rows[:5] * 8,
        {"latitude": 91, "longitude": 0, "time": at("1970-01-01"), "magnitude": 9},
        {},
    ]


def count_intermediate_rows(monkeypatch, module, job):
    """Run `job` and return the total row count of the intermediate tables that `module` materializes."""
    counts = []

    def materialize_and_count(df):
        materialized_df = materialized(df)
        counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialized", materialize_and_count)
    job()
    return sum(counts)


@pytest.mark.parametrize("block_size", [4, aftershocks.ENTRIES_PER_BLOCK])
def test_aftershock_chains_are_independent_of_block_size(spark, tmp_path, block_size):
    catalog = create_catalog_df(
        spark,
        tmp_path,
        generate_boundary_events(random.Random(7), 400, 1.5, timedelta(hours=12), 60),
    )
    chains = aftershocks.build_aftershock_chains(catalog, block_size=block_size)
    assert_matches_sql(chains, seismicity_sql.AFTERSHOCK_CHAINS, tmp_path)


def test_parent_search_scans_few_blocks_per_event_after_swarm(spark, monkeypatch):
    swarm = spark.range(64_000, numPartitions=8).selectExpr(
        "string(id) AS id",
        "float(if(id % 2 = 0, 5 + rand(1), 3)) AS magnitude",
        "timestamp_seconds(id % 2 * 172800 + rand(2) * 3600) AS time",
        "float(rand(3) / 20) AS latitude",
        "float(rand(4) / 20) AS longitude",
    )
    assert (
        count_intermediate_rows(
            monkeypatch, aftershocks, lambda: aftershocks.find_parents(swarm)
        )
        < 25 * 64_000
    )


def test_parent_search_does_not_rematerialize_dense_catalog(spark, monkeypatch):
    dense_catalog = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id) AS id",
        "float(3 + 3 * rand(1)) AS magnitude",
        "timestamp_seconds(rand(2) * 864000) AS time",
        "float(rand(3)) AS latitude",
        "float(rand(4)) AS longitude",
    )
    assert (
        count_intermediate_rows(
            monkeypatch, aftershocks, lambda: aftershocks.find_parents(dense_catalog)
        )
        < 2 * 20_000
    )


def test_duplicate_search_avoids_all_pairs_join_for_swarms_at_distance_threshold(
    spark, monkeypatch
):
    swarms = spark.range(8_000, numPartitions=8).selectExpr(
        "string(id) AS id",
        "if(id % 2 = 0, 'xa', 'xb') AS net",
        "timestamp_seconds(rand(1)) AS time",
        "float(0.02 + rand(2) / 100) AS latitude",
        "float(30 + id % 2 * 0.18 + rand(3) / 100) AS longitude",
    )
    assert (
        count_intermediate_rows(
            monkeypatch, duplicates, lambda: duplicates.find_duplicate_groups(swarms)
        )
        < 4_000**2 / 50
    )


@pytest.mark.parametrize("name", ["active_zones", "duplicate_report_groups"])
def test_groups_match_sql_when_graph_exceeds_single_task_limit(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(graph, "MAX_EDGES_PER_TASK", 5)
    assert_matches_sql(
        getattr(seismicity, name)(spark, data_dir),
        getattr(seismicity_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize("max_reports_per_box", [1, duplicates.MAX_REPORTS_PER_BOX])
def test_duplicate_search_finds_all_matches_in_dense_boxes(
    spark, tmp_path, max_reports_per_box
):
    rng = random.Random(8)
    rows = generate_boundary_events(rng, 300, 0.4, timedelta(seconds=2), 40)
    # Add pairs of dense single-network swarms where only the facing edges are within the distance threshold.
    for pair_index in range(12):
        for net, min_longitude in (("xa", 30.0), ("xb", 30.2)):
            time = at("2024-01-01") + timedelta(minutes=pair_index)
            longitudes = [min_longitude + rng.uniform(0, 0.03) for _ in range(9)]
            rows += [
                {"latitude": 0, "longitude": longitude, "time": time, "net": net}
                for longitude in longitudes
            ]
    groups = duplicates.find_duplicate_groups(
        create_catalog_df(spark, tmp_path, rows),
        max_reports_per_box=max_reports_per_box,
    )
    assert_matches_sql(groups, seismicity_sql.DUPLICATE_REPORT_GROUPS, tmp_path)


def test_zones_cross_antimeridian_but_not_poles(spark, tmp_path):
    boundary_points = [
        (0, 179.9),
        (0.25, 180),
        (0.5, -179.7),
        (90, 0),
        (89.9, 0.3),
        (90, 180),
        (-90, 0),
        (-0.3, 179.9),
    ]
    rows = [
        {"latitude": lat, "longitude": lon}
        for lat, lon in [*boundary_points * 2, (-0.1, 179.9)]
    ]
    assert_matches_sql(
        zones.active_zones(create_catalog_df(spark, tmp_path, rows)),
        seismicity_sql.ACTIVE_ZONES,
        tmp_path,
    )


def directions(latitudes, longitudes):
    lat = np.radians(np.float64(latitudes))
    lon = np.radians(np.float64(longitudes))
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def distances_km(points, centres):
    return (
        2
        * 6371
        * np.arcsin(
            np.minimum(1, np.linalg.norm(points[:, None] - centres[None], axis=2) / 2)
        )
    )


def test_clustering_assigns_nearest_centre_and_is_comparable_to_baseline_kmeans(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(seismicity, "work_folder", lambda *_: str(tmp_path))
    catalog = pd.DataFrame(stored(data_dir, "quake_catalog")).query(
        "abs(latitude) <= 90 and abs(longitude) <= 180"
    )
    assignments = seismicity.epicentre_clusters(spark, data_dir).toPandas()
    joined_pdf = catalog.merge(assignments, on="id", how="outer", validate="1:1")
    centres_pdf = joined_pdf.groupby("cluster_no")[["centre_lat", "centre_lon"]].first()
    assert list(centres_pdf.index) == list(range(1, 21))
    saved_centres = load_current_version(spark, str(tmp_path)).read(clusters.CENTRES)
    assert records(saved_centres, "cluster_no") == centres_pdf.reset_index().to_dict(
        "records"
    )

    points = directions(joined_pdf.latitude, joined_pdf.longitude)
    centres = directions(centres_pdf.centre_lat, centres_pdf.centre_lon)
    assert joined_pdf.distance_km.to_numpy() == pytest.approx(
        distances_km(points, centres).min(axis=1), abs=1e-6
    )
    cluster_sums = pd.DataFrame(points).groupby(joined_pdf.cluster_no).sum().to_numpy()
    assert (
        distances_km(
            cluster_sums / np.linalg.norm(cluster_sums, axis=1)[:, None], centres
        )
        .diagonal()
        .max()
        <= clusters.CONVERGENCE_TOLERANCE_KM
    )

    baseline_centres = points[:1]
    while len(baseline_centres) < 20:
        baseline_centres = np.vstack(
            [
                baseline_centres,
                points[distances_km(points, baseline_centres).min(axis=1).argmax()],
            ]
        )
    for _ in range(20):
        baseline_sums = (
            pd.DataFrame(points)
            .groupby(distances_km(points, baseline_centres).argmin(axis=1))
            .sum()
            .to_numpy()
        )
        baseline_centres = (
            baseline_sums / np.linalg.norm(baseline_sums, axis=1)[:, None]
        )
    assert (joined_pdf.distance_km**2).mean() <= 1.05 * (
        distances_km(points, baseline_centres).min(axis=1) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], 0),
        ([(5, 180), (5, -180), (90, 1), (90, 2)], 2),
        ([(1, 1 + n / 1e4) for n in range(6)] + [(40, 40)] * 9, 4),
    ],
    ids=["none", "fewer different points than clusters", "points within metres"],
)
def test_clustering_handles_few_points(spark, points, expected):
    catalog = events(
        spark, [{}, *({"latitude": lat, "longitude": lon} for lat, lon in points)]
    )
    cluster_ids = collect_column(
        clusters.assign_clusters(catalog, clusters.fit_centres(catalog, clusters=4)),
        "cluster_no",
    )
    assert len(cluster_ids) == len(points) and set(cluster_ids) == set(
        range(1, expected + 1)
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (labels == 0).sum()
    )


@pytest.mark.parametrize(
    "problem",
    [classifiers.TSUNAMI_FLAG, classifiers.QUARRY_BLAST],
    ids=["tsunami", "blast"],
)
def test_classifiers_beat_baselines_on_holdout_events(
    spark, data_dir, tmp_path, problem
):
    catalog = read_table(spark, data_dir, "quake_catalog")
    trained = classifiers.train_and_score(
        catalog, problem, seismicity.TRAINING_END, str(tmp_path)
    )
    scores = trained.read(classifiers.SCORES).toPandas()
    auc = area_under_roc(scores.probability, scores.label)
    mse = ((scores.probability - scores.label) ** 2).mean()
    assert scores.probability.between(0, 1).all()
    assert auc > area_under_roc(scores.baseline, scores.label)
    assert mse < ((trained.notes["training_share"] - scores.label) ** 2).mean()
    metrics = trained.read(classifiers.QUALITY).where("predictor = 'model'").first()
    assert (metrics.area_under_roc, metrics.mean_squared_error) == pytest.approx(
        (auc, mse), abs=1e-3
    )


def test_classifier_avoids_label_leakage_and_scores_rows_with_missing_features(
    spark, tmp_path
):
    train_rows = [
        {
            "time": at("2024-08-31T23:59"),
            "magnitude": magnitude,
            "tsunami": int(magnitude > 5),
        }
        for magnitude in range(2, 9)
    ]
    holdout_rows = [
        {"time": at("2024-09-01"), "magnitude": magnitude, "tsunami": flag}
        for magnitude in (3, 7)
        for flag in (0, 1, 2)
    ]

    def train_and_predict(name, rows):
        catalog = events(spark, rows)
        target = str(tmp_path / name)
        trained = classifiers.train_and_score(
            catalog, classifiers.TSUNAMI_FLAG, date(2024, 9, 1), target
        )
        return collect_column(trained.read(classifiers.SCORES), "probability", "id")

    weak, weak_flagged, strong, strong_flagged = train_and_predict(
        "both", train_rows + holdout_rows
    )
    assert weak == weak_flagged < 0.5 < strong == strong_flagged
    assert (
        train_and_predict("one label", train_rows[:2] + holdout_rows)
        == train_and_predict("no training", holdout_rows)
        == [0] * 4
    )


def test_forecasts_beat_moving_average_without_lookahead(spark, data_dir, tmp_path):
    counts = Counter(
        (e["net"], e["time"].date())
        for e in stored(data_dir, "quake_catalog")
        if e["net"] and e["time"]
    )
    last_date = max(day for _, day in counts)
    rows = records(seismicity.daily_count_forecast(spark, data_dir))
    forecasts = {(row["net"], row["event_date"]): row["forecast"] for row in rows}
    assert forecasts.keys() == {
        (net, last_date - timedelta(lag)) for net, _ in counts for lag in range(90)
    }
    for row in rows:
        current_count, *previous_counts = (
            counts[row["net"], row["event_date"] - timedelta(lag)] for lag in range(4)
        )
        assert (row["events"], row["baseline"]) == (
            current_count,
            pytest.approx(sum(previous_counts) / 3),
        ) and row["forecast"] >= 0
    errors = {
        name: sum(abs(row[name] - row["events"]) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < errors["baseline"]

    cutoff = at(f"{last_date - timedelta(30)}T06:00")
    truncated_df = read_table(spark, data_dir, "quake_catalog").where(
        F.col("time") < cutoff
    )
    for row in records(
        forecast.fit_and_forecast(truncated_df, str(tmp_path), days=20).read(
            forecast.FORECASTS
        )
    ):
        assert row["forecast"] == pytest.approx(
            forecasts[row["net"], row["event_date"]]
        )


def test_forecast_model_trains_on_full_history_and_reports_errors(spark, tmp_path):
    steady_rows = [
        {"net": "xa", "time": at("2024-12-01") - timedelta(lag)} for lag in range(400)
    ]
    steady_fit, burst_fit = (
        forecast.fit_and_forecast(events(spark, rows), str(tmp_path / str(len(rows))))
        for rows in (steady_rows, steady_rows + [steady_rows[300]] * 200)
    )
    steady_error, burst_error = (
        collect_column(fit.read(forecast.MODEL), "training_error", "event_date")[-1]
        for fit in (steady_fit, burst_fit)
    )
    assert burst_error > steady_error + 0.4
    absolute_errors = [
        abs(row["forecast"] - row["events"])
        for row in records(burst_fit.read(forecast.FORECASTS))
    ]
    assert burst_fit.read(forecast.ERRORS).first() == pytest.approx(
        (np.mean(absolute_errors), 0)
    )
