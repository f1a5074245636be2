"""Cluster epicentres into geographic regions with spherical k-means.

Spark first aggregates all events into a grid of bounded size. Multiple initializations run on that
summary without rescanning the events, and the best result is then refined on the full dataset.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.operators.rows import with_column_evaluated_once
from tremorlake.sources.store import Table
from tremorlake.sources.tables import literal_table

CENTRES = Table("centres", "cluster_no int, centre_lat double, centre_lon double")

# The Earth's surface intersects fewer than 20,000 cubes of the initial size. If too few are occupied, they are
# subdivided, which keeps the summary below CELLS_PER_CLUSTER * CUBE_SPLIT_FACTOR ** 3 rows per cluster.
INITIAL_CUBE_KM = 200.0
MIN_CUBE_KM = 1e-9
CUBE_SPLIT_FACTOR = 4
CELLS_PER_CLUSTER = 25

NUM_INITS = 12
MAX_ITERATIONS_PER_INIT = 100

# Refinement has converged once every centre is within this distance of the mean of its events.
CONVERGENCE_TOLERANCE_KM = 25.0


def fit_centres(events: DataFrame, clusters: int = 20, seed: int = 0) -> np.ndarray:
    """Return the Cartesian centres of `clusters` non-empty clusters, or fewer if there are too few distinct points."""
    points = events.filter(geo.has_valid_coordinates()).select(*geo.position())
    cells, weights = _summarise_grid(points, clusters)
    if len(cells) <= clusters:
        return cells
    rng = np.random.default_rng(seed)
    fits = [
        _fit_weighted_kmeans(
            cells, weights, _init_centres(cells, weights, clusters, rng)
        )
        for _ in range(NUM_INITS)
    ]
    centres = min(
        fits, key=lambda fit: weights @ _squared_chords(cells, fit).min(axis=1)
    )

    # Each iteration reduces the sum of squared chord distances, so the loop terminates.
    farthest_point = F.max(F.struct("squared_chord", *geo.AXES))
    while True:
        cluster_stats = (
            _with_nearest_centre(points, centres)
            .groupBy("cluster_no")
            .agg(farthest_point, *map(F.sum, geo.AXES))
            .collect()
        )
        new_centres = centres.copy()
        empty_clusters = set(range(clusters))
        for cluster_no, _, *position_sum in cluster_stats:
            empty_clusters.remove(cluster_no - 1)
            if any(position_sum):
                new_centres[cluster_no - 1] = _project_to_surface(
                    np.array([position_sum])
                )[0]
        squared_chord, *outlier = max(row[1] for row in cluster_stats)
        if empty_clusters and squared_chord > 0:
            new_centres[min(empty_clusters)] = outlier
        elif (
            np.linalg.norm(new_centres - centres, axis=1).max()
            <= CONVERGENCE_TOLERANCE_KM
        ):
            return centres
        centres = new_centres


def build_centre_table(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert Cartesian centres to latitude and longitude rows with the `CENTRES` schema."""
    x, y, z = centres.T
    coordinates = zip(
        np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
    )
    rows = (
        {"cluster_no": n, "centre_lat": lat, "centre_lon": lon}
        for n, (lat, lon) in enumerate(coordinates, 1)
    )
    return literal_table(spark, CENTRES.schema, rows)


def assign_clusters(events: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return the nearest centre and the great-circle distance to it for each event with valid coordinates."""
    points = _with_nearest_centre(
        events.filter(geo.has_valid_coordinates()).select("id", *geo.position()),
        centres,
    )
    distance = geo.great_circle_km(F.col("squared_chord")).alias("distance_km")
    assignments = points.join(
        F.broadcast(build_centre_table(events.sparkSession, centres)), "cluster_no"
    )
    return assignments.select("id", "cluster_no", "centre_lat", "centre_lon", distance)


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's `cluster_no` and the `squared_chord` distance to it."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - {coord!r}D, 2)" for axis, coord in zip(geo.AXES, centre)
        )
        for centre in centres.tolist()
    )
    with_distances = with_column_evaluated_once(
        points,
        "chords",
        F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"),
    )
    return with_distances.selectExpr(
        "*",
        "array_min(chords) AS squared_chord",
        "int(array_position(chords, squared_chord)) AS cluster_no",
    )


def _summarise_grid(points: DataFrame, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each occupied cube, at the coarsest sufficient grid resolution."""
    side_km = INITIAL_CUBE_KM
    has_multiple_positions = F.expr(
        " OR ".join(f"min({axis}) < max({axis})" for axis in geo.AXES)
    )
    while True:
        cubes = points.groupBy(*(F.floor(F.col(axis) / side_km) for axis in geo.AXES))
        rows = sorted(
            cubes.agg(
                *(F.avg(axis) for axis in geo.AXES),
                F.count("*"),
                has_multiple_positions,
            ).collect()
        )
        cube_stats = np.array(
            [row[len(geo.AXES) :] for row in rows], dtype=float
        ).reshape(-1, 5)
        if (
            len(cube_stats) >= CELLS_PER_CLUSTER * clusters
            or not cube_stats[:, 4].any()
            or side_km < MIN_CUBE_KM
        ):
            return _project_to_surface(cube_stats[:, :3]), cube_stats[:, 3]
        side_km /= CUBE_SPLIT_FACTOR


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), taking the best of a few samples each step."""
    centre_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    min_sq_distances = _squared_chords(cells, cells[centre_indices])[:, 0]
    while len(centre_indices) < clusters:
        sampling_weights = weights * min_sq_distances
        candidates = rng.choice(
            len(cells), size=8, p=sampling_weights / sampling_weights.sum()
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_chords(cells, cells[candidates])
        )
        best = np.argmin(weights @ candidate_sq_distances)
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[:, best]
    return cells[centre_indices]


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted summary. It only seeds the refinement, so it need not converge."""
    for _ in range(MAX_ITERATIONS_PER_INIT):
        position_sums = np.zeros_like(centres)
        np.add.at(
            position_sums,
            _squared_chords(cells, centres).argmin(axis=1),
            cells * weights[:, None],
        )
        centres, previous_centres = (
            _update_centres(position_sums, centres, cells),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres


def _update_centres(
    position_sums: np.ndarray, centres: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Move each centre to its cluster's mean direction, reseeding empty clusters from the farthest cells."""
    directions = position_sums.copy()
    empty_clusters = np.flatnonzero(~position_sums.any(axis=1))
    if len(empty_clusters):
        directions[empty_clusters] = cells[
            np.argsort(-_squared_chords(cells, centres).min(axis=1))[
                : len(empty_clusters)
            ]
        ]
    return _project_to_surface(directions)


def _project_to_surface(directions: np.ndarray) -> np.ndarray:
    return directions * (
        geo.EARTH_RADIUS_KM / np.linalg.norm(directions, axis=1, keepdims=True)
    )


def _squared_chords(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (cells[:, axis, None] - centres[None, :, axis]) ** 2
        for axis in range(len(geo.AXES))
    )
