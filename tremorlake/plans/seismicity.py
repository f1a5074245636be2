"""Seismicity queries over the catalog: active zones, aftershock sequences, clusters, statistical fits and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models import (
    aftershocks,
    classifiers,
    clusters,
    duplicates,
    fits,
    forecast,
    zones,
)
from tremorlake.plans import _inputs as inputs
from tremorlake.sources.scratch import work_folder
from tremorlake.sources.store import publish

# Train/test cutoff: the classifiers train on events before this date and score the rest.
TRAINING_END = date(2024, 9, 1)


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active quarter-degree grid cells into zones (connected components)."""
    return zones.active_zones(inputs.events(spark, data_dir))


def aftershock_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event back to its mainshock."""
    return aftershocks.build_aftershock_chains(
        inputs.repartitioned_events(spark, data_dir)
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate reports of the same event from different networks."""
    return duplicates.find_duplicate_groups(inputs.events(spark, data_dir))


def epicentre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 cluster centres to the event coordinates and assign each event to a cluster."""
    events = inputs.events(spark, data_dir)
    centres = clusters.fit_centres(events)
    publish(
        work_folder(spark, "clusters"),
        {clusters.CENTRES: clusters.build_centre_table(spark, centres)},
    )
    return clusters.assign_clusters(events, centres)


def magnitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of magnitude on depth for each magnitude type."""
    return fits.fit_magnitude_on_depth(inputs.events(spark, data_dir))


def magnitude_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness and Gutenberg-Richter parameters for each region."""
    return fits.fit_magnitude_frequency(inputs.events(spark, data_dir))


def declustered_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's magnitude-frequency distribution on mainshocks only, since aftershocks bias the fit."""
    return fits.fit_declustered_frequency(inputs.repartitioned_events(spark, data_dir))


def tsunami_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on events before `TRAINING_END` and predict the tsunami flag probability for each held-out event."""
    return _held_out_scores(spark, data_dir, classifiers.TSUNAMI_FLAG)


def blast_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on events before `TRAINING_END` and predict the quarry blast probability for each held-out event."""
    return _held_out_scores(spark, data_dir, classifiers.QUARRY_BLAST)


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each network's event count one day ahead for the last 90 dates, with a moving-average baseline."""
    model_version = forecast.fit_and_forecast(
        inputs.events(spark, data_dir), work_folder(spark, "forecast")
    )
    return model_version.read(forecast.FORECASTS)


def _held_out_scores(
    spark: SparkSession, data_dir: str, problem: classifiers.ClassificationTask
) -> DataFrame:
    events = inputs.events(spark, data_dir)
    model_version = classifiers.train_and_score(
        events, problem, TRAINING_END, work_folder(spark, "classifier")
    )
    return model_version.read(classifiers.SCORES).drop("baseline")
