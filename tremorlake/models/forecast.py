"""One-day-ahead forecasts of each network's event count.

The model applies exponential smoothing to the square roots of the counts, which keeps a burst of
aftershocks from inflating later forecasts. The smoothing weight is chosen by walk-forward validation:
each network and date uses the weight with the lowest absolute error over all preceding dates.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.operators.buckets import summarise
from tremorlake.operators.rows import drop_nulls
from tremorlake.session import ship_package
from tremorlake.sources.scratch import materialized
from tremorlake.sources.store import Table, Version, next_version

log = logging.getLogger(__name__)

MODEL = Table(
    "model", "net string, event_date date, smoothing double, training_error double"
)
FORECASTS = Table(
    "forecasts",
    "net string, event_date date, events bigint, baseline double, forecast double",
)
ERRORS = Table("errors", "forecast_error double, baseline_error double")

SMOOTHING_WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 0.95)
BASELINE_DAYS = 3


def fit_and_forecast(events: DataFrame, target: str, days: int = 90) -> Version:
    """Publish `MODEL`, the `FORECASTS` for the last `days` dates and their mean absolute `ERRORS`."""
    ship_package(events.sparkSession.sparkContext)
    series = _build_daily_series(events, days)
    forecast_ddl = "smoothing double, training_error double, forecast double"
    all_forecasts = series.groupBy("net").applyInArrow(
        _walk_forward, f"{series.schema.toDDL()}, {forecast_ddl}"
    )
    recent_forecasts = materialized(all_forecasts.filter("is_reported"))
    with next_version(events.sparkSession, target) as version:
        version.replace(MODEL, recent_forecasts)
        errors = version.replace(FORECASTS, recent_forecasts).selectExpr(
            "avg(abs(forecast - events)) AS forecast_error",
            "avg(abs(baseline - events)) AS baseline_error",
        )
        log.info(
            "Mean absolute error: forecast %s, baseline %s",
            *version.replace(ERRORS, errors).first(),
        )
    return version


def _build_daily_series(events: DataFrame, days: int) -> DataFrame:
    """Build zero-filled daily event counts per network, with a trailing moving average as the baseline.

    The series spans the catalog's date range, extended backwards if needed to cover at least the last `days` dates.
    """
    valid_events = drop_nulls(events, "time").filter(F.col("net") != "")
    counts = materialized(
        summarise(valid_events, ["net", utc.day("time").alias("event_date")])
    )
    date_bounds = {
        name: counts.agg(agg_func("event_date")).scalar()
        for name, agg_func in (("first", F.min), ("last", F.max))
    }
    dates_expr = f"explode(sequence(least(first, last - {days + BASELINE_DAYS}), last)) AS event_date"
    date_spine = (
        counts.select("net")
        .distinct()
        .withColumns(date_bounds)
        .selectExpr("net", "last", dates_expr)
    )
    trailing_window = (
        Window.partitionBy("net").orderBy("event_date").rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        date_spine.join(counts, ["net", "event_date"], "left")
        .selectExpr(
            "net",
            "event_date",
            "zeroifnull(events) AS events",
            f"event_date > last - {days} AS is_reported",
        )
        .withColumn("baseline", F.avg("events").over(trailing_window))
    )


def _walk_forward(series: pa.Table) -> pa.Table:
    """Compute walk-forward forecasts for one network, vectorized over all smoothing weights.

    Smoothing is a recurrence, so a single task processes the network's dates in order.
    """
    series = series.sort_by("event_date")
    weights = np.array(SMOOTHING_WEIGHTS)
    levels = np.zeros(len(weights))
    errors = np.zeros(len(weights))
    forecast_rows = []
    for days_seen, count in enumerate(series["events"].to_pylist()):
        best = errors.argmin()
        forecast_rows.append(
            (weights[best], errors[best] / max(days_seen, 1), levels[best] ** 2)
        )
        errors += np.abs(levels**2 - count)
        levels += weights * (np.sqrt(count) - levels)
    column_names = [*series.column_names, "smoothing", "training_error", "forecast"]
    return pa.table([*series.columns, *np.array(forecast_rows).T], column_names)
