"""Activity time series in UTC. Reports that take `rows` accept raw events or the output of `daily_totals`."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.events import SEVERITIES, has_tsunami_flag, severity
from tremorlake.functions.measures import stats_from_totals
from tremorlake.operators.buckets import date_histogram, fill_calendar
from tremorlake.operators.rows import drop_nulls
from tremorlake.operators.series import lagged_average, running_total

# Minimum magnitude for an event to count as significant in the weekly and monthly reports.
WEEKLY_SIGNIFICANT_MAGNITUDE = 4.0
MONTHLY_SIGNIFICANT_MAGNITUDE = 4.5


def daily_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate by date and magnitude scale so the five reports below do not need to rescan the events."""
    per_event = _as_totals(events)
    agg_funcs = {"least": F.min, "greatest": F.max}
    measures = (
        agg_funcs.get(name, F.sum)(name).alias(name)
        for name in per_event.drop("day", "mag_type").columns
    )
    return per_event.groupBy("day", "mag_type").agg(*measures)


def weekly(rows: DataFrame) -> DataFrame:
    """Aggregate by week, including empty weeks, with a lagged moving average of magnitude and a running total."""
    weeks = _group_by_period(rows, "week", "week_start").agg(
        F.sum("events").alias("events"),
        F.try_divide(F.sum("magnitude_sum"), F.sum("magnitudes")).alias(
            "mean_magnitude"
        ),
        F.max("greatest").alias("max_magnitude"),
        F.min("least").alias("min_magnitude"),
        F.try_divide(F.sum("depth_sum"), F.sum("depths")).alias("mean_depth"),
        F.sum("weekly_significant").alias("significant"),
    )
    return fill_calendar(
        weeks, "week_start", "week", counts=["significant"]
    ).withColumns(
        {
            "moving_magnitude": lagged_average("mean_magnitude", "week_start"),
            "running_total": running_total("events", "week_start"),
        }
    )


def monthly(rows: DataFrame) -> DataFrame:
    """Return the event count, significant event count and mean magnitude per month, including empty months."""
    months = _group_by_period(rows, "month", "month_key").agg(
        F.sum("events").alias("events"),
        F.sum("monthly_significant").alias("significant"),
        F.try_divide(F.sum("magnitude_sum"), F.sum("magnitudes")).alias(
            "mean_magnitude"
        ),
    )
    filled = fill_calendar(months, "month_key", "month", counts=["significant"])
    return filled.withColumn("month_key", utc.month_key("month_key"))


def weekly_types(rows: DataFrame, size: int = 5) -> DataFrame:
    """Return the most frequent magnitude scales per week."""
    return _top_scales(rows, "week", "week_start", size)


def monthly_types(rows: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent magnitude scales per month."""
    return _top_scales(rows, "month", "month_key", size).withColumn(
        "month_key", utc.month_key("month_key")
    )


def overall(rows: DataFrame) -> DataFrame:
    """Return one row of extended statistics over all magnitudes, including events with a null date."""
    sums = (
        "sum(magnitudes) AS n",
        "sum(magnitude_sum) AS total",
        "sum(magnitude_squares) AS squares",
    )
    totals = _as_totals(rows).selectExpr(
        *sums, "min(least) AS least", "max(greatest) AS greatest"
    )
    return totals.selectExpr(*stats_from_totals("magnitude", "magnitudes"))


def daily_severity_counts(events: DataFrame) -> DataFrame:
    """Count events and tsunami flags per date and severity, filling missing combinations with zeros."""
    with_severity = drop_nulls(events, "magnitude").withColumn("severity", severity())
    counts = {}
    for label in SEVERITIES:
        matches_severity = F.col("severity") == label
        counts[f"{label}_events"] = F.count_if(matches_severity)
        counts[f"{label}_flags"] = F.count_if(matches_severity & has_tsunami_flag())
    measures = [count.alias(name) for name, count in counts.items()]
    days = date_histogram(
        with_severity, "time", "day", "event_date", measures, counts=list(counts)
    )
    stack_args = ", ".join(
        f"'{label}', {label}_events, {label}_flags" for label in SEVERITIES
    )
    return days.selectExpr(
        "event_date",
        f"stack({len(SEVERITIES)}, {stack_args}) AS (severity, events, tsunami_events)",
    )


def _as_totals(rows: DataFrame) -> DataFrame:
    """Project raw events to the totals schema, one row per event; return existing totals unchanged."""
    if "magnitude_sum" in rows.columns:
        return rows
    return rows.withColumn("day", utc.day("time")).selectExpr(
        "day",
        "mag_type",
        "1L AS events",
        *(f"bigint({name} IS NOT NULL) AS {name}s" for name in ("magnitude", "depth")),
        *(
            f"double(magnitude) AS {name}"
            for name in ("magnitude_sum", "least", "greatest")
        ),
        "double(magnitude) * magnitude AS magnitude_squares",
        "double(depth) AS depth_sum",
        f"if(magnitude >= {WEEKLY_SIGNIFICANT_MAGNITUDE}, 1L, 0L) AS weekly_significant",
        f"if(magnitude >= {MONTHLY_SIGNIFICANT_MAGNITUDE}, 1L, 0L) AS monthly_significant",
    )


def _group_by_period(
    rows: DataFrame, unit: str, period_col: str, *by: str
) -> GroupedData:
    return drop_nulls(_as_totals(rows), "day", *by).groupBy(
        F.trunc("day", unit).alias(period_col), *by
    )


def _top_scales(rows: DataFrame, unit: str, period_col: str, size: int) -> DataFrame:
    """Return the top scales per period. There are few, so one window replaces `top_terms_within`'s staged ranking."""
    counts = _group_by_period(rows, unit, period_col, "mag_type").agg(
        F.sum("events").alias("events")
    )
    rank = f"row_number() OVER (PARTITION BY {period_col} ORDER BY events DESC, mag_type) AS type_rank"
    other_events = f"sum(if(type_rank > {size}, events, 0)) OVER (PARTITION BY {period_col}) AS other_events"
    return (
        counts.selectExpr(period_col, rank, "mag_type", "events")
        .selectExpr("*", other_events)
        .filter(f"type_rank <= {size}")
    )
