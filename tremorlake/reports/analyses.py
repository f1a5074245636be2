"""Standard catalog analyses. All of them exclude events with a null magnitude.

Each analysis declares the aggregates it needs and builds a report from them. Called directly on events, it
computes its own aggregates and reads only the required columns; use `analyse_together` to share scans.
"""

from collections.abc import Callable, Sequence
from functools import partial, update_wrapper
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.events import bucketize, has_tsunami_flag, region
from tremorlake.functions.measures import pearson
from tremorlake.operators.buckets import summarise, summarise_each
from tremorlake.operators.quantiles import lower_median, with_running_counts
from tremorlake.operators.ranking import top_k
from tremorlake.operators.rows import drop_nulls
from tremorlake.operators.series import trailing_average
from tremorlake.session import built_once, run_concurrently

# Depth band labels, shallowest first, and the boundaries between them in km.
DEPTH_BANDS = ("0-10 km", "10-50 km", "50-100 km", "100-300 km", "300+ km")
DEPTH_BAND_EDGES = (10, 50, 100, 300)

ANALYSED_COLUMNS = ("magnitude", "depth", "tsunami", "place", "time", "mag_type")


class Analysis:
    """A report built by `finish` from the event count and `measures`, grouped by the `by` keys."""

    def __init__(
        self,
        finish: Callable[..., DataFrame],
        by: Sequence[str],
        measures: Sequence[str],
    ):
        update_wrapper(self, finish)
        self.finish = finish
        self.by = by
        self.measures = measures

    def __call__(self, events: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        totals = summarise(
            drop_nulls(events, "magnitude"),
            _key_columns(*self.by),
            _measure_columns(*self.measures),
        )
        return self.finish(totals, *args, **kwargs)


def analysis_from_aggregates(
    *measures: str, by: Sequence[str] = ()
) -> Callable[[Callable[..., DataFrame]], Analysis]:
    """Return a decorator that wraps a function of the given aggregates in an `Analysis` of events."""
    return partial(Analysis, by=by, measures=measures)


def analyse_together(
    events: DataFrame, analyses: Sequence[Analysis]
) -> dict[Analysis, DataFrame]:
    """Return the report for each analysis, scanning the events at most twice.

    Ungrouped analyses use a separate scan so their more expensive measures are not computed for every grouping.
    """

    def run_shared_scan(batch: Sequence[Analysis]) -> dict[Analysis, DataFrame]:
        keys = sorted({name for analysis in batch for name in analysis.by})
        measures = sorted({name for analysis in batch for name in analysis.measures})
        keyed_events = drop_nulls(events, "magnitude").withColumns(
            dict(zip(keys, _key_columns(*keys)))
        )
        aggregates = summarise_each(
            keyed_events,
            [analysis.by for analysis in batch],
            _measure_columns(*measures),
        )
        return {
            analysis: analysis.finish(totals)
            for analysis, totals in zip(batch, aggregates)
        }

    batches = [analysis for analysis in analyses if analysis.by], [
        analysis for analysis in analyses if not analysis.by
    ]
    results = run_concurrently(
        events.sparkSession,
        *(partial(run_shared_scan, batch) for batch in batches if batch)
    )
    return {
        analysis: report for reports in results for analysis, report in reports.items()
    }


@analysis_from_aggregates(
    "mean_magnitude",
    "deviation_magnitude",
    "min_magnitude",
    "max_magnitude",
    "mean_depth",
    "max_depth",
    "flagged",
)
def global_stats(totals: DataFrame) -> DataFrame:
    """Return one row with the event count, magnitude and depth statistics, and tsunami flag count."""
    return totals.selectExpr(
        "events",
        "round(mean_magnitude, 3) AS mean_magnitude",
        "round(deviation_magnitude, 3) AS deviation_magnitude",
        "min_magnitude",
        "max_magnitude",
        "round(mean_depth, 2) AS mean_depth",
        "max_depth",
        "flagged AS tsunami_events",
    )


@analysis_from_aggregates(
    "mean_magnitude", "max_magnitude", "mean_depth", by=["region"]
)
def top_regions(regions: DataFrame, size: int = 20) -> DataFrame:
    """Return the top regions by event count, with mean and maximum magnitude and mean depth."""
    rounded = regions.selectExpr(
        "region",
        "events",
        "round(mean_magnitude, 2) AS mean_magnitude",
        "round(double(max_magnitude), 1) AS max_magnitude",
        "round(mean_depth, 1) AS mean_depth",
    )
    return top_k(rounded, size, [F.desc("events"), "region"], "region_rank")


@analysis_from_aggregates("mean_magnitude", "max_magnitude", by=["event_date"])
def daily_activity(days: DataFrame) -> DataFrame:
    """Return one row per date with events, with a moving average of the count over the last three such dates."""
    return build_daily_report(drop_nulls(days, "event_date"))


def build_daily_report(days: DataFrame) -> DataFrame:
    """Build the daily report from each date's event count and unrounded mean and maximum magnitude."""
    return days.select(
        "event_date",
        "events",
        F.round("mean_magnitude", 2).alias("mean_magnitude"),
        "max_magnitude",
        F.round(trailing_average("events", "event_date"), 1).alias("moving_events"),
    )


@analysis_from_aggregates("depths", "pearson")
def magnitude_depth_correlation(totals: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of magnitude and depth over events that have both."""
    return totals.selectExpr("depths AS pairs", "round(pearson, 4) AS pearson")


@analysis_from_aggregates("mean_magnitude", by=["band_no"])
def depth_profile(bands: DataFrame) -> DataFrame:
    """Return the count and mean magnitude per non-empty depth band; events above sea level fall in the first."""
    label = F.element_at(F.lit(list(DEPTH_BANDS)), F.col("band_no")).alias("depth_band")
    mean = F.round("mean_magnitude", 2).alias("mean_magnitude")
    return (
        drop_nulls(bands, "band_no")
        .select("band_no", label, "events", mean)
        .orderBy("band_no")
        .limit(len(DEPTH_BANDS))
    )


@analysis_from_aggregates("depth_sum", "depths", by=["mag_type", "reading"])
def magnitude_types(readings: DataFrame) -> DataFrame:
    """Rank all magnitude scales by event count, with mean and median magnitude and mean depth."""
    scale_stats = (
        with_running_counts(
            readings.filter(F.col("mag_type") != ""), "reading", ["mag_type"]
        )
        .groupBy("mag_type")
        .agg(
            F.sum("events").alias("events"),
            F.expr(
                "round(sum(double(reading) * events) / sum(events), 2) AS mean_magnitude"
            ),
            F.round(lower_median("reading").cast("double"), 2).alias(
                "median_magnitude"
            ),
            F.expr("round(try_divide(sum(depth_sum), sum(depths)), 1) AS mean_depth"),
        )
    )
    return scale_stats.select(
        F.row_number()
        .over(Window.orderBy(F.desc("events"), "mag_type"))
        .alias("type_rank"),
        "*",
    )


@built_once
def _key_columns(*names: str) -> list[Column]:
    key_exprs = {
        "region": region(),
        "event_date": utc.day("time"),
        "band_no": bucketize(
            F.col("depth"), DEPTH_BAND_EDGES, range(1, len(DEPTH_BANDS) + 1)
        ),
        "mag_type": F.col("mag_type"),
        "reading": F.col("magnitude"),
    }
    return [key_exprs[name].alias(name) for name in names]


@built_once
def _measure_columns(*names: str) -> list[Column]:
    measure_exprs = {
        "mean_magnitude": F.avg("magnitude"),
        "deviation_magnitude": F.stddev_samp("magnitude"),
        "min_magnitude": F.min("magnitude"),
        "max_magnitude": F.max("magnitude"),
        "mean_depth": F.avg("depth"),
        "max_depth": F.max("depth"),
        "depth_sum": F.sum("depth"),
        "depths": F.count("depth"),
        "flagged": F.count_if(has_tsunami_flag()),
        "pearson": pearson("magnitude", "depth"),
    }
    return [measure_exprs[name].alias(name) for name in names]
