"""Approximate reports. Each scans the events once and shuffles only bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.operators.buckets import summarise
from tremorlake.operators.rows import drop_nulls
from tremorlake.reports.profiles import SCALE_PERCENTILES
from tremorlake.sources.store import Table

PLACE_SKETCHES = Table(
    "place_sketches", "mag_type string, period string, events bigint, sketch binary"
)

# 2 ** 14 HyperLogLog registers: at most 16 kB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Frequent-item sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def place_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of places per magnitude scale and month, as rows of `PLACE_SKETCHES`."""
    # Hash the place first, because the sketch ignores empty strings.
    place_hash = F.when(F.isnotnull("place"), F.xxhash64("place"))
    monthly_sketches = summarise(
        drop_nulls(events, "time", "mag_type"),
        ["mag_type", utc.period_start("time", "month").alias("period")],
        [F.hll_sketch_agg(place_hash, SKETCH_PRECISION).alias("sketch")],
    )
    return monthly_sketches.withColumn("period", utc.month_key("period"))


def distinct_places(sketches: DataFrame) -> DataFrame:
    """Estimate distinct places per scale and month, and over 'all' months, using only the sketches."""
    periods = sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return periods.groupBy("mag_type", "period").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_places"),
    )


def percentiles(
    events: DataFrame,
    by: str = "mag_type",
    measures: Sequence[str] = ("magnitude", "depth"),
    percents: Sequence[int] = SCALE_PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles of each measure per group. Every estimate is an observed value."""
    values = drop_nulls(
        drop_nulls(events, by).unpivot(by, list(measures), "measure", "value"), "value"
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    estimates_by_percent = F.map_from_arrays(
        F.lit(list(percents)), estimates.cast("array<double>")
    )
    return (
        values.groupBy(by, "measure")
        .agg(F.count("*").alias("value_count"), estimates_by_percent.alias("estimates"))
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select(by, "measure", "pct", "value_count", "estimate")
    )


def frequent_places(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all places with at least `min_share` of the events that have a place, and none below half that share."""
    # A sketch of m items has a count error of at most 3.5 / m of the rows, here under a fifth of `min_share`.
    max_tracked = int(20 / min_share)
    k = int(2 / min_share)
    partial_sketches = summarise(
        drop_nulls(events, "place").withColumn(
            "merge_group", F.spark_partition_id() % MERGE_GROUPS
        ),
        ["merge_group"],
        [F.expr(f"approx_top_k_accumulate(place, {max_tracked}) AS summary")],
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would raise an error.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("events").alias("total_events"),
            F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(summary, {k})) AS (place, estimated_events)",
            "total_events",
        )
        .filter(F.col("estimated_events") >= F.col("total_events") * (0.75 * min_share))
    )
