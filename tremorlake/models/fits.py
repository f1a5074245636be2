"""Closed-form fits per group, computed as aggregations so that they scale to any group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.events import region
from tremorlake.functions.measures import has_multiple_values
from tremorlake.models import aftershocks
from tremorlake.operators.buckets import summarise
from tremorlake.operators.rows import filter_term, drop_nulls

MAGNITUDE_BIN = 0.1


def fit_magnitude_on_depth(events: DataFrame) -> DataFrame:
    """Fit a least-squares line of magnitude on depth per magnitude type. The fit is null if depth is constant."""
    slope = F.try_divide(F.covar_pop("depth", "magnitude"), F.var_pop("depth"))
    residual_variance = F.var_pop("magnitude") - slope * F.covar_pop(
        "depth", "magnitude"
    )
    fit_exprs = {
        "intercept": F.avg("magnitude") - slope * F.avg("depth"),
        "slope": slope,
        "rmse": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    fit_cols = (
        F.when(has_multiple_values("depth"), F.round(expr, 6)).alias(name)
        for name, expr in fit_exprs.items()
    )
    valid_events = drop_nulls(events, "magnitude", "depth").filter(
        F.col("mag_type") != ""
    )
    return valid_events.groupBy("mag_type").agg(F.count("*").alias("pairs"), *fit_cols)


def fit_magnitude_frequency(events: DataFrame, min_events: int = 50) -> DataFrame:
    """Fit the Gutenberg-Richter law log10(count) = a - b * magnitude to each region's earthquakes.

    The magnitude of completeness is the region's most frequent magnitude bin (Wiemer and Wyss,
    2000), and b is the maximum-likelihood estimate over the bins at or above it (Aki, 1965).
    """
    earthquakes = filter_term(drop_nulls(events, "magnitude"), "type", "earthquake")
    # Rounding is expensive, so aggregate first and round only the distinct magnitudes.
    bins = (
        summarise(earthquakes, [region().alias("region"), "magnitude"])
        .groupBy("region", F.round(F.col("magnitude").cast("double"), 1).alias("bin"))
        .agg(F.sum("events").alias("events"))
    )
    modal_bin = F.first("bin").over(
        Window.partitionBy("region").orderBy(F.desc("events"), "bin")
    )
    return (
        bins.withColumn("completeness", modal_bin)
        .withColumn("fitted", F.expr("if(bin >= completeness, events, 0)"))
        .groupBy("region", "completeness")
        .agg(
            F.sum("events").alias("events"),
            F.sum("fitted").alias("fitted_events"),
            F.expr("sum(fitted * bin) / sum(fitted) AS mean_bin"),
        )
        .selectExpr(
            "region",
            "events",
            "completeness",
            "fitted_events",
            f"if(fitted_events < {min_events}, NULL, 1 / ln(10) / (mean_bin - completeness + {MAGNITUDE_BIN / 2}D))"
            " AS b_value",
            "log10(fitted_events) + b_value * completeness AS a_value",
        )
    )


def fit_declustered_frequency(events: DataFrame, min_events: int = 50) -> DataFrame:
    """Run `fit_magnitude_frequency` on main shocks: those not triggered by a stronger shock of any type or region."""
    earthquakes = filter_term(
        aftershocks.filter_linkable_events(events), "type", "earthquake"
    )
    region_fits = fit_magnitude_frequency(
        earthquakes.join(aftershocks.find_parents(events), "id", "left_anti"),
        min_events,
    )
    region_counts = summarise(earthquakes, [region().alias("region")])
    joined = region_counts.join(
        region_fits.withColumnRenamed("events", "main_shocks"), "region", "left"
    )
    return joined.fillna(0, ["main_shocks", "fitted_events"])
