"""Aggregate expressions for use with any grouping. Nulls are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extended_stats(column: str, count_name: str, sigma: float = 2.0) -> list[Column]:
    """Compute count, min, max, mean, sums, variance, stddev, and bounds at mean +/- `sigma` stddevs.

    Variance, stddev and bounds have population and sample variants; the latter need at least two values.
    """
    value = F.col(column).cast("double")
    mean = F.avg(value)
    stddevs = {"pop": F.stddev_pop(value), "sample": F.stddev_samp(value)}
    return [
        F.count(value).alias(count_name),
        F.min(value).alias(f"min_{column}"),
        F.max(value).alias(f"max_{column}"),
        mean.alias(f"mean_{column}"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias(f"sum_{column}"),
        F.coalesce(F.sum(value * value), F.lit(0.0)).alias("sum_squares"),
        F.var_pop(value).alias("variance_pop"),
        F.var_samp(value).alias("variance_sample"),
        *(stddev.alias(f"deviation_{suffix}") for suffix, stddev in stddevs.items()),
        *(
            (mean + stddev * multiplier).alias(f"{bound}_{suffix}")
            for suffix, stddev in stddevs.items()
            for bound, multiplier in (("lower", -sigma), ("upper", sigma))
        ),
    ]


def stats_from_totals(column: str, count_name: str, sigma: float = 2.0) -> list[str]:
    """Build SQL that derives `extended_stats` from the columns n, least, greatest, total and squares.

    These can be merged from partial aggregates. The sum-of-squares variance is most accurate for values near zero.
    """
    mean = "try_divide(total, n)"
    variance = f"CASE WHEN least < greatest THEN greatest(squares / n - pow({mean}, 2), 0) WHEN n > 0 THEN 0 END"
    variances = {"pop": variance, "sample": f"try_divide({variance} * n, n - 1)"}
    return [
        f"coalesce(n, 0) AS {count_name}",
        f"least AS min_{column}",
        f"greatest AS max_{column}",
        f"{mean} AS mean_{column}",
        f"coalesce(total, 0) AS sum_{column}",
        "coalesce(squares, 0) AS sum_squares",
        *(
            f"{variance_sql} AS variance_{suffix}"
            for suffix, variance_sql in variances.items()
        ),
        *(
            f"sqrt({variance_sql}) AS deviation_{suffix}"
            for suffix, variance_sql in variances.items()
        ),
        *(
            f"{mean} {sign} {float(sigma)}D * sqrt({variance_sql}) AS {bound}_{suffix}"
            for suffix, variance_sql in variances.items()
            for bound, sign in (("lower", "-"), ("upper", "+"))
        ),
    ]


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has multiple distinct values, without the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def pearson(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over rows with both values; null if either is constant in those rows."""
    x = F.when(F.isnotnull(y_col), F.col(x_col))
    y = F.when(F.isnotnull(x_col), F.col(y_col))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute the mean of `value_col` weighted by `weight_col`."""
    effective_weight = F.when(F.isnotnull(value_col), F.col(weight_col))
    return F.try_divide(
        F.sum(F.col(value_col).cast("double") * effective_weight),
        F.sum(effective_weight),
    )


def cardinality(value: Column | str, relative_error: float | None = None) -> Column:
    """Count distinct values exactly, or approximately if a relative standard error is given."""
    if relative_error is None:
        return F.count_distinct(value)
    return F.approx_count_distinct(value, relative_error)
