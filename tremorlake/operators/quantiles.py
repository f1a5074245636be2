"""Exact medians and percentiles, computed from value counts instead of sorted rows.

Each group is first reduced to one row per distinct value. For 32-bit measurements the result is
bounded regardless of the group's row count, and the window over it spills to disk if needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.operators.buckets import summarise


def value_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per group and value, including null, as input for `percentile` and `lower_median`.

    `events` is the value's row count, `up_to` the group's cumulative non-null count in value order, and
    `measured` its total non-null count. `split_by` breaks each value's row down by additional columns.
    """
    return with_running_counts(
        summarise(df, [*by, column, *split_by], measures), column, by
    )


def with_running_counts(
    counts: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `up_to` and `measured` (see `value_counts`) to pre-aggregated rows with an `events` count."""
    window = Window.partitionBy(*by).orderBy(column)
    weight = F.when(F.isnotnull(column), F.col("events"))
    return counts.withColumns(
        {
            "up_to": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "measured": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def lower_median(column: str) -> Column:
    """Aggregate `value_counts` to the median, taking the lower middle value for an even count."""
    return F.min(F.when(F.col("up_to") * 2 >= F.col("measured"), F.col(column)))


def percentile(column: str, percent: float) -> Column:
    """Aggregate `value_counts` to the linearly interpolated value at position (n - 1) * percent / 100."""
    position = f"(measured - 1) * {float(percent)}D / 100"
    lower = f"min(if(up_to > floor({position}), double(`{column}`), NULL))"
    upper = f"min(if(up_to > ceil({position}), double(`{column}`), NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")
