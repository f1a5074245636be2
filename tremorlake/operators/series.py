"""Moving averages and cumulative sums.

The window functions are intended for calendar buckets, whose count does not grow with the input rows.
Use `running_sums` for DataFrames of arbitrary size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_average(
    column: str, order_by: str, window_size: int = 3, by: Sequence[str] = ()
) -> Column:
    """Return the moving average over up to `window_size` buckets, ending with the current one."""
    return F.avg(column).over(
        Window.partitionBy(*by).orderBy(order_by).rowsBetween(1 - window_size, 0)
    )


def lagged_average(
    column: str, order_by: str, window_size: int = 3, by: Sequence[str] = ()
) -> Column:
    """Return the average of the previous `window_size` non-null buckets, or null if the current one is null."""
    window = Window.partitionBy(*by, F.isnull(column)).orderBy(order_by)
    return F.avg(column).over(window.rowsBetween(-window_size, -1))


def running_total(column: str, order_by: str, by: Sequence[str] = ()) -> Column:
    """Return the cumulative sum up to and including the current bucket."""
    return F.sum(column).over(
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def running_sums(
    df: DataFrame, order_by: Sequence[str], block_id: Column, sums: Mapping[str, Column]
) -> DataFrame:
    """Add global running sums without sorting the whole DataFrame in a single task.

    `block_id` must be non-decreasing in `order_by` order, and each block must fit in one task. Blocks are
    summed independently, and only the per-block totals are accumulated globally.
    """
    blocks_df = df.withColumn("_block", block_id)
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        blocks_df.groupBy("_block")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_block",
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(name)
                for name in sums
            )
        )
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(value).over(block_window)
        for name, value in sums.items()
    }
    return blocks_df.join(block_offsets, "_block").withColumns(totals).drop("_block")
