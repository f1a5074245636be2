"""Top-k ranking. Every sort order must end in a unique column to break ties deterministically."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
SALTS_PER_GROUP = 1_024


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top `k` rows with a 1-based rank as the first column. Each task emits at most `k` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1, without shuffling a whole large group to one task.

    For small `k`, Spark limits each group to `k` rows before the shuffle. Above that threshold,
    groups are salted by the last sort column and ranked in two stages.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(RANK_LIMIT_SETTING)):
        df = rank_and_limit(
            df, *by, F.pmod(F.xxhash64(order_by[-1]), F.lit(SALTS_PER_GROUP))
        )
    return rank_and_limit(df, *by)


def score_ordering(*tie_breakers: Column | str) -> list[Column | str]:
    """Order by descending score, rounded to 6 decimals so that summation order cannot change a rank."""
    # `round` would convert to a decimal for every comparison.
    return [F.expr("floor(score * 1000000 + 0.5D)").desc(), *tie_breakers]


def top_k_with_total(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    rank_col: str,
    total: DataFrame,
) -> DataFrame:
    """Return `top_k` with the single non-null value of `total` added to each row.

    The total is unioned in as an extra row so that it is computed concurrently with the top rows.
    """
    [name] = total.columns
    unioned = (
        df.orderBy(*order_by)
        .limit(k)
        .unionByName(total.toDF("_total"), allowMissingColumns=True)
    )
    top_df = (
        unioned.withColumn(name, F.max("_total").over(Window.partitionBy()))
        .filter("_total IS NULL")
        .drop("_total")
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_hits(hits: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top `k` hits with their `hit_rank` and the overall hit count as `total_hits`.

    Evaluates `hits` eagerly, counting and ranking in a single pass, so select only the required
    columns before calling.
    """
    observation = Observation()
    observed = hits.observe(observation, F.count("*").alias("hits"))
    # The hash does not affect the order. It keeps Spark from stopping early on input it knows is sorted.
    top_rows = (
        observed.orderBy(*order_by, F.hash(hits.columns[0])).limit(max(k, 0)).toArrow()
    )
    # Spark does not execute a plan it knows is empty, so no metrics are observed.
    total = pa.repeat(observation.get["hits"] if len(top_rows) else 0, len(top_rows))
    ranked = top_rows.add_column(
        0, "hit_rank", pa.array(range(1, len(top_rows) + 1), pa.int32())
    )
    return hits.sparkSession.createDataFrame(ranked.append_column("total_hits", total))
