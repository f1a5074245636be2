"""Bucket aggregations. Each returns the row count as `events`, plus any additional measures.

Rows are partially aggregated before the shuffle, and windows run over buckets, never over raw rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import utc
from tremorlake.functions.numbers import bucket_start
from tremorlake.operators.ranking import top_k_per_group, top_k_with_total
from tremorlake.operators.rows import drop_nulls
from tremorlake.sources.scratch import materialized
from tremorlake.sources.tables import literal_table


def summarise(
    df: DataFrame, by: Sequence[Column | str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Return the row count and `measures` for each group."""
    return df.groupBy(*by).agg(F.count("*").alias("events"), *measures)


def summarise_each(
    df: DataFrame, groupings: Sequence[Sequence[str]], measures: Sequence[Column]
) -> list[DataFrame]:
    """Compute `summarise` for each grouping eagerly, in a single scan."""
    keys = sorted({key for by in groupings for key in by})
    if not keys:
        return [materialized(summarise(df, [], measures))] * len(groupings)
    grouped_by = F.array_compact(
        F.array(*(F.when(F.grouping(key) == 0, key) for key in keys))
    ).alias("_grouped_by")
    unique_sets = [sorted(by) for by in dict.fromkeys(map(frozenset, groupings))]
    totals = materialized(
        df.groupingSets(unique_sets, *keys).agg(
            grouped_by, F.count("*").alias("events"), *measures
        )
    )
    agg_cols = totals.drop("_grouped_by", *keys).columns
    return [
        totals.filter(F.col("_grouped_by") == F.lit(sorted(by))).select(*by, *agg_cols)
        for by in groupings
    ]


def top_terms(
    df: DataFrame,
    column: str,
    size: int,
    rank_col: str,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the `size` most frequent non-null values, with the row count of the rest as `other_events`."""
    non_null = drop_nulls(df, column)
    counts = summarise(non_null, [column], measures)
    # Without measures, the total can reuse the shuffle of the counts; with them, a plain count is cheaper.
    total = (
        non_null.selectExpr("count(*)")
        if measures
        else counts.selectExpr("zeroifnull(sum(events))")
    ).toDF("total")
    top_df = top_k_with_total(counts, size, [F.desc("events"), column], rank_col, total)
    other_events = F.expr("total - sum(events) OVER () AS other_events")
    return top_df.select(
        rank_col, column, "events", other_events, *counts.drop(column, "events").columns
    )


def top_terms_within(
    df: DataFrame, parent: str, column: str, size: int, rank_col: str
) -> DataFrame:
    """Compute `top_terms` for each non-null value of `parent`."""
    counts = summarise(drop_nulls(df, parent, column), [parent, column])
    totals = counts.groupBy(parent).agg(F.sum("events").alias("total"))
    top_df = top_k_per_group(
        counts, [parent], size, [F.desc("events"), column], rank_col
    )
    top_df = top_df.withColumn(
        "listed", F.sum("events").over(Window.partitionBy(parent))
    )
    other_events = F.col("total") - F.col("listed")
    return top_df.join(totals, parent).select(
        parent, rank_col, column, "events", other_events.alias("other_events")
    )


def range_buckets(
    df: DataFrame,
    column: str,
    ranges: Mapping[str, tuple[float | None, float | None]],
    measures: Sequence[Column] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per named half-open range [from, to), including empty ranges.

    Ranges may overlap or be unbounded, and rows that match no range are ignored. For an empty
    range, the measures named in `counts` are 0 and the others are null.
    """
    value = F.col(column)
    label_col = f"{column}_range"
    from_col = f"{column}_from"
    to_col = f"{column}_to"

    def in_range(low: float | None, high: float | None) -> Column:
        meets_lower_bound = value.isNotNull() if low is None else value >= low
        return meets_lower_bound if high is None else meets_lower_bound & (value < high)

    labels = F.array(
        *(F.when(in_range(*bounds), name) for name, bounds in ranges.items())
    )
    aggregated = summarise(
        drop_nulls(df.withColumn(label_col, F.explode(labels)), label_col),
        [label_col],
        measures,
    )
    all_ranges = literal_table(
        df.sparkSession,
        f"{label_col} string, {from_col} double, {to_col} double",
        (
            {label_col: name, from_col: low, to_col: high}
            for name, (low, high) in ranges.items()
        ),
    )
    return all_ranges.join(aggregated, label_col, "left").fillna(0, ["events", *counts])


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Count rows per `bucket_start`, a multiple of `width`, filling gaps with empty buckets."""
    bucket_index = F.floor(F.col(column).cast("double") / width).alias("bucket")
    filled = _fill_gaps(
        summarise(drop_nulls(df, column), [bucket_index]), "bucket", F.lit(1), (), ()
    )
    return filled.select(
        (F.col("bucket") * float(width)).alias("bucket_start"), "events"
    )


def heatmap(df: DataFrame, widths: Mapping[str, float]) -> DataFrame:
    """Count rows per non-empty combination of buckets. Each axis is named <column>_from."""
    axes = [
        bucket_start(F.col(column), width).alias(f"{column}_from")
        for column, width in widths.items()
    ]
    return summarise(drop_nulls(df, *widths), axes)


def date_histogram(
    df: DataFrame,
    column: str,
    unit: str,
    name: str,
    measures: Sequence[Column] = (),
    counts: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by UTC day, week, month or year, filling gaps between each group's first and last period."""
    period = utc.period_start(column, unit).alias(name)
    return fill_calendar(
        summarise(drop_nulls(df, column), [*by, period], measures),
        name,
        unit,
        counts,
        by,
    )


def fill_calendar(
    buckets: DataFrame,
    period_col: str,
    unit: str,
    counts: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add rows for missing periods, with `events` and `counts` set to 0 and other measures null."""
    return _fill_gaps(buckets, period_col, F.expr(f"INTERVAL 1 {unit}"), counts, by)


def _fill_gaps(
    buckets: DataFrame, key: str, step: Column, counts: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill gaps without a join by exploding each bucket into the sequence of keys up to the next bucket."""
    current_key = F.col(key)
    gap_end = F.lead(key).over(Window.partitionBy(*by).orderBy(key)) - step
    with_gap_end = buckets.withColumn(
        "_until", F.coalesce(gap_end.cast(buckets.schema[key].dataType), current_key)
    )
    exploded = with_gap_end.withColumn(
        "_slot", F.explode(F.sequence(current_key, F.col("_until"), step))
    )
    is_original = F.col("_slot") == current_key

    def fill_column(column: str) -> Column:
        if column in (key, *by):
            return F.col("_slot" if column == key else column)
        measure = F.when(is_original, F.col(column))
        return measure.otherwise(0) if column in ("events", *counts) else measure

    return exploded.select(
        [fill_column(column).alias(column) for column in buckets.columns]
    )
