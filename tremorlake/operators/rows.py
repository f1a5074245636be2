"""Projections and filters for batch and streaming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_LOOKUP_VALUES = 500


def select_fields(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `include` (all by default) that are not in `exclude`."""
    return df.select(
        [
            name
            for name in (df.columns if include is None else include)
            if name not in exclude
        ]
    )


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns, or nested fields named like 'event.original'. Absent ones are ignored."""
    for name in names:
        column, _, nested_field = name.partition(".")
        if not nested_field:
            df = df.drop(column)
        elif column in df.columns and isinstance(
            dtype := df.schema[column].dataType, StructType
        ):
            is_only_field = dtype.names == [nested_field]
            df = (
                df.drop(column)
                if is_only_field
                else df.withColumn(column, df[column].dropFields(nested_field))
            )
    return df


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def filter_term(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value` exactly."""
    return df.filter(F.col(column) == value)


def filter_range(
    df: DataFrame, column: str, lower: object = None, upper: object = None
) -> DataFrame:
    """Return the rows where `lower <= column < upper`. Both bounds are optional.

    Bounds on a float column are cast to float, since the 32-bit 2.3 is less than the double 2.3.
    """
    is_float = dict(df.dtypes)[column] == "float"

    def to_literal(value: object) -> Column:
        return F.lit(value).cast("float") if is_float else F.lit(value)

    if lower is not None:
        df = df.filter(F.col(column) >= to_literal(lower))
    if upper is not None:
        df = df.filter(F.col(column) < to_literal(upper))
    return df


def empty_as_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in every string column except those in `keep`."""
    return df.selectExpr(
        *(
            (
                f"nullif(`{name}`, '') AS `{name}`"
                if dtype == "string" and name not in keep
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With `withColumn`, Catalyst inlines the expression into every downstream filter on the column, which
    would parse or tokenise each row several times. A generator acts as an optimizer barrier.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`. Fetches at most `limit + 1` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def any_of(column: str, values: Iterable) -> Column:
    """Build an `isin` filter in batches small enough for Parquet to push down each value, not just min/max."""
    return reduce(
        or_,
        (F.col(column).isin(*batch) for batch in batched(sorted(values), 10)),
        F.lit(False),
    )


def lookup_filter(lookup_df: DataFrame, column: str) -> Column:
    """Build a data-skipping filter for the values in `lookup_df`. Matches all rows if there are too many values."""
    rows = collect_if_small(lookup_df.select(column), MAX_LOOKUP_VALUES)
    return F.lit(True) if rows is None else any_of(column, {value for [value] in rows})
