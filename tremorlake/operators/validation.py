"""Data quality checks that fail a job early on invalid input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised when a table fails validation and cannot be analysed."""


def validate(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return `df`, or raise `ValidationError` if it is empty or missing a required column."""
    missing_cols = [column for column in required_cols if column not in df.columns]
    if missing_cols:
        raise ValidationError(
            f"Required columns are missing: {', '.join(missing_cols)}"
        )
    if df.isEmpty():
        raise ValidationError("The table has no rows")
    return df


def completeness(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Validate `df`, then count the nulls in every column in a single scan."""
    columns = validate(df, required_cols).columns
    non_null_counts_sql = ", ".join(
        f"'{column}', count(`{column}`)" for column in columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({non_null_counts_sql}) AS filled")
        .select("row_count", F.explode("filled").alias("column_name", "filled"))
        .select(
            "column_name",
            F.col("column_name").isin(*required_cols).alias("required"),
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            "row_count",
            F.lit(len(columns)).alias("column_count"),
        )
    )
