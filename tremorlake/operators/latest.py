"""Deduplication to the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the full row with the greatest `order_by` values for each key.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one
    row per task.
    """
    value_cols = [column for column in df.columns if column != key]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(key).agg(latest_record.alias("winner")).select(key, "winner.*")
