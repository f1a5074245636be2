"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.session import shuffle_partitions

# A key with fewer rows than this is never worth salting.
MIN_ROWS_PER_SALT = 100

# Hot keys are detected from a sample of about this many rows per shuffle partition.
SAMPLED_ROWS_PER_PARTITION = 100


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to balance `left` across tasks.

    Rows of a hot key are salted by the hash of `salt_by`, and the matching rows of `right` are
    replicated for each salt. Sampling only determines the salt counts, so the result equals a plain
    join. The sample is drawn from `left`, which should then be materialized, or from `keys_from`,
    a cheaper DataFrame with the same keys.
    """
    hot_keys = _find_hot_keys(left if keys_from is None else keys_from, key)
    if hot_keys is None:
        return left.join(right, key, how)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(F.isnull(key), F.hash(salt_by)).otherwise(
        F.pmod(F.hash(salt_by), num_salts)
    )
    salted = left.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return (key, _salts) for keys that overflow a partition, or None. There are fewer such keys than partitions."""
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, df.count() / shuffle_partitions(df.sparkSession)
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION / rows_per_salt)
    num_salts = (
        F.ceil(F.count("*") / (rows_per_salt * fraction)).cast("int").alias("_salts")
    )
    hot_keys = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(num_salts)
        .filter("_salts > 1")
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )
