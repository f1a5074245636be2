"""JSON and CSV outputs that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake.sources.store import Draft

ISO_TIMES = {
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_OPTIONS = {
    **ISO_TIMES,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_result(
    draft: Draft, name: str, df: DataFrame, as_csv: bool = False
) -> DataFrame:
    """Write <name>.json and read it back. The optional <name>.csv is derived from it to keep them consistent."""
    write_json(df, draft.path(f"{name}.json"))
    exported_df = read_json(draft.spark, draft.path(f"{name}.json"), df.schema)
    if as_csv:
        exported_df.write.options(**CSV_OPTIONS).csv(draft.path(f"{name}.csv"))
    return exported_df


def write_json(df: DataFrame, path: str) -> None:
    df.write.options(**ISO_TIMES, ignoreNullFields=False).json(path)


def read_json(spark: SparkSession, path: str, declared: StructType | str) -> DataFrame:
    return (
        spark.read.schema(declared).options(timeZone="UTC", mode="FAILFAST").json(path)
    )


def read_csv(spark: SparkSession, path: str, declared: StructType | str) -> DataFrame:
    """Read CSV, treating unquoted empty fields as null and quoted ones as empty strings."""
    options = {**CSV_OPTIONS, "multiLine": True, "nullValue": "\0", "mode": "FAILFAST"}
    return spark.read.schema(declared).options(**options).csv(path)
