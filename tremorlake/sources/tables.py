"""Readers for Parquet inputs with explicit schemas."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tremorlake import schema
from tremorlake.sources.files import Location

# Tables in a data directory, each stored as a file or directory named <name>.parquet.
TABLE_SCHEMAS = {
    "quake_catalog": schema.EVENT_SCHEMA,
    "quake_messages": schema.MESSAGE_SCHEMA,
    "feed_pages": schema.FEED_PAGE_SCHEMA,
    "export_files": schema.EXPORT_FILE_SCHEMA,
    "saved_searches": schema.SAVED_SEARCH_SCHEMA,
    "stop_words": schema.STOP_WORD_SCHEMA,
    "documents": schema.LONG_TEXT_SCHEMA,
}

# Only repartition inputs within this size range and file count: smaller inputs are not worth
# the shuffle, and larger ones already get enough parallelism from the scan.
SPREAD_BYTES = range(2**20, 2**30)
MAX_SPREAD_FILES = 16

MAX_FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_whole_files(spark: SparkSession, path: str, suffix: str) -> DataFrame | None:
    """Read files at `path` ending in `suffix` as (file_id, written_at, body); return None if none match."""
    if not (path.endswith(suffix) or any(Location(spark, path).names(f"*{suffix}"))):
        return None
    return _whole_files(spark.read, path, suffix)


def stream_whole_files(
    spark: SparkSession, folder: str, suffix: str, files_per_batch: int
) -> DataFrame:
    """Stream files from a directory with the same columns as `read_whole_files`."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return _whole_files(
        reader.option("maxFilesPerTrigger", files_per_batch), folder, suffix
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    declared: str,
    key: Sequence[str],
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet directory, oldest file first. A single file is one batch, repartitioned by `key` if needed."""
    reader = spark.readStream.schema(declared).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if not Location(spark, path).is_file():
        return reader.parquet(path, recursiveFileLookup=True)
    # The file source requires a directory or a glob, so match the single file with a glob.
    folder, separator, name = path.rpartition("/")
    return _spread(reader.parquet(f"{folder}{separator}{{{name}}}"), [path], key)


def repartition_if_needed(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition Parquet input across all cores before expensive per-row work if scan parallelism is too low."""
    # Use the JVM array so it can be counted without copying up to a million file names to Python.
    return _spread(rows, rows._jdf.inputFiles(), key)


def literal_table(
    spark: SparkSession, declared: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    rows = list(rows)
    records = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{declared}>>"
    )
    df = spark.range(1, numPartitions=1).select(F.inline(records))
    return df if rows else df.limit(0)


def _whole_files(
    reader: DataFrameReader | DataStreamReader, path: str, suffix: str
) -> DataFrame:
    files = (
        reader.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(path)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "modificationTime AS written_at",
        "string(content) AS body",
    )


def _spread(rows: DataFrame, paths: Sequence[str], key: Sequence[str]) -> DataFrame:
    if len(paths) > MAX_SPREAD_FILES:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    files = [Location(rows.sparkSession, path) for path in paths]
    if (
        sum(file.size() for file in files) in SPREAD_BYTES
        and 2 * sum(file.row_groups() for file in files) <= parallelism
    ):
        return rows.repartition(parallelism, *key)
    return rows
