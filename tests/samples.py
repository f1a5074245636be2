"""Helpers for building small test inputs. All inputs, including malformed ones, are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.schema import EVENT_SCHEMA
from tremorlake.sources.tables import TABLE_SCHEMAS


def at(timestamp: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def create_arrow_table(schema_ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or mappings, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows],
        schema,
    )


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def with_event_ids(rows: Iterable[Mapping]) -> list[dict]:
    """Add a generated ID to each event that has no "id" key."""
    return [{"id": f"e{index:04d}", **row} for index, row in enumerate(rows)]


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, EVENT_SCHEMA, with_event_ids(rows))


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *sort_columns: str) -> list:
    return [row[column] for row in records(df, *sort_columns)]


def make_message(
    offset: int,
    value: Mapping | bytes | None,
    partition: int = 0,
    sent_at: str = "2024-12-01",
) -> dict:
    body = json.dumps(value).encode() if isinstance(value, Mapping) else value
    return {
        "msg_value": body,
        "msg_partition": partition,
        "msg_offset": offset,
        "sent_at": at(sent_at),
    }


def feature(
    event_id: object,
    time: str = "2024-11-15",
    coordinates: object = (1.5, 2.5, 10),
    **properties,
) -> dict:
    epoch_ms = int(at(time).timestamp() * 1000)
    return {
        "id": event_id,
        "properties": {"mag": 3.0, "time": epoch_ms, "updated": epoch_ms, **properties},
        "geometry": {"coordinates": coordinates},
    }


def page(page_id: int, body: list | str | None, **overrides) -> dict:
    """Build a successful history page from a list of features or a raw response body."""
    return {
        "page_id": page_id,
        "phase": "history",
        "window_start": at("2024-11-01"),
        "window_end": at("2024-12-01"),
        "fetched_at": at("2024-12-01"),
        "http_status": 200,
        "body": json.dumps({"features": body}) if isinstance(body, list) else body,
        **overrides,
    }


def append_table_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> str:
    """Append a Parquet file with a later mtime than the table's existing files and return the table path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    temp_path = table_dir / ".pending"
    pq.write_table(create_arrow_table(TABLE_SCHEMAS[table_name], rows), temp_path)
    os.utime(
        temp_path, (temp_path.stat().st_atime, temp_path.stat().st_mtime + part_number)
    )
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(table_dir)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
