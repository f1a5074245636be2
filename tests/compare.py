"""Helpers for comparing Spark results with DuckDB results."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorlake.plans.registry import Query
from tremorlake.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each known table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def load_reference_sql(query: Query) -> str | None:
    """Return the reference SQL from the query's companion `_sql` module, or None if it is not defined there."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    assert_same_table(result.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert actual_row == expected_row or all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds and sort rows, using double columns as the last sort keys."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
