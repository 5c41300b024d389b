"""Helpers to compare results, ignoring row order, JSON formatting and small floating-point differences."""

import json
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gevel.sources.tables import INPUT_TABLES, Table

Rows = DataFrame | pa.Table | Iterable[dict]


def collect_rows(rows: Rows) -> list[dict]:
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def read_table_rows(data_dir, table: Table) -> list[dict]:
    return pq.read_table(table.inside(data_dir)).to_pylist()


def run_duckdb_query(data_dir, sql: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(table.inside(data_dir)).create_view(table.name)
    return connection


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual = _canonicalize_rows(actual)
    expected = _canonicalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _canonicalize_rows(rows: Rows) -> list[dict]:
    rows = [dict(sorted(row.items())) for row in collect_rows(rows)]
    for row in rows:
        for column in ("misc_data", "record"):
            if (row.get(column) or "").endswith("}"):
                row[column] = json.dumps(json.loads(row[column]), sort_keys=True)
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row.values() if not isinstance(value, float)
        ],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
