"""Helpers for reading results and comparing them regardless of row order."""

import math
from collections.abc import Iterable
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from brinelab.plans import sql
from brinelab.sources.tables import SCHEMAS
from tests.support import brute_force


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def connect(data_dir: str, with_images: bool = False) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in (*SCHEMAS, "asv_matrix"):
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    if with_images:
        names = [
            name
            for name, _, data in read_table_rows(data_dir, "image_files")
            if brute_force.is_readable(data)
        ]
        connection.register(
            "readable_images", pa.table({"file_name": pa.array(names, pa.string())})
        )
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return (
        connect(data_dir, sql.needs_readable_images(query_name))
        .sql(sql.statement(query_name))
        .to_arrow_table()
    )


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query, which may reference the shared CTEs, and return its rows."""
    return connect(data_dir).sql(sql.with_shared_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip_longest(actual, expected, fillvalue=()):
        matches = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            matches
        ), f"got {row} but expected {expected_row}, among {len(actual)} and {len(expected)} rows"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
