"""Helpers for comparing job results with their reference SQL queries."""

from collections import Counter
from math import isclose

import duckdb
import pyarrow as pa

from wayledger.sources.raw import RAW_SCHEMAS


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def diff_against_sql(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, sql: str
) -> dict:
    """Return the column or row differences between `actual` and the query result, or {} if they match.

    Row order and floating-point rounding differences are ignored.
    """
    cursor = connection.execute(sql)
    expected_columns = [column[0] for column in cursor.description]
    if actual.column_names != expected_columns:
        return {"columns": actual.column_names, "expected columns": expected_columns}

    expected_rows = Counter(map(_normalize_row, cursor.fetchall()))
    actual_rows = Counter(
        map(_normalize_row, zip(*(column.to_pylist() for column in actual.columns)))
    )
    missing, extra = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (expected_rows - actual_rows, actual_rows - expected_rows)
    )
    if len(missing) == len(extra) and all(map(_are_close, missing, extra)):
        return {}
    return {f"{len(missing)} missing": missing[:3], f"{len(extra)} surplus": extra[:3]}


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        "NaN" if isinstance(value, float) and value != value else value for value in row
    )


def _non_float_sort_key(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _are_close(left: tuple, right: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and isclose(a, b, rel_tol=1e-9)
        )
        for a, b in zip(left, right)
    )
