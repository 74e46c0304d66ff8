"""Order-insensitive comparison of results from Spark, DuckDB and plain Python."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of Python values, with timestamps in UTC and maps as dicts."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [column.to_pylist(maps_as_pydicts="strict") for column in table.columns]
    return list(zip(*columns, strict=True))


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        expected = collect_rows(expected)
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _rows_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the output of the DuckDB query on `data_dir`."""
    expected = create_duckdb_connection(data_dir).sql(query).to_arrow_table()
    actual_schema = result.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    try:
        assert_rows_equal(result, expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def _flatten_value(value: Any) -> list[Any]:
    if isinstance(value, dict):
        value = sorted(value.items(), key=lambda item: item[0])
    if isinstance(value, list | tuple):
        return [len(value), *(leaf for item in value for leaf in _flatten_value(item))]
    return [value.astimezone(timezone.utc) if isinstance(value, datetime) else value]


def _sort_key(row: tuple) -> tuple:
    leaves = _flatten_value(row)
    non_float_keys = [
        repr(leaf) if not isinstance(leaf, float) else "" for leaf in leaves
    ]
    floats = [leaf for leaf in leaves if isinstance(leaf, float)]
    return non_float_keys, [
        (True, 0.0) if math.isnan(leaf) else (False, leaf) for leaf in floats
    ]


def _rows_match(left: tuple, right: tuple) -> bool:
    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    left = _flatten_value(left)
    right = _flatten_value(right)
    return len(left) == len(right) and all(map(values_match, left, right))
