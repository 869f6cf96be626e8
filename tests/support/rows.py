"""Helpers for building small DataFrames and comparing results, ignoring row order and floating-point noise."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bathecast.runtime import create_small_dataframe


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    ).repartition(2)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 June 2025."""
    return date(2025, 5, 31) + timedelta(days=day_number)


def create_daily_series(
    spark: SparkSession, key: str = "site_id", **columns: Sequence[float | None]
) -> DataFrame:
    """Create a single time series with the given values on consecutive days."""
    schema = f"{key} string, date date, " + ", ".join(
        f"{name} double" for name in columns
    )
    return table(
        spark,
        schema,
        [
            ("a", day(n), *values)
            for n, values in enumerate(zip(*columns.values()), start=1)
        ],
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [
        row[name]
        for row in sorted(
            collect_records(df), key=lambda row: [row[key] for key in order_by]
        )
    ]


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the source file paths for the rows of a file-backed DataFrame."""
    return {
        Path(unquote(urlparse(row[0]).path))
        for row in df.select("_metadata.file_path").collect()
    }


def assert_rows_equal(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows, duplicate counts, column names and column order match, ignoring row order."""
    actual, expected = (
        collect_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {_sort_key(actual_row)[0]}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, (float, list, type(None)))
    ]
    rounded_floats = [
        f"{value + 0.0:.5g}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return exact_values, rounded_floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return type(actual) is type(expected) and actual == expected
