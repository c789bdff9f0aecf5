"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from datetime import datetime

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    df: DataFrame, expected: list[dict], tolerance: float = 1e-12
) -> None:
    """Assert that the rows match, ignoring extra keys in `expected`. Only floats use `tolerance`."""
    columns = df.columns
    actual_rows, expected_rows = (
        sorted(
            ([_normalise_value(row[name]) for name in columns] for row in rows),
            key=_sort_key,
        )
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"columns {columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalise_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: list) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance)
    return a == b
