"""Assertion helpers that compare results regardless of row order."""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = rows(df), _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_table_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, data types and rows match the expected Arrow table."""
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(df, rows(expected))


def assert_column_values(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    cases: dict,
    input_type: str = "STRING",
) -> None:
    """Assert that ``transform`` maps each key of ``cases`` to its expected value."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    ).coalesce(1)
    assert (
        dict(input_df.select("value", transform(input_df["value"])).collect()) == cases
    )


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    """Sort by all columns, nulls first. Float columns are the last sort keys, so rounding doesn't misalign rows."""
    sorted_rows = list(unsorted_rows)
    has_floats = [
        any(isinstance(value, float) for value in column)
        for column in zip(*sorted_rows)
    ]
    for index in reversed(sorted(range(len(has_floats)), key=has_floats.__getitem__)):
        sorted_rows.sort(key=lambda row: _sort_key(row[index]))
    return sorted_rows


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    return (repr(value),) if isinstance(value, (list, dict)) else (value,)


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
