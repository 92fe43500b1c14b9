"""Assertions that compare complete result sets, ignoring row order."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[tuple], **tolerance: float
) -> None:
    table = actual.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in table.schema])
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(table, pa.Table.from_pylist(rows, schema), **tolerance)


def assert_dataframes_equal(
    actual: DataFrame, expected: DataFrame, **tolerance: float
) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow(), **tolerance)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    """Assert that column names, types, nulls and values match, comparing doubles with a tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns are {actual.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, left, right in zip(
        actual.column_names, _get_sorted_columns(actual), _get_sorted_columns(expected)
    ):
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        if left.dtype == float:
            np.testing.assert_allclose(left, right, rtol, atol, err_msg=name)
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def _get_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in sorted_table.columns
    ]
