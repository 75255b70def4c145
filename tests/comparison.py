"""Assertions that compare results with each other or with DuckDB SQL run on the same data."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loamwatch.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of ``sql``."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same rows, comparing only the columns of ``actual``."""
    assert_same_table(actual.toArrow(), expected.select(*actual.columns).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        for index in np.flatnonzero(~_values_match(actual[name], expected[name]))[:1]:
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def assert_estimates_quantile(
    estimate: float, values: Iterable[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate's rank in ``values`` is within ``rank_error`` of ``quantile``."""
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-list columns, using floating-point columns as the last sort keys."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(actual.type):
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())],
            dtype=bool,
        )
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-8
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
