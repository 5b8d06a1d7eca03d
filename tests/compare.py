"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.plans.crosscheck import crosscheck_sql
from tillcast.schema import HOURLY_HISTORY, ORDER_FILES, ORDER_LINES, SCORE_REQUESTS


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table present in `source`."""
    connection = duckdb.connect()
    for table in (ORDER_LINES, ORDER_FILES, HOURLY_HISTORY, SCORE_REQUESTS):
        path = Path(source) / f"{table.name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{pattern}'")
    return connection


def sql_result(job: Callable, source: str | Path) -> pa.Table:
    return connect_duckdb(source).sql(crosscheck_sql(job)).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job: Callable, source: str | Path) -> None:
    assert_same_table(result_df.toArrow(), sql_result(job, source))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths differ in {name}"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differences[:5], f"{len(differences)} values differ in {name}"


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = {field.name: table[field.name] for field in fields_floats_last}
    for field in table.schema:
        if _type_name(field.type) == "list of string":
            sort_keys[field.name] = pc.binary_join(
                table[field.name].cast(pa.list_(pa.string())), "\n"
            )
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
