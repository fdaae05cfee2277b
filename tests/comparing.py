"""Helpers for comparing tables regardless of row order, with a float tolerance. Null and NaN are distinct."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from noonarc.plans import sql
from noonarc.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | pd.DataFrame | list[tuple]


def run_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL in DuckDB and return the result."""
    return run_statement(sql.build_query(job_name), data_dir)


def run_statement(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement over a data folder. The result must be non-empty so comparisons cannot pass vacuously."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        rows = connection.sql(statement).to_arrow_table()
    assert rows.num_rows > 0
    return rows


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-7) -> None:
    """Assert that the rows match, using ``tolerance`` as both the relative and absolute tolerance for floats.

    NaN in a pandas DataFrame is treated as null. Tuples use the schema of ``actual``.
    """
    actual = _to_arrow_table(actual, None)
    expected = _to_arrow_table(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _to_arrow_table(rows: Rows, schema: pa.Schema | None) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    if isinstance(rows, pa.Table):
        return rows
    nullable_schema = pa.schema(field.with_nullable(True) for field in schema)
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, nullable_schema, preserve_index=False)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], nullable_schema
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_np, expected_np = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_np, expected_np, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_np, expected_np, err_msg=name)
