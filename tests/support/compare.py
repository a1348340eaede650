"""Helpers for comparing a job's result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.definitions import get_sql_definition, with_shared_views
from starhouse.sources.tables import CHANGE_FEEDS, SOURCE_TABLES


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES + CHANGE_FEEDS:
            path = Path(source_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def fetch_sql_rows(source_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows as tuples. The query may reference the SQL definitions' shared views."""
    return list(
        zip(
            *[
                column.to_pylist()
                for column in run_sql(source_dir, with_shared_views(query)).columns
            ]
        )
    )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a relative tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n   got {actual_row}\nwanted {expected_row}"
            )


def assert_matches_sql_definition(
    result_df: DataFrame, job: Callable, source_dir: str
) -> None:
    """Assert that the result matches the job's SQL definition run on the exports in ``source_dir``."""
    assert_same_rows(result_df.toArrow(), run_sql(source_dir, get_sql_definition(job)))
