"""Helpers for comparing DataFrames with DuckDB results computed from the same export."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.queries.sql_checks import prepend_shared_ctes
from tests.exports import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared CTEs prepended and return its rows."""
    return connect(data_dir).execute(prepend_shared_ctes(statement)).fetchall()


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, df.collect()))


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    column_values = [value for (value,) in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert schema and rows match DuckDB's, ignoring row order. Only doubles use a tolerance."""
    actual, expected = (
        result_df.toArrow(),
        connect(data_dir).sql(statement).to_arrow_table(),
    )
    assert list(_get_column_types(actual).items()) == list(
        _get_column_types(expected).items()
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        name for name, dtype in _get_column_types(actual).items() if dtype == "double"
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    actual_exact = actual.drop_columns(float_columns)
    expected_exact = expected.drop_columns(float_columns)
    if not actual_exact.equals(expected_exact):
        for actual_row, expected_row in zip(
            actual_exact.to_pylist(), expected_exact.to_pylist(), strict=True
        ):
            assert actual_row == expected_row, (actual_row, expected_row)
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, err_msg=name
        )


def get_file_mtimes(folder: str | Path, pattern: str = "*.parquet") -> dict[str, int]:
    """Map matching files under `folder` to their modification times, to detect rewrites."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob(pattern)
    }
