"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wordweir.plans import statements
from wordweir.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_expected_result(name: str, data_dir: str) -> pa.Table:
    return run_sql(statements.build_statement(name), data_dir)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    actual_keys, expected_keys = (
        [key for key, _ in rows] for rows in (actual_rows, expected_rows)
    )
    extra = set(actual_keys) - set(expected_keys)
    missing = set(expected_keys) - set(actual_keys)
    assert (
        not extra and not missing
    ), f"extra {sorted(extra)[:3]}, missing {sorted(missing)[:3]}"
    assert len(actual_keys) == len(expected_keys), "rows are repeated"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        for a, b in zip(actual_floats, expected_floats, strict=True):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), f"{key}: {a} != {b}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{dtype.value_type}>"
            if pa.types.is_list(dtype)
            else str(dtype).partition("[")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalize_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sorted(
        (
            repr([... if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in zip(*(column.to_pylist() for column in columns))
    )
