"""Helpers for reading job output and comparing it with the reference SQL results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.definitions import build_definition_sql
from shelfcast.sources.outputs import get_published_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    try:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()
    finally:
        connection.close()


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_same_table(
        result.toArrow(), run_sql(build_definition_sql(query_name), data_dir)
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    assert _get_schema_string(actual) == _get_schema_string(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-13, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            differences = [
                (row, *pair) for row, pair in enumerate(pairs) if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name} differs (row, actual, expected): {differences[:3]}"


def read_published_text(spark: SparkSession, output_dir: Path) -> str:
    """Read the single file most recently published to ``output_dir``."""
    [file] = Path(get_published_path(spark, str(output_dir))).glob("part-*")
    return file.read_text(encoding="utf-8")


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, to detect whether a job wrote anything."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
