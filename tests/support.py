"""Helpers for writing small test tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cinefold.queries.sql import load_statement
from cinefold.schemas import TABLE_SCHEMAS


def create_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema from tuples or dicts. Missing dict keys become null."""
    schema = TABLE_SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, tables):
    """Write every declared table to ``data_dir`` as Parquet and return the path. Tables not provided are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    return run_sql(data_dir, load_statement(name))


def collect_records(result):
    """Collect a DataFrame or Arrow table into a list of dicts with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_id(result):
    rows = collect_records(result)
    rows_by_id = {row["id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id occurs twice"
    return rows_by_id


def _sort_key(value):
    if isinstance(value, dict):
        return [_sort_key(field_value) for field_value in value.values()]
    if isinstance(value, list):
        return [_sort_key(element) for element in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return f"{value + 1e-7:.3f}" if isinstance(value, float) else value


def _values_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        table.column_names for table in tables
    ]
    actual_rows, expected_rows = (
        sorted(collect_records(table), key=lambda row: repr(_sort_key(row)))
        for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
