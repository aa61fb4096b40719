"""Helpers for building small test tables and comparing results with expected rows or DuckDB output."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.functions.numbers import AMOUNT_TYPE
from adtally.operators.sizing import HOT_KEY_ROWS_CONF, LARGE_INPUT_BYTES_CONF
from adtally.sources import warehouse as warehouse_module
from adtally.sources.files import Location
from adtally.sources.schemas import BIGINT, INSTANT, TEXT

# Force the large-input code paths on small tables: no broadcast joins, a low hot-key threshold, many partitions.
LARGE_INPUT_CONF = {
    LARGE_INPUT_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DEFAULTS_BY_TYPE = {BIGINT: 1, TEXT: "x", AMOUNT_TYPE: 0, INSTANT: "2025-01-01"}


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(spec, columns, *rows):
    """Build an Arrow table for `spec` from values for the space-separated `columns`. Other columns get defaults."""

    def cast_value(value, dtype):
        if value is None:
            return None
        if dtype == AMOUNT_TYPE:
            return Decimal(str(value))
        return (
            parse_utc_timestamp(value)
            if dtype == INSTANT and isinstance(value, str)
            else value
        )

    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    arrays = [
        [cast_value(row.get(name, _DEFAULTS_BY_TYPE[dtype]), dtype) for row in records]
        for name, dtype in spec.columns.items()
    ]
    return pa.table(arrays, schema=to_arrow_schema(spec.schema))


def table(spark, spec, columns, *rows):
    return spark.createDataFrame(create_arrow_table(spec, columns, *rows), spec.schema)


def write_table(source_dir, spec, columns, *rows):
    """Write a Parquet table to `source_dir`, overwriting it if it exists, and return the directory."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec, columns, *rows),
        Path(source_dir) / f"{spec.name}.parquet",
    )
    return str(source_dir)


def run_sql(source_dir, query):
    """Run a DuckDB query against the Parquet tables in `source_dir`."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result, columns=None):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    arrow_table = as_arrow(result)
    selected = arrow_table.select(columns.split()) if columns else arrow_table
    return list(zip(*[column.to_pylist() for column in selected.columns]))


def assert_rows(result, columns, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance and other values exactly."""
    actual = collect_rows(result, columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    float_indices = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact = [value for index, value in enumerate(row) if index not in float_indices]
        rounded = [
            row[index] and float(f"{round(row[index] * math.pi, 6):.6g}")
            for index in sorted(float_indices)
        ]
        return [(value is None, value) for value in exact + rounded]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == (
            Decimal(str(right))
            if isinstance(left, Decimal) and right is not None
            else right
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_same(result, expected):
    assert_rows(result, None, collect_rows(expected))


def assert_matches_sql(result, source_dir, query):
    """Assert that `result` has the same columns, types and rows as the output of the DuckDB query."""
    actual = as_arrow(result)
    expected = run_sql(source_dir, query)

    def get_dtypes(arrow_table):
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
            for f in arrow_table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same(actual, expected)


def snapshot_warehouse(warehouse):
    return {
        name: Counter(collect_rows(warehouse.read(name))) for name in warehouse.tables()
    }


def stopped_before_release():
    """Interrupt a job after it writes all its rows but before it commits them."""
    return mock.patch.object(Location, "create_text", side_effect=InterruptedError)


@contextmanager
def stopped_after_release(repoints=0):
    """Interrupt a job after it commits, once it has updated the catalog for only `repoints` of its tables."""
    create_text = Location.create_text
    update_catalog = warehouse_module.point_catalog_at
    updates_left = [math.inf]

    def patched_create_text(location, text):
        updates_left[0] = repoints
        return create_text(location, text)

    def patched_update_catalog(*args):
        if not updates_left[0]:
            raise InterruptedError
        updates_left[0] -= 1
        update_catalog(*args)

    with mock.patch.object(Location, "create_text", patched_create_text):
        with mock.patch.object(
            warehouse_module, "point_catalog_at", patched_update_catalog
        ):
            yield


@contextmanager
def parquet_writes():
    """Capture the path and DataFrame of every Parquet write, including checkpoints."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path):
        writes.append((path, writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
