"""Helpers for building test tables and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ticketrail import schemas
from ticketrail.sources.catalog import TABLE_SCHEMAS

NOON = datetime(2024, 5, 7, 12, 0)


def line(event_id, **values) -> dict:
    """Build a history row with consistent derived columns, overriding the defaults with ``values``."""
    row = {
        "event_id": event_id,
        "restaurant_id": "north",
        "original_order_id": str(event_id),
        "event_time": NOON,
        "item_name": "Plain Naan",
        "quantity": 1,
        "product_price": Decimal("2.50"),
        "total_products": 1,
        "kitchen_station": "Bread Station",
    } | values
    event_time = row["event_time"]
    order_number = row["original_order_id"]
    derived = {
        "order_id": (
            None if order_number is None else f"{row['restaurant_id']}_{order_number}"
        ),
        "order_date": event_time.date(),
        "order_hour": event_time.hour,
        "day_name": event_time.strftime("%A"),
        "order_item_value": row["quantity"] * row["product_price"],
    }
    return derived | row


def make_arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from dicts. Keys not in the schema are ignored, and missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.ORDER_ITEMS):
    """Build a DataFrame from dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows, schema) -> None:
    """Write dicts to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()),
        key=_sort_key,
    )


def read_csv_rows(directory) -> list[list[str]]:
    """Read a directory of CSV part files with ``csv.reader`` and return the header followed by all records."""
    rows = []
    for part_file in sorted(Path(directory).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1 if rows else 0 :]
    return rows


def read_text_lines(directory) -> list[str]:
    """Recursively read the lines of all part files under a directory, in path order."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        text
        for part_file in part_files
        for text in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that a DataFrame's rows match the expected dicts, ignoring row order."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(
        (tuple(row[name] for name in df.columns) for row in expected), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, got, want)
        ), f"columns {df.columns}\n got {got}\nwant {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query result in column names, column order, types and rows."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    for field, expected_field in zip(to_arrow_schema(df.schema), expected.schema):
        assert field.type == expected_field.type or pa.types.is_list(
            field.type
        ), f"{field} is not {expected_field}"
    assert_same_rows(df, expected.to_pylist())


def parametrize_tables(*names: str):
    """Run a test concurrently for each named dataset in ``folders``, passing the name as ``tables``."""
    return lambda test_fn: pytest.mark.concurrent(
        pytest.mark.parametrize("tables", names)(test_fn)
    )
