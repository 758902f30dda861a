"""Catalog of input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail import schemas
from ticketrail.sources import files
from ticketrail.sources.tables import read_table, read_table_stream

TABLE_SCHEMAS = {
    "source_files": schemas.SOURCE_FILES,
    "raw_order_lines": schemas.RAW_ORDER_LINES,
    "price_lists": schemas.PRICE_LISTS,
    "order_items": schemas.ORDER_ITEMS,
    "order_events": schemas.ORDER_EVENTS,
    "stream_records": schemas.STREAM_RECORDS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "station_rules": schemas.STATION_RULES,
}

# Cap the micro-batch size so that a failure reprocesses one batch rather than the entire backlog.
MAX_BATCH_BYTES = 64 * 2**30


def load(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    allow_absent_columns: bool = False,
) -> DataFrame:
    """Load an input table with its fixed schema."""
    path = files.join(data_dir, f"{table_name}.parquet")
    return read_table(
        spark,
        path,
        TABLE_SCHEMAS[table_name],
        f"table {table_name}",
        allow_absent_columns,
    )


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Load an input table as a streaming DataFrame."""
    path = files.join(data_dir, f"{table_name}.parquet")
    return read_table_stream(
        spark, path, TABLE_SCHEMAS[table_name], f"table {table_name}", batch_bytes
    )
