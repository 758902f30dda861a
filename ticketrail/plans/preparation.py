"""Queries that clean raw exports, backfill prices, assign stations and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketrail.jobs import prepare
from ticketrail.operators import cleaning, exports, pricing, stations
from ticketrail.operators.partitioning import spread
from ticketrail.sources.catalog import load
from ticketrail.sources.scratch import scratch_folder


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all restaurants' order and price files into one order history, with IDs in event-time order."""
    return prepare.prepare_orders(
        load(spark, data_dir, "source_files"), scratch_folder(spark, "prepare")
    ).orders


def load_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation and return the status and loaded, dropped and output row counts for each file in the manifest."""
    return prepare.prepare_orders(
        load(spark, data_dir, "source_files"), scratch_folder(spark, "manifest")
    ).files


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the standard columns that are missing or duplicated in each raw file's header."""
    return exports.check_headers(load(spark, data_dir, "source_files"))


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid order files into the six standard columns, leaving values as strings."""
    order_files_df = load(spark, data_dir, "source_files").where(
        col("kind") == "orders"
    )
    prepare.report_rejected_files(order_files_df, scratch_folder(spark, "order-files"))
    return exports.read_order_lines(order_files_df)


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct item and price pairs from each restaurant's price files."""
    return pricing.distinct_prices(
        exports.read_price_lists(load(spark, data_dir, "source_files"))
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw timestamps and numbers, add order keys and calendar fields, and drop lines without a valid date."""
    parsed_df = cleaning.parse_raw_lines(
        spread(load(spark, data_dir, "raw_order_lines"), "line_id")
    )
    prepare.report_dropped_lines(
        cleaning.count_undated(parsed_df), scratch_folder(spark, "clean-lines")
    )
    return cleaning.drop_undated(parsed_df)


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw line to every listed price for its restaurant and item, and backfill missing prices."""
    prices_df = pricing.distinct_prices(load(spark, data_dir, "price_lists"))
    backfilled_df = pricing.backfill_prices(
        cleaning.with_numeric_columns(load(spark, data_dir, "raw_order_lines")),
        prices_df,
    )
    return backfilled_df.select(
        "line_id",
        pricing.LISTED_PRICE_COLUMN,
        "quantity",
        "product_price",
        "backfilled",
        "order_item_value",
    )


def price_backfill_highest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices with the highest listed price, returning exactly one row per raw line."""
    prices_df = pricing.highest_prices(load(spark, data_dir, "price_lists"))
    backfilled_df = pricing.backfill_prices(
        cleaning.with_numeric_columns(load(spark, data_dir, "raw_order_lines")),
        prices_df,
    )
    return backfilled_df.select(
        "line_id", pricing.LISTED_PRICE_COLUMN, "product_price", "backfilled"
    )


def station_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw line to a kitchen station using the built-in keyword rules."""
    return stations.assign_stations(
        load(spark, data_dir, "raw_order_lines").select("line_id", "item_name")
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that preparation drops and the values it leaves empty or defaults to zero, per restaurant."""
    return cleaning.build_quality_report(load(spark, data_dir, "raw_order_lines"))


def price_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with multiple listed prices and count the extra history rows their join fan-out would add."""
    return pricing.find_price_conflicts(
        load(spark, data_dir, "price_lists"), load(spark, data_dir, "raw_order_lines")
    )


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw lines. Preparation does not deduplicate them, so they inflate downstream counts."""
    return cleaning.find_duplicate_lines(load(spark, data_dir, "raw_order_lines"))


def unclassified_item_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate keywords from the names of items that default to the General Kitchen station."""
    return stations.find_unclassified_words(load(spark, data_dir, "raw_order_lines"))
