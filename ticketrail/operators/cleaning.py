"""Parse raw order lines into typed columns and report data quality metrics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, trim

from ticketrail import schemas
from ticketrail.functions.clock import derive_calendar_fields, parse_order_time
from ticketrail.functions.numbers import (
    count_or_zero,
    parse_count,
    parse_price,
    price_or_zero,
)
from ticketrail.functions.reuse import prevent_pushdown

RAW_COLUMNS = schemas.drop_fields(schemas.RAW_ORDER_LINES, "line_id").names
CLEAN_COLUMNS = schemas.drop_fields(
    schemas.ORDER_ITEMS, "event_id", "order_item_value", "kitchen_station"
).names


def order_key() -> Column:
    """Build an order key that is unique across restaurants; null if the line has no order ID."""
    return concat("restaurant_id", lit("_"), "original_order_id")


def with_order_time(raw_lines: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where the date cannot be parsed."""
    return raw_lines.withColumn(
        "event_time", prevent_pushdown(parse_order_time(col("order_date_raw")))
    )


@cache
def _numeric_columns() -> dict[str, Column]:
    parsers = {
        "quantity": count_or_zero,
        "product_price": price_or_zero,
        "total_products": count_or_zero,
    }
    return {name: parse(col(name)) for name, parse in parsers.items()}


def with_numeric_columns(raw_lines: DataFrame) -> DataFrame:
    """Parse the quantity, price and reported line count as numbers, defaulting unparseable values to 0."""
    return raw_lines.withColumns(_numeric_columns())


def parse_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse every raw line into typed columns; invalid numbers become 0 and invalid dates become null.

    Source identifier columns, such as ``line_id``, are kept as the leading columns.
    """
    id_columns = [column for column in raw_lines.columns if column not in RAW_COLUMNS]
    derived_columns = {
        "order_id": order_key(),
        **derive_calendar_fields(col("event_time")),
    }
    parsed_lines = with_numeric_columns(with_order_time(raw_lines)).withColumns(
        derived_columns
    )
    return parsed_lines.select(*id_columns, *CLEAN_COLUMNS)


def drop_undated(parsed_lines: DataFrame) -> DataFrame:
    """Drop lines whose date could not be parsed. This is the only cleaning rule that drops lines."""
    return parsed_lines.where(col("event_time").isNotNull())


def count_undated(parsed_lines: DataFrame) -> DataFrame:
    """Count the lines dropped by :func:`drop_undated` per restaurant, omitting restaurants with none."""
    undated_lines = parsed_lines.where(col("event_time").isNull())
    return undated_lines.groupBy("restaurant_id").agg(count("*").alias("dropped_lines"))


def build_quality_report(raw_lines: DataFrame) -> DataFrame:
    """Count, per restaurant, the lines dropped by cleaning and the retained lines with missing or invalid values."""
    has_valid_date = col("event_time").isNotNull()

    def is_blank(column: str) -> Column:
        return coalesce(trim(column), lit("")) == ""

    return (
        with_order_time(raw_lines)
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("line_count"),
            count_if(~has_valid_date).alias("invalid_dates"),
            count_if(has_valid_date).alias("kept_lines"),
            count_if(has_valid_date & is_blank("original_order_id")).alias(
                "missing_order_ids"
            ),
            count_if(has_valid_date & is_blank("item_name")).alias(
                "missing_item_names"
            ),
            count_if(has_valid_date & parse_count(col("quantity")).isNull()).alias(
                "unreadable_quantities"
            ),
            count_if(has_valid_date & parse_price(col("product_price")).isNull()).alias(
                "unreadable_prices"
            ),
        )
    )


def find_duplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Return one row per group of raw lines that are identical except for ``line_id``."""
    line_groups = raw_lines.groupBy(RAW_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        count("*").alias("copies"),
    )
    return line_groups.where(col("copies") > 1).select(
        "first_line_id",
        "last_line_id",
        "restaurant_id",
        "original_order_id",
        "item_name",
        "copies",
    )
