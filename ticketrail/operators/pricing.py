"""Validate and merge price lists, and use them to backfill missing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from ticketrail import schemas
from ticketrail.functions.numbers import price_or_zero
from ticketrail.functions.reuse import prevent_pushdown
from ticketrail.operators.joins import lookup_join

ITEM = ["restaurant_id", "item_name"]
LISTED_PRICE_COLUMN = "lookup_product_price"


def _parse_prices(price_lists: DataFrame) -> DataFrame:
    return price_lists.select(
        *ITEM,
        prevent_pushdown(price_or_zero(col("product_price"))).alias(LISTED_PRICE_COLUMN)
    )


def distinct_prices(price_lists: DataFrame) -> DataFrame:
    """Return the distinct (item, price) pairs per restaurant. Unparseable prices become 0."""
    return _parse_prices(price_lists).distinct()


def highest_prices(price_lists: DataFrame) -> DataFrame:
    """Return the highest listed price for each restaurant and item."""
    return (
        _parse_prices(price_lists)
        .groupBy(ITEM)
        .agg(F.max(LISTED_PRICE_COLUMN).alias(LISTED_PRICE_COLUMN))
    )


def backfill_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Replace zero prices with the restaurant's listed price, if positive, and add the line value.

    The join on item name is exact and null-safe. Multiple prices for an item duplicate its lines, even
    those that need no backfill; pass the result of :func:`highest_prices` to avoid this fan-out.
    A line value that overflows its column type becomes null.
    """
    should_backfill = (col("product_price") == 0) & (col(LISTED_PRICE_COLUMN) > 0)
    return (
        lookup_join(lines, prices, ITEM)
        .withColumn("backfilled", coalesce(should_backfill, lit(False)))
        .withColumn(
            "product_price",
            when(col("backfilled"), col(LISTED_PRICE_COLUMN)).otherwise(
                col("product_price")
            ),
        )
        .withColumn(
            "order_item_value",
            (col("quantity") * col("product_price")).try_cast(schemas.LINE_VALUE),
        )
    )


def find_price_conflicts(price_lists: DataFrame, lines: DataFrame) -> DataFrame:
    """Find items with multiple listed prices and count the extra lines each causes in :func:`backfill_prices`."""
    conflicts = (
        distinct_prices(price_lists)
        .groupBy(ITEM)
        .agg(
            count("*").alias("price_count"),
            F.min(LISTED_PRICE_COLUMN).alias("lowest_price"),
            F.max(LISTED_PRICE_COLUMN).alias("highest_price"),
        )
        .where(col("price_count") > 1)
    )
    line_counts = lines.groupBy(ITEM).agg(count("*").alias("order_lines"))
    conflicts_with_counts = lookup_join(conflicts, line_counts, ITEM).fillna(
        {"order_lines": 0}
    )
    return conflicts_with_counts.withColumn(
        "extra_lines", col("order_lines") * (col("price_count") - 1)
    )


def merge_prices(stored_lists: DataFrame, incoming_lists: DataFrame) -> DataFrame:
    """Upsert incoming prices into the stored ones, dropping null item names and non-positive prices from both."""

    def get_valid_prices(price_lists: DataFrame, price_column: str) -> DataFrame:
        named_items = price_lists.where(col("item_name").isNotNull())
        return (
            highest_prices(named_items)
            .where(col(LISTED_PRICE_COLUMN) > 0)
            .withColumnRenamed(LISTED_PRICE_COLUMN, price_column)
        )

    joined = get_valid_prices(stored_lists, "old_price").join(
        get_valid_prices(incoming_lists, "new_price"), ITEM, "full"
    )
    action = (
        when(col("old_price").isNull(), "inserted")
        .when(col("new_price") != col("old_price"), "updated")
        .otherwise("unchanged")
    )
    price = coalesce("new_price", "old_price")
    return joined.select(
        *ITEM, "old_price", price.alias("product_price"), action.alias("merge_action")
    )


def price_coverage(lines: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Classify each named item as sold, listed or both, and count its lines sold at an unlisted price.

    The inputs are unioned and aggregated to avoid join fan-out from duplicates or skewed items.
    """
    sold = lines.select(
        *ITEM, col("product_price").alias("price"), lit(False).alias("listed")
    )
    listed = _parse_prices(price_lists).select(
        *ITEM, col(LISTED_PRICE_COLUMN).alias("price"), lit(True).alias("listed")
    )
    by_price = (
        sold.unionByName(listed)
        .where(col("item_name").isNotNull())
        .groupBy(*ITEM, "price")
        .agg(count_if(~col("listed")).alias("lines"), bool_or("listed").alias("listed"))
    )
    by_item = by_price.groupBy(ITEM).agg(
        F.max(when(col("listed"), col("price"))).alias("listed_price"),
        F.sum("lines").alias("order_count"),
        F.sum(when(col("listed"), 0).otherwise(col("lines"))).alias("off_list_lines"),
    )
    coverage = (
        when(col("listed_price").isNull(), "sold_only")
        .when(col("order_count") == 0, "listed_only")
        .otherwise("both")
    )
    return by_item.select(
        *ITEM,
        coverage.alias("coverage"),
        "listed_price",
        "order_count",
        "off_list_lines"
    )
