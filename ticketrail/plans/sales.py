"""Sales, pricing and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.operators import baskets, item_sets, names, pricing, sales
from ticketrail.sources.catalog import load


def top_items_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top ten items by quantity sold."""
    return sales.get_top_items(load(spark, data_dir, "order_items"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, order count, quantity and revenue by restaurant, month and station, with all subtotals."""
    return sales.revenue_rollup(load(spark, data_dir, "order_items"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's daily revenue with its weekly average, week-over-week change and running total."""
    return sales.daily_revenue_trend(load(spark, data_dir, "order_items"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's value and stations, and check its actual line count against the expected count."""
    return sales.order_totals(load(spark, data_dir, "order_items"))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the price change history for each restaurant and item from the order lines."""
    return sales.price_history(load(spark, data_dir, "order_items"))


def price_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items sold but not listed, items listed but never sold, and lines charged at an unlisted price."""
    return pricing.price_coverage(
        load(spark, data_dir, "order_items"), load(spark, data_dir, "price_lists")
    )


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that co-occur in at least five orders and compute their lift."""
    return baskets.find_item_pairs(load(spark, data_dir, "order_items"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size across orders."""
    return item_sets.find_frequent_item_sets(load(spark, data_dir, "order_items"))


def item_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each item name, which would otherwise split its sales totals and fail price lookups."""
    return names.group_similar_names(load(spark, data_dir, "order_items"))
