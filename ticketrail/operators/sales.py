"""Sales analytics: top items, revenue trends, order totals and price history.

The window functions here run over aggregates, such as one row per calendar day, so window partitions stay small
regardless of how many lines a restaurant or an order has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    grouping,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from ticketrail.operators.partitioning import grouping_partition_count
from ticketrail.operators.ranking import descending, top_n_per_group
from ticketrail.operators.reports import TOP_ITEMS, line_totals, summed_totals

ORDER = ["restaurant_id", "order_id"]

# Each rollup level after the first adds one grouping column.
_LEVELS = ["all", "restaurant", "month", "station"]
_GROUPS = ["restaurant_id", "order_month", "kitchen_station"]
# Lines whose event IDs differ only in this many low-order bits get the same salt.
_NEIGHBOUR_BITS = 12


def get_top_items(lines: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return each restaurant's top items by quantity sold, breaking ties by item name in ascending order."""
    item_totals = lines.groupBy("restaurant_id", "item_name").agg(*line_totals())
    top_items = top_n_per_group(
        item_totals,
        [descending("total_quantity"), "item_name"],
        limit,
        ["restaurant_id"],
        "item_rank",
    )
    return top_items.select(
        "restaurant_id",
        "item_rank",
        "item_name",
        "total_quantity",
        col("total_value").cast("double"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line count, distinct orders, quantity and revenue by restaurant, month and station."""
    lines = lines.withColumn("order_month", trunc("order_date", "month"))
    level_index = sum(1 - grouping(col_name) for col_name in _GROUPS)
    unique_orders = get(
        array(*[F.sum(f"{level}_orders") for level in _LEVELS]), level_index
    )
    totals = (
        lines.groupBy(_GROUPS)
        .agg(*line_totals())
        .unionByName(_count_first_seen_orders(lines), allowMissingColumns=True)
        .rollup(*_GROUPS)
        .agg(
            get(lit(_LEVELS), level_index).alias("rollup_level"),
            coalesce(unique_orders, lit(0)).alias("unique_orders"),
            *summed_totals(),
        )
    )
    return totals.select(
        "rollup_level",
        *_GROUPS,
        "order_count",
        "unique_orders",
        "total_quantity",
        col("total_value").cast("double"),
    )


def _count_first_seen_orders(lines: DataFrame) -> DataFrame:
    """Compute counts per restaurant, month and station that sum to each level's exact distinct order count.

    At each rollup level, only an order's first occurrence in a group is counted. Rows are salted and deduplicated
    before the shuffle by order ID, so no single task receives all the lines of a skewed order.
    """
    num_partitions = grouping_partition_count(lines)
    salt = pmod(xxhash64(shiftright("event_id", _NEIGHBOUR_BITS)), lit(num_partitions))
    order_groups = (
        lines.where(col("order_id").isNotNull())
        .select("order_id", salt.alias("part"), *_GROUPS)
        .repartition(num_partitions, "order_id", "part")
        .distinct()
        .repartition(num_partitions, "order_id")
        .withColumn(
            "previous",
            lag(struct(*_GROUPS)).over(
                Window.partitionBy("order_id").orderBy(*_GROUPS)
            ),
        )
    )
    first_seen_flags = [col("previous").isNull()]
    for col_name in _GROUPS:
        first_seen_flags.append(
            first_seen_flags[-1] | ~col("previous")[col_name].eqNullSafe(col(col_name))
        )
    count_exprs = [
        count_if(is_first).alias(f"{level}_orders")
        for level, is_first in zip(_LEVELS, first_seen_flags)
    ]
    return order_groups.groupBy(_GROUPS).agg(*count_exprs)


def daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per restaurant with a 7-day moving average, week-over-week change and running total.

    Missing dates between a restaurant's first and last order date are filled with zeros.
    """
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(date_window), "order_date")
    daily_totals = (
        lines.groupBy("restaurant_id", "order_date")
        .agg(*line_totals())
        .withColumn("closed_after", coalesce(days_to_next - 1, lit(0)))
    )
    has_orders = col("offset") == 0
    gap_filled = daily_totals.withColumn(
        "offset", explode(sequence(lit(0), "closed_after"))
    ).select(
        "restaurant_id",
        date_add("order_date", "offset").alias("order_date"),
        when(has_orders, col("order_count")).otherwise(0).alias("order_count"),
        when(has_orders, col("total_value")).otherwise(0).alias("revenue"),
    )
    revenue = col("revenue")
    window_7d = date_window.rowsBetween(-6, 0)
    return gap_filled.select(
        "restaurant_id",
        "order_date",
        "order_count",
        revenue.cast("double").alias("total_revenue"),
        (
            F.sum(revenue).over(window_7d).cast("double") / count("*").over(window_7d)
        ).alias("mean_revenue_7d"),
        (revenue - lag(revenue, 7).over(date_window))
        .cast("double")
        .alias("weekly_change"),
        F.sum(revenue).over(date_window).cast("double").alias("running_revenue"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order, listing the stations involved and checking the reported line count."""
    orders = (
        lines.where(col("order_id").isNotNull())
        .groupBy(ORDER)
        .agg(
            F.min("event_time").alias("order_time"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("order_item_value").cast("double").alias("total_value"),
            array_join(sort_array(collect_set("kitchen_station")), ",").alias(
                "stations"
            ),
            F.max("total_products").alias("claimed_lines"),
        )
    )
    return orders.withColumn("lines_match", col("claimed_lines") == col("line_count"))


def price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each restaurant and item.

    The daily price is the mode, with ties going to the higher price, so a one-off discount does not start a new period.
    """
    item_keys = ["restaurant_id", "item_name"]
    daily_prices = (
        lines.where(col("item_name").isNotNull() & (col("product_price") > 0))
        .groupBy(*item_keys, "order_date", "product_price")
        .agg(count("*").alias("lines"))
        .groupBy(*item_keys, "order_date")
        .agg(
            F.max(struct("lines", "product_price"))["product_price"].alias(
                "product_price"
            )
        )
    )
    date_window = Window.partitionBy(*item_keys).orderBy("order_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_prices.withColumns(
        {
            "price_before": lag("product_price").over(date_window),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(date_window)
            + 1,
        }
    ).where(~col("price_before").eqNullSafe(col("product_price")))
    return period_starts.select(
        *item_keys,
        col("order_date").alias("valid_from"),
        lead("order_date").over(date_window).alias("valid_to"),
        "product_price",
        (col("days_left") - lead("days_left", 1, 0).over(date_window)).alias(
            "selling_days"
        ),
    )
