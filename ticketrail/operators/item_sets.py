"""Frequent itemset mining: find combinations of dishes, of any size, that are often ordered together.

Itemsets grow one item at a time, as in Apriori, but only those that occur in the data are counted. Each order has
one row per frequent itemset it contains, with the items that could extend it. Joining with the frequent itemsets
of one size prunes those rows for the next, so there is no candidate table and no single-process bottleneck.
FP-growth would be skewed: it sends all orders with a given dish to one task, and the best seller may appear in a
third of all orders.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from ticketrail.errors import require_positive
from ticketrail.operators.baskets import (
    MAX_BASKET_SIZE,
    frequent_items,
    count_frequent_pairs,
    get_distinct_order_items,
    order_sizes,
)
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.sales import ORDER
from ticketrail.sources.scratch import stage_to_parquet


def find_frequent_item_sets(
    lines: DataFrame,
    min_support: float = 0.002,
    min_orders: int = 10,
    max_candidates: int = MAX_BASKET_SIZE**2,
) -> DataFrame:
    """Return itemsets of two or more items that meet both ``min_support`` and ``min_orders``.

    ``min_support`` is a fraction of all orders. Baskets contain only frequent items, so their size is
    bounded by the mean order size divided by ``min_support``. For an order with more than about
    ``max_candidates`` pairs, pair generation is split into chunks across several tasks.
    """
    require_positive(min_orders=min_orders, max_candidates=max_candidates)
    order_items = get_distinct_order_items(lines)
    sizes = order_sizes(order_items)
    total_orders = sizes.count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * total_orders))
    items = frequent_items(order_items, min_count)
    pairs = count_frequent_pairs(
        order_items, items, sizes, min_count, math.isqrt(max_candidates)
    )
    all_sets = frequent_sets = stage_to_parquet(
        pairs.select(array("high", "low"), "pair_orders").toDF("items", "set_orders"),
        "sets",
    )

    baskets = (
        lookup_join(order_items, items, ["item_name"], "inner")
        .groupBy(ORDER)
        .agg(collect_list("item").alias("rest"))
    )
    order_sets = _extend_item_sets(
        baskets.select(array().cast("array<long>").alias("items"), "rest")
    )
    while not frequent_sets.isEmpty():
        order_sets = stage_to_parquet(
            _extend_item_sets(_prune_infrequent_extensions(order_sets, frequent_sets)),
            "held-sets",
        )
        counts = (
            order_sets.withColumn("added", explode("rest"))
            .groupBy(array_append("items", col("added")))
            .count()
        )
        frequent_sets = stage_to_parquet(
            counts.toDF("items", "set_orders").where(col("set_orders") >= min_count),
            "sets",
        )
        all_sets = all_sets.union(frequent_sets)

    members = all_sets.withColumn("item", explode("items")).join(items, "item")
    named_sets = members.groupBy("items", "set_orders").agg(
        sort_array(collect_list("item_name")).alias("item_names")
    )
    support = try_divide("set_orders", lit(total_orders))
    return named_sets.select(
        "item_names",
        size("items").alias("set_size"),
        "set_orders",
        support.alias("support"),
    )


def _prune_infrequent_extensions(
    order_sets: DataFrame, frequent_sets: DataFrame
) -> DataFrame:
    """Filter each row's ``rest`` to the items that extend its itemset to a frequent one."""
    prefix = F.slice("items", lit(1), size("items") - 1).alias("items")
    extensions = frequent_sets.groupBy(prefix).agg(
        collect_list(element_at("items", -1)).alias("extensions")
    )
    extendable = lookup_join(
        order_sets.where(size("rest") > 1), extensions, ["items"], "inner"
    )
    return extendable.select(
        "items", array_intersect("rest", "extensions").alias("rest")
    )


def _extend_item_sets(order_sets: DataFrame) -> DataFrame:
    """Extend each itemset by one item from ``rest``.

    Only items more frequent than the added one remain in ``rest``, which keeps it short for best sellers.
    """
    exploded = order_sets.withColumn("rest", sort_array("rest")).select(
        "*", posexplode("rest").alias("place", "added")
    )
    remaining_items = F.slice("rest", lit(1), col("place")).alias("rest")
    return exploded.where(col("place") > 0).select(
        array_append("items", col("added")).alias("items"), remaining_items
    )
