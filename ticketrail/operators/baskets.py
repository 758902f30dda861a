"""Market basket analysis: find pairs of items that are frequently ordered together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from ticketrail.errors import require_positive
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import shuffle_partitions
from ticketrail.operators.ranking import descending, top_n_per_group
from ticketrail.operators.sales import ORDER
from ticketrail.sources.scratch import checkpoint, stage_to_parquet

MAX_BASKET_SIZE = 64

_MASK_BITS = 64


def get_distinct_order_items(lines: DataFrame) -> DataFrame:
    """Return one row per distinct item name in each order."""
    return stage_to_parquet(
        lines.select(*ORDER, "item_name")
        .dropna(subset=["order_id", "item_name"])
        .distinct(),
        "contents",
    )


def frequent_items(order_items: DataFrame, min_orders: int) -> DataFrame:
    """Return the item names in at least ``min_orders`` orders, with an ``orders`` count and a numeric ``item`` ID.

    An itemset is never more frequent than its items, so only these can be part of a frequent itemset. Rarer
    items get higher IDs.
    """
    counts = (
        order_items.groupBy("item_name")
        .agg(count("*").alias("orders"))
        .where(col("orders") >= min_orders)
    )
    # Staging makes the generated IDs stable and gives Spark the size statistics to decide whether to broadcast.
    return stage_to_parquet(
        counts.orderBy(desc("orders")).withColumn(
            "item", monotonically_increasing_id()
        ),
        "frequent-items",
    )


def find_item_pairs(
    lines: DataFrame, min_orders: int = 5, max_basket_size: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    require_positive(min_orders=min_orders, max_basket=max_basket_size)
    order_items = get_distinct_order_items(lines)
    basket_sizes = order_sizes(order_items)
    item_a = least("low_item", "high_item")
    item_b = greatest("low_item", "high_item")
    return count_frequent_pairs(
        order_items,
        frequent_items(order_items, min_orders),
        basket_sizes,
        min_orders,
        max_basket_size,
    ).select(
        item_a["item_name"].alias("item_a"),
        item_b["item_name"].alias("item_b"),
        "pair_orders",
        item_a["orders"].alias("orders_a"),
        item_b["orders"].alias("orders_b"),
        (
            col("pair_orders")
            * float(basket_sizes.count())
            / (item_a["orders"].cast("double") * item_b["orders"])
        ).alias("lift"),
    )


def order_sizes(order_items: DataFrame) -> DataFrame:
    """Count the distinct items in each order."""
    return stage_to_parquet(
        order_items.groupBy(ORDER).agg(count("*").alias("size")), "order-sizes"
    )


def count_frequent_pairs(
    order_items: DataFrame,
    items: DataFrame,
    basket_sizes: DataFrame,
    min_orders: int,
    max_basket_size: int,
) -> DataFrame:
    """Return the item ID pairs (``low``, ``high``) whose ``pair_orders`` count is at least ``min_orders``.

    Counts are exact for orders of any size. Three optimisations avoid or distribute pair generation for
    very large orders:

    - Infrequent items are pruned first.
    - Up to ``min_orders - 1`` of the largest orders skip pair generation. They cannot make a pair frequent
      on their own, so they only add to pairs found elsewhere, via a per-item bitmask with one bit per order.
    - Any other order with more than ``max_basket_size`` items is split into chunks distributed across tasks.
    """
    basket_items = lookup_join(order_items, items, ["item_name"], "inner").select(
        *ORDER, "item"
    )
    is_large = col("size") > max_basket_size
    if not basket_sizes.where(is_large).isEmpty():
        large_orders = stage_to_parquet(basket_sizes.where(is_large), "large-orders")
        large_order_items = checkpoint(
            lookup_join(basket_items, large_orders, ORDER, "inner")
        )
        bitmask_orders = top_n_per_group(
            large_orders, [descending("size"), *ORDER], _MASK_BITS
        ).where(col("position") < min_orders)
        bitmask = bit_or(expr("shiftleft(1L, position - 1)")).alias("mask")
        items = items.join(
            large_order_items.join(bitmask_orders, ORDER).groupBy("item").agg(bitmask),
            "item",
            "left",
        ).fillna({"mask": 0})
        cooccurrences = _pair_within_baskets(
            _collect_baskets(
                lookup_join(basket_items, large_orders, ORDER, "left_anti")
            )
        ).union(
            _pair_chunked_baskets(
                large_order_items.join(bitmask_orders, ORDER, "left_anti"),
                max_basket_size,
            )
        )
    else:
        items = items.withColumn("mask", lit(0))
        cooccurrences = _pair_within_baskets(_collect_baskets(basket_items))

    # Co-occurrences are aggregated map-side, so only the partial counts are shuffled.
    pair_counts = (
        cooccurrences.withColumn("other", explode("partners"))
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(count("*").alias("meetings"))
    )
    item_details = items.select("item", struct("item_name", "orders", "mask"))
    pairs = pair_counts.join(item_details.toDF("low", "low_item"), "low").join(
        item_details.toDF("high", "high_item"), "high"
    )
    pair_orders = col("meetings") + bit_count(
        col("low_item.mask").bitwiseAND(col("high_item.mask"))
    )
    return pairs.withColumn("pair_orders", pair_orders).where(pair_orders >= min_orders)


def _collect_baskets(basket_items: DataFrame, *chunk_keys: Column) -> DataFrame:
    return basket_items.groupBy(*ORDER, *chunk_keys).agg(
        collect_list("item").alias("items")
    )


def _pair_within_baskets(baskets: DataFrame) -> DataFrame:
    """Return each basket item as ``one``, with the items that precede it as ``partners``."""
    exploded = baskets.select("items", posexplode("items").alias("place", "one"))
    return exploded.select(
        "one", F.slice("items", lit(1), col("place")).alias("partners")
    )


def _pair_chunked_baskets(basket_items: DataFrame, max_basket_size: int) -> DataFrame:
    """Split large orders into chunks, then pair items within each chunk and, via a self-join, across chunks."""
    chunks = _collect_baskets(
        basket_items,
        pmod(xxhash64("item"), ceil(col("size") / max_basket_size)).alias("piece"),
    )
    replicated_chunks = chunks.where(col("piece") > 0).select(
        *ORDER,
        explode(sequence(lit(0), col("piece") - 1)).alias("piece"),
        col("items").alias("partners")
    )
    chunk_pairs = replicated_chunks.repartition(
        shuffle_partitions(basket_items), *ORDER, "piece"
    ).join(chunks, [*ORDER, "piece"])
    return _pair_within_baskets(chunks).union(
        chunk_pairs.select(explode("items").alias("one"), "partners")
    )
