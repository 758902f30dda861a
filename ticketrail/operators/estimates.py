"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ticketrail.functions.clock import seconds_between
from ticketrail.sources.scratch import checkpoint

# 2^14 HyperLogLog registers give a 0.8% standard error, keeping errors under 8% even across millions of restaurants.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct order and item counts, per restaurant and overall.

    The overall row has a null ``restaurant_id``. It merges the per-restaurant sketches, so the input is scanned once.
    """
    source_columns = {"approx_orders": "order_id", "approx_items": "item_name"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
        )

    sketches = [
        build_sketch(column).alias(name) for name, column in source_columns.items()
    ]
    by_restaurant = checkpoint(
        lines.groupBy("restaurant_id").agg(count("*").alias("total_rows"), *sketches)
    )
    merged_sketches = [hll_union_agg(name).alias(name) for name in source_columns]
    overall = by_restaurant.agg(
        coalesce(F.sum("total_rows"), lit(0)).alias("total_rows"), *merged_sketches
    )
    combined = by_restaurant.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in source_columns}
    )


def _quantiles(column: str, probabilities: dict[str, float]) -> list[Column]:
    """Return named approximate quantiles of a column, all computed from a single sketch."""
    estimates = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order values per restaurant."""
    orders = (
        lines.where(col("order_id").isNotNull())
        .groupBy("restaurant_id", "order_id")
        .agg(F.sum("order_item_value").cast("double").alias("value"))
    )
    return orders.groupBy("restaurant_id").agg(
        count("*").alias("unique_orders"),
        *_quantiles("value", {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}),
    )


def delivery_lag(event_records: DataFrame) -> DataFrame:
    """Summarise the lag in seconds from event time to stream arrival, per shard and arrival date."""
    lags = event_records.withColumn(
        "lag", seconds_between(col("event_time"), col("arrival_time")).cast("double")
    )
    return lags.groupBy(
        "shard_id", col("arrival_time").cast("date").alias("arrival_date")
    ).agg(
        count("*").alias("event_count"),
        *_quantiles("lag", {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}),
        F.max("lag").alias("max_lag"),
    )
