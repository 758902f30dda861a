"""Approximate and model-based queries, validated by error metrics rather than exact equality."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.models import demand, load_shapes, overload_risk, routing
from ticketrail.operators import estimates, events
from ticketrail.operators.partitioning import spread
from ticketrail.sources.catalog import load


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and item counts, per restaurant and overall."""
    return estimates.estimate_distinct_counts(load(spark, data_dir, "order_items"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per restaurant."""
    return estimates.order_value_quantiles(load(spark, data_dir, "order_items"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from order time to stream arrival, per shard and day."""
    decoded_df = events.decode_events(
        spread(load(spark, data_dir, "stream_records"), "sequence_number")
    )
    return estimates.delivery_lag(decoded_df.where(events.is_event()))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's daily line count forecast on the latest week, training on the preceding weeks."""
    return demand.backtest(load(spark, data_dir, "order_items"))


def next_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's line counts for the seven days after the history ends, for staff scheduling."""
    return demand.forecast(load(spark, data_dir, "order_items"))


def learned_station_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on item names and return the predicted and recorded station for each name."""
    return routing.evaluate_routing(load(spark, data_dir, "order_items"))


def restaurant_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurants into four clusters by daily load profile so they can share staffing plans and thresholds."""
    return load_shapes.cluster_restaurants(load(spark, data_dir, "order_items"))


def overload_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed window, predict the risk of a station overload in the next window."""
    return overload_risk.predict_overload_risk(
        load(spark, data_dir, "order_items"), load(spark, data_dir, "order_events")
    )
