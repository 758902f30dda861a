"""Kitchen load queries over the full history: overloads, peaks, queue wait times and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.operators import alerts, station_load
from ticketrail.sources.catalog import load


def sliding_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where a station had at least 40 of a restaurant's last 50 lines, which tumbling windows can miss."""
    return alerts.detect_sliding_window_alerts(load(spark, data_dir, "order_items"))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive windows in which a restaurant's station was overloaded."""
    return alerts.overload_episodes(load(spark, data_dir, "order_items"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and restaurants that would have alerted at each threshold, for threshold tuning."""
    return alerts.threshold_sweep(load(spark, data_dir, "order_items"))


def station_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, p90 and maximum load by restaurant, station, weekday and hour, for staff planning."""
    return station_load.hourly_baseline(load(spark, data_dir, "order_items"))


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 15-minute window for each restaurant and station."""
    return station_load.peak_load(load(spark, data_dir, "order_items"))


def station_queue_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily queue wait times per station, assuming a service time of one minute per unit."""
    return station_load.daily_queue_wait(load(spark, data_dir, "order_items"))


def order_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stations that delay orders by finishing last, to show where extra staff would help most."""
    return station_load.order_bottlenecks(load(spark, data_dir, "order_items"))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a station's load was anomalously high or low for the weekday."""
    return station_load.detect_anomalous_days(load(spark, data_dir, "order_items"))
