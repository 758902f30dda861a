"""Historical analysis of station overloads: timing, duration and sensitivity to the alert threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lag,
    lit,
    sequence,
    try_divide,
)

from ticketrail.errors import require_positive
from ticketrail.functions.numbers import floor_divide
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.windows import OVERLOAD_THRESHOLD, WINDOW_SIZE, assign_windows
from ticketrail.sources.scratch import checkpoint

_LINE_COLUMNS = ["event_id", "restaurant_id", "kitchen_station", "event_time"]
_WINDOWS_PER_BLOCK = 64


def detect_sliding_window_alerts(
    lines: DataFrame,
    window_size: int = WINDOW_SIZE,
    threshold: int = OVERLOAD_THRESHOLD,
) -> DataFrame:
    """Return the lines whose station had at least ``threshold`` of the restaurant's last ``window_size`` lines.

    Each restaurant's lines are partitioned into blocks. The trailing lines of a block are replicated into
    the next block so that windows spanning the boundary are complete.
    """
    require_positive(window_size=window_size)
    position = col("position")
    block_size = window_size * _WINDOWS_PER_BLOCK
    primary_block = floor_divide(position, block_size)
    blocks = with_row_number(
        lines.select(_LINE_COLUMNS), ["event_id"], ["restaurant_id"]
    ).withColumn(
        "block",
        explode(
            sequence(
                primary_block, floor_divide(position + window_size - 1, block_size)
            )
        ),
    )
    block_window = Window.partitionBy("restaurant_id", "block").orderBy(position)
    station_window = Window.partitionBy(
        "restaurant_id", "block", "kitchen_station"
    ).orderBy(position)
    first_event_id = coalesce(
        lag("event_id", window_size - 1).over(block_window),
        first("event_id").over(block_window),
    )
    return (
        blocks.withColumn("window_first_event_id", first_event_id)
        .withColumn(
            "station_count",
            count("*").over(station_window.rangeBetween(1 - window_size, 0)),
        )
        .where((col("block") == primary_block) & (col("station_count") >= threshold))
        .select(*_LINE_COLUMNS, "station_count", "window_first_event_id")
    )


def _count_station_lines_per_window(lines: DataFrame, window_size: int) -> DataFrame:
    """Return the line count and event time range per restaurant, window and station."""
    windowed_lines = assign_windows(
        lines.select(_LINE_COLUMNS), window_size, ["restaurant_id"]
    )
    return windowed_lines.groupBy(
        "restaurant_id", "window_number", "kitchen_station"
    ).agg(
        count("*").alias("lines"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
    )


def overload_episodes(
    lines: DataFrame,
    window_size: int = WINDOW_SIZE,
    threshold: int = OVERLOAD_THRESHOLD,
) -> DataFrame:
    """Group consecutive alerting windows into episodes for each restaurant and station."""
    station_keys = ["restaurant_id", "kitchen_station"]
    alerts = checkpoint(
        _count_station_lines_per_window(lines, window_size).where(
            col("lines") >= threshold
        )
    )
    # Gaps and islands: window number minus row number is constant across consecutive windows.
    episode_key = col("window_number") - col("position")
    episodes = (
        with_row_number(alerts, ["window_number"], station_keys)
        .groupBy(*station_keys, episode_key.alias("run"))
        .agg(
            F.min("window_number").alias("first_window"),
            F.max("window_number").alias("last_window"),
            F.sum("lines").alias("station_lines"),
            F.max("lines").alias("peak_count"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
        )
    )
    return episodes.select(
        "restaurant_id",
        "first_window",
        "last_window",
        "kitchen_station",
        "station_lines",
        "peak_count",
        "start_time",
        "end_time",
    )


def threshold_sweep(lines: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Count the windows and restaurants that would have alerted at each threshold from 1 to ``window_size``."""
    by_restaurant = (
        _count_station_lines_per_window(lines, window_size)
        .groupBy("restaurant_id", "window_number")
        .agg(F.max("lines").alias("threshold"))
        .groupBy("restaurant_id", "threshold")
        .agg(count("*").alias("windows"))
        .withColumn(
            "is_peak",
            col("threshold")
            == F.max("threshold").over(Window.partitionBy("restaurant_id")),
        )
    )
    histogram = by_restaurant.groupBy("threshold").agg(
        F.sum("windows").alias("windows"), count_if("is_peak").alias("restaurants")
    )
    thresholds = lines.sparkSession.range(1, window_size + 1, numPartitions=1).toDF(
        "threshold"
    )

    # Unpartitioned windows are safe here because they only cover the ``window_size`` histogram rows.
    at_or_above = Window.orderBy(desc("threshold"))
    all_thresholds = at_or_above.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alert_windows = F.sum("windows").over(at_or_above)
    return (
        thresholds.join(histogram, "threshold", "left")
        .fillna(0)
        .select(
            col("threshold").cast("int"),
            alert_windows.alias("alert_windows"),
            F.sum("restaurants").over(at_or_above).alias("alert_restaurants"),
            coalesce(
                try_divide(alert_windows, F.sum("windows").over(all_thresholds)),
                lit(0.0),
            ).alias("alert_share"),
        )
    )
