"""Serving layer: combine each kitchen station's historical and recent load and assign a workload status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ticketrail import schemas
from ticketrail.errors import InvalidInputError, require_columns
from ticketrail.operators.ranking import descending, top_n_per_group, latest_lines
from ticketrail.operators.reports import kitchen_workload
from ticketrail.operators.windows import (
    RECENT_LINES,
    WINDOW_SIZE,
    summarise,
    compute_partial_aggregates,
    position_to_window,
)
from ticketrail.sources.scratch import checkpoint

# Thresholds for the Busy and Overloaded statuses, as fractions of the busiest station's recent line count.
BUSY_SHARE = 0.3
OVERLOADED_SHARE = 0.6

SPEED_COLUMNS = [
    "window_number",
    "total_value",
    "top_kitchen_station",
    "top_station_count",
]

_DAYS_PER_MERGE = 4


def aggregate_top_station_load(
    speed_view: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate recent load for the serving view, using only the windows in which a station ranks first.

    The count covers only the station's own lines, but the value covers all lines in those windows. For
    each station's actual recent totals, see :func:`recent_station_load`.
    """
    windows_with_station = speed_view.where(col("top_station_count") > 0)
    return windows_with_station.groupBy(
        *keys, col("top_kitchen_station").alias("kitchen_station")
    ).agg(
        F.sum("top_station_count").alias("recent_order_count"),
        F.sum("total_value").alias("recent_order_value"),
        count("window_number").alias("windows_as_top_station"),
    )


def validate_status_thresholds(busy_share: float, overloaded_share: float) -> None:
    """Raise ``InvalidInputError`` unless ``0 <= busy_share <= overloaded_share``."""
    if not 0 <= busy_share <= overloaded_share:
        raise InvalidInputError(
            f"the busy share ({busy_share}) must lie between 0 and the overloaded share ({overloaded_share})"
        )


def serving_view(
    workload: DataFrame,
    speed_view: DataFrame,
    busy_share: float = BUSY_SHARE,
    overloaded_share: float = OVERLOADED_SHARE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Merge the batch layer's station workload with the speed layer's windows.

    Returns one row per station in ``workload``; top stations with no history are ignored. Status is
    relative to the group's busiest station, so any recent load makes at least one station ``Overloaded``.
    """
    validate_status_thresholds(busy_share, overloaded_share)
    require_columns(
        ("the station workload", workload, [*keys, *schemas.KITCHEN_WORKLOAD.names]),
        ("the speed view", speed_view, [*keys, *SPEED_COLUMNS]),
    )

    station_totals = workload.join(
        aggregate_top_station_load(speed_view, keys), [*keys, "kitchen_station"], "left"
    ).select(
        *keys,
        "kitchen_station",
        col("order_count").alias("historical_order_count"),
        col("total_quantity").alias("historical_quantity"),
        col("total_value").alias("historical_order_value"),
        *[
            coalesce(col_name, lit(0)).alias(col_name)
            for col_name in (
                "recent_order_count",
                "recent_order_value",
                "windows_as_top_station",
            )
        ],
    )
    # Each window partition is small: one row per station in a kitchen.
    kitchen_window = Window.partitionBy(*keys)
    recent_count = col("recent_order_count")
    percentage = coalesce(
        bround(
            try_divide(recent_count * 100, F.sum(recent_count).over(kitchen_window)), 2
        ),
        lit(0.0),
    )
    share_of_peak = when(
        recent_count > 0,
        try_divide(recent_count, F.max(recent_count).over(kitchen_window)),
    )
    status = (
        when(share_of_peak >= overloaded_share, "Overloaded")
        .when(share_of_peak >= busy_share, "Busy")
        .otherwise("Normal")
    )
    return station_totals.withColumns(
        {"recent_workload_percentage": percentage, "workload_status": status}
    )


def busiest_first(view: DataFrame) -> DataFrame:
    """Sort a serving view by recent line count, then historical line count, both descending."""
    return view.orderBy(
        desc("recent_order_count"), desc("historical_order_count"), "kitchen_station"
    )


def status_counts(view: DataFrame) -> DataFrame:
    """Count stations by workload status, omitting statuses with no stations."""
    return view.groupBy("workload_status").agg(count("*").alias("stations"))


def recent_station_load(lines: DataFrame, limit: int = RECENT_LINES) -> DataFrame:
    """Compute each station's recent totals and its share of the restaurant's recent and historical lines."""
    station_keys = ["restaurant_id", "kitchen_station"]
    recent_lines = latest_lines(
        lines.select(*station_keys, "event_id", "quantity", "order_item_value"),
        limit,
        ["restaurant_id"],
    )
    historical_counts = lines.groupBy(station_keys).agg(count("*").alias("all_lines"))
    station_totals = historical_counts.join(
        kitchen_workload(recent_lines, ["restaurant_id"]), station_keys, "left"
    ).fillna(0)
    restaurant_window = Window.partitionBy("restaurant_id")
    return station_totals.select(
        *station_keys,
        col("order_count").alias("recent_order_count"),
        col("total_quantity").alias("recent_quantity"),
        col("total_value").cast("double").alias("recent_value"),
        (col("order_count") / F.sum("order_count").over(restaurant_window)).alias(
            "recent_share"
        ),
        (col("all_lines") / F.sum("all_lines").over(restaurant_window)).alias(
            "historical_share"
        ),
    )


def daily_status(
    lines: DataFrame, limit: int = RECENT_LINES, size: int = WINDOW_SIZE
) -> DataFrame:
    """Build a snapshot of the serving view as of the end of each ``order_date``."""
    # Downstream row counts are bounded by days times stations, or days times ``limit``.
    daily_workload = kitchen_workload(lines, ["order_date"])
    daily_workload = checkpoint(
        daily_workload.withColumn(
            "day", dense_rank().over(Window.orderBy("order_date"))
        )
    )
    day_lookup = daily_workload.select("order_date", "day").distinct()
    last_day = day_lookup.count()

    running_window = Window.partitionBy("kitchen_station").orderBy("day")
    forward_fill_end = lead("day", 1, last_day + 1).over(running_window) - 1
    cumulative_workload = daily_workload.select(
        "kitchen_station",
        *[
            F.sum(col_name).over(running_window).alias(col_name)
            for col_name in schemas.LINE_TOTALS.names
        ],
        sequence("day", forward_fill_end).alias("days"),
    ).withColumn("day", explode("days"))

    projected_lines = lines.select(
        "order_date", "event_id", "kitchen_station", "order_item_value"
    )
    latest_per_day = top_n_per_group(
        projected_lines, [descending("event_id")], limit, ["order_date"]
    ).join(day_lookup, "order_date")
    recent_lines = _accumulate_latest_lines(
        latest_per_day.drop("order_date", "position"), limit, last_day
    ).withColumns(
        {
            "window_number": position_to_window(col("position"), size),
            "item_name": lit(None),
            "quantity": lit(0),
        }
    )
    window_keys = ["day", "window_number"]
    view = serving_view(
        cumulative_workload,
        summarise(compute_partial_aggregates(recent_lines, window_keys), window_keys),
        keys=["day"],
    )
    return view.join(day_lookup, "day").select(
        "order_date", *schemas.SERVING_VIEW.names
    )


def _accumulate_latest_lines(
    latest_per_day: DataFrame, limit: int, last_day: int
) -> DataFrame:
    """For each day, return the latest ``limit`` lines across that day and all earlier days.

    Event IDs are not necessarily in date order, so any earlier day can contribute. Each pass of this prefix
    scan merges a few days' results, multiplying the span they cover and avoiding a quadratic self-join.
    """
    latest, span = latest_per_day, 1
    while True:
        last_target_day = least(
            col("day") + span * (_DAYS_PER_MERGE - 1), lit(last_day)
        )
        candidates = latest.drop("position").withColumn(
            "day", explode(sequence("day", last_target_day, lit(span)))
        )
        latest = latest_lines(candidates, limit, ["day"])
        span = span * _DAYS_PER_MERGE
        if span >= last_day:
            return latest
