"""Speed layer: aggregate order lines into count-based windows, each with its top station and an overload alert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from ticketrail import schemas
from ticketrail.errors import require_positive
from ticketrail.functions.numbers import floor_divide
from ticketrail.operators.ordering import with_row_number
from ticketrail.operators.partitioning import grouping_partition_count
from ticketrail.operators.ranking import descending, get_id_stats, latest_lines
from ticketrail.operators.reports import line_totals, summed_totals

# Speed layer defaults: the number of recent lines to include, the number of lines per window, and the
# per-station line count at which a window raises an alert.
RECENT_LINES = 500
WINDOW_SIZE = 50
OVERLOAD_THRESHOLD = 40

UNKNOWN_LABEL = "Unknown"

WINDOW_INPUT_COLUMNS = [
    "event_id",
    "kitchen_station",
    "item_name",
    "quantity",
    "order_item_value",
]

PARTIAL_AGGREGATES_SCHEMA = schemas.concat_schemas(
    schemas.build_schema(is_station=BooleanType(), label=schemas.TEXT),
    schemas.LINE_TOTALS,
    schemas.build_schema(first_event_id=schemas.LONG),
)


def position_to_window(position: Column, size: int, start_position: int = 1) -> Column:
    """Return the number of the ``size``-row window containing ``position``; window 1 begins at ``start_position``."""
    require_positive(window_size=size)
    return floor_divide(position - start_position, size) + 1


def assign_windows(
    lines: DataFrame, size: int = WINDOW_SIZE, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``window_number`` to every line, ordered by event ID within each group.

    Freshly prepared data has contiguous IDs, in which case positions are derived from them without a sort.
    """
    window_number = position_to_window(col("position"), size)
    if not keys:
        min_id, max_id, row_count = get_id_stats(lines)
        if row_count and max_id - min_id + 1 == row_count:
            return lines.withColumn(
                "position", col("event_id") - min_id + 1
            ).withColumn("window_number", window_number)
    return with_row_number(lines, ["event_id"], keys).withColumn(
        "window_number", window_number
    )


def compute_partial_aggregates(
    lines: DataFrame, window_keys: Sequence[str]
) -> DataFrame:
    """For each window, compute line count, quantity and value per station, and line count per item.

    Partial aggregates are mergeable, so a window of any size can be computed incrementally: across tasks,
    across micro-batches, or across the steps of a sliding window.
    """
    is_station = col("is_station")
    label = when(is_station, col("kitchen_station")).otherwise(col("item_name"))
    return (
        lines.withColumn("is_station", explode(lit([True, False])))
        .withColumns(
            {
                col_name: when(is_station, col(col_name))
                for col_name in ("quantity", "order_item_value")
            }
        )
        .groupBy(*window_keys, is_station, label.alias("label"))
        .agg(*line_totals(), F.min("event_id").alias("first_event_id"))
    )


def merge_tallies(
    partial_aggregates: DataFrame, window_keys: Sequence[str]
) -> DataFrame:
    """Merge the partial aggregates of each window."""
    first_event_id = F.min("first_event_id").alias("first_event_id")
    return partial_aggregates.groupBy(*window_keys, "is_station", "label").agg(
        *summed_totals(), first_event_id
    )


def summarise(
    partial_aggregates: DataFrame,
    window_keys: Sequence[str],
    threshold: int = OVERLOAD_THRESHOLD,
) -> DataFrame:
    """Return one row per window with its totals, top station and item by line count, and overload alert.

    Ties are broken by earliest occurrence. If all stations or all items in a window are null, the
    corresponding top entry is ``Unknown`` with a count of 0.
    """
    is_station = col("is_station")
    rank_key = struct("order_count", descending("first_event_id"), "label")
    has_label = col("label").isNotNull()
    total_cols = schemas.LINE_TOTALS.names
    window_stats = partial_aggregates.groupBy(*window_keys).agg(
        *[
            coalesce(F.sum(when(is_station, col(col_name))), lit(0)).alias(col_name)
            for col_name in total_cols
        ],
        F.max(when(has_label & is_station, rank_key)).alias("station"),
        F.max(when(has_label & ~is_station, rank_key)).alias("item"),
    )
    top_station_count = coalesce("station.order_count", lit(0))
    return window_stats.select(
        *window_keys,
        *total_cols,
        coalesce("station.label", lit(UNKNOWN_LABEL)).alias("top_kitchen_station"),
        top_station_count.alias("top_station_count"),
        coalesce("item.label", lit(UNKNOWN_LABEL)).alias("top_food_item"),
        coalesce("item.order_count", lit(0)).alias("top_item_count"),
        when(top_station_count >= threshold, "YES")
        .otherwise("NO")
        .alias("overload_alert"),
    )


def build_speed_view(
    lines: DataFrame,
    limit: int = RECENT_LINES,
    size: int = WINDOW_SIZE,
    threshold: int = OVERLOAD_THRESHOLD,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each group's latest ``limit`` lines in windows of ``size``; any partial window has the newest lines."""
    window_number = position_to_window(col("position"), size)
    recent_lines = latest_lines(
        lines.select(*keys, *WINDOW_INPUT_COLUMNS), limit, keys
    ).withColumn("window_number", window_number)
    window_keys = [*keys, "window_number"]
    return summarise(
        compute_partial_aggregates(recent_lines, window_keys), window_keys, threshold
    )


def history_windows(
    lines: DataFrame, size: int = WINDOW_SIZE, threshold: int = OVERLOAD_THRESHOLD
) -> DataFrame:
    """Aggregate the full history in tumbling windows of ``size`` lines."""
    window_keys = ["window_number"]
    # A window has at most ``size`` lines, so both aggregations can share one shuffle by window without risking skew.
    windowed_lines = assign_windows(
        lines.select(WINDOW_INPUT_COLUMNS), size
    ).repartition(grouping_partition_count(lines), *window_keys)
    return summarise(
        compute_partial_aggregates(windowed_lines, window_keys), window_keys, threshold
    )


def summarize_run(speed_view: DataFrame) -> DataFrame:
    """Return one row with a speed view's total windows, lines, value and alerts, or zeros if it is empty."""
    return speed_view.agg(
        count("*").alias("total_windows"),
        coalesce(F.sum("order_count"), lit(0)).alias("total_records"),
        coalesce(F.sum("total_value"), lit(0)).alias("total_value"),
        count_if(col("overload_alert") == "YES").alias("alerts_raised"),
    )
