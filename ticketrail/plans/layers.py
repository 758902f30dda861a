"""Batch, speed and serving layer queries that compare current and historical station load."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.jobs import archive, layers, publish_zones
from ticketrail.jobs.support import run_concurrently
from ticketrail.operators import reports, serving, windows
from ticketrail.plans.output import cast_totals_to_double
from ticketrail.sources import zones
from ticketrail.sources.catalog import load
from ticketrail.sources.scratch import scratch_folder

_PER_RESTAURANT = ["restaurant_id"]


def batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five ranked batch reports: restaurants, hours, popular items, revenue and stations."""
    report_dfs = layers.run_batch_layer(
        load(spark, data_dir, "order_items"), scratch_folder(spark, "batch")
    )
    return cast_totals_to_double(reports.stack_reports(report_dfs))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order history: row count, exact distinct order and item counts, and time range."""
    return reports.dataset_profile(load(spark, data_dir, "order_items"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants and stations by their historical order line count."""
    return reports.value_frequencies(load(spark, data_dir, "order_items"))


def speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest 500 order lines into 50-line windows with top station, top item and overload alert."""
    output_dir = scratch_folder(spark, "speed")
    layers.run_speed_layer(load(spark, data_dir, "order_items"), output_dir)
    return cast_totals_to_double(zones.SPEED_VIEW.read(spark, output_dir))


def speed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window count, line count, total value and alert count for one speed layer run."""
    return cast_totals_to_double(
        windows.summarize_run(
            windows.build_speed_view(load(spark, data_dir, "order_items"))
        )
    )


def history_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed layer's 50-line windows and alerts over the full order history."""
    return cast_totals_to_double(
        windows.history_windows(load(spark, data_dir, "order_items"))
    )


def restaurant_speed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a speed view for each restaurant from its latest 500 order lines."""
    return cast_totals_to_double(
        windows.build_speed_view(
            load(spark, data_dir, "order_items"), keys=_PER_RESTAURANT
        )
    )


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored batch and speed results into each station's historical load, recent load and status."""
    lines_df = load(spark, data_dir, "order_items")
    output_dir = scratch_folder(spark, "serving")
    run_concurrently(
        spark,
        lambda: zones.KITCHEN_WORKLOAD.write(
            reports.kitchen_workload(lines_df), output_dir
        ),
        lambda: zones.SPEED_VIEW.write(windows.build_speed_view(lines_df), output_dir),
    )
    return cast_totals_to_double(layers.run_serving_layer(spark, output_dir))


def workload_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by current workload status: normal, busy or overloaded."""
    lines_df = load(spark, data_dir, "order_items")
    return serving.status_counts(
        serving.serving_view(
            reports.kitchen_workload(lines_df), windows.build_speed_view(lines_df)
        )
    )


def restaurant_serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serving view for each restaurant, comparing stations within that restaurant."""
    lines_df = load(spark, data_dir, "order_items")
    workload_df = reports.kitchen_workload(lines_df, _PER_RESTAURANT)
    speed_df = windows.build_speed_view(lines_df, keys=_PER_RESTAURANT)
    return cast_totals_to_double(
        serving.serving_view(workload_df, speed_df, keys=_PER_RESTAURANT)
    )


def recent_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's actual share of its restaurant's latest lines, even if it ranks first in no window."""
    return serving.recent_station_load(load(spark, data_dir, "order_items"))


def daily_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each station's serving view status as of the end of each day."""
    count_columns = [
        "historical_order_count",
        "recent_order_count",
        "windows_as_top_station",
    ]
    daily_status_df = serving.daily_status(load(spark, data_dir, "order_items"))
    return daily_status_df.select(
        "order_date", "kitchen_station", *count_columns, "workload_status"
    )


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation and all layers end to end on the raw CSV files and return the serving view."""
    serving_df = layers.run_all_layers(
        load(spark, data_dir, "source_files"), scratch_folder(spark, "all-layers")
    )
    return cast_totals_to_double(serving_df)


def serve_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers from the raw event archive alone and return the serving view."""
    serving_df = archive.serve_from_archive(
        load(spark, data_dir, "archive_lines"), scratch_folder(spark, "from-archive")
    )
    return cast_totals_to_double(serving_df)


def publish_result_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history and all layer results to their storage zones and return the manifest."""
    tables = publish_zones.compute_result_tables(load(spark, data_dir, "order_items"))
    return publish_zones.publish_zones(spark, tables, scratch_folder(spark, "zones"))
