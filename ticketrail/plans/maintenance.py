"""Queries that update and validate the stored order history, workload and prices."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.jobs import daily_workload, maintenance
from ticketrail.operators import exports, history
from ticketrail.operators.partitioning import spread
from ticketrail.plans.output import cast_totals_to_double
from ticketrail.sources.catalog import load
from ticketrail.sources.scratch import scratch_folder


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders from a raw batch and return the updated history, preserving existing event IDs."""
    history_table = maintenance.get_or_create_history(
        spark, scratch_folder(spark, "append"), load(spark, data_dir, "order_items")
    )
    raw_lines_df = load(spark, data_dir, "raw_order_lines")
    price_lists_df = load(spark, data_dir, "price_lists")
    return maintenance.append_new_orders(
        raw_lines_df, price_lists_df, history_table
    ).history


def upsert_events_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed events and return the updated history."""
    history_df = load(spark, data_dir, "order_items")
    events_df = load(spark, data_dir, "order_events")
    return maintenance.upsert_events(
        history_df, events_df, scratch_folder(spark, "upsert")
    )


def refresh_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily workload from the feed without double-counting replayed events."""
    history_df = load(spark, data_dir, "order_items")
    events_df = load(spark, data_dir, "order_events")
    return cast_totals_to_double(
        daily_workload.refresh_daily_workload(
            history_df, events_df, scratch_folder(spark, "workload")
        )
    )


def merge_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming price files into the stored prices and return each price with its merge action."""
    stored_prices_df = load(spark, data_dir, "price_lists")
    incoming_prices_df = exports.read_price_lists(load(spark, data_dir, "source_files"))
    return maintenance.merge_price_lists(
        stored_prices_df, incoming_prices_df, scratch_folder(spark, "prices")
    )


def reclassify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify historical order lines with user-defined keyword rules and flag those whose station changes."""
    history_df = load(spark, data_dir, "order_items")
    rules_df = load(spark, data_dir, "station_rules")
    return maintenance.reclassify_stations(
        spread(history_df, "event_id"), rules_df, scratch_folder(spark, "reclassify")
    )


def fact_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history as CSV with a header row and read it back."""
    history_df = spread(load(spark, data_dir, "order_items"), "event_id")
    return maintenance.export_history_csv(history_df, scratch_folder(spark, "csv"))


def renumber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map history and feed event IDs to new consecutive IDs in event-time order."""
    return history.build_id_mapping(
        load(spark, data_dir, "order_items"), load(spark, data_dir, "order_events")
    )


def reconcile_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed events against the order history per restaurant and day."""
    return history.reconcile(
        load(spark, data_dir, "order_items"), load(spark, data_dir, "order_events")
    )


def lost_event_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event ID ranges missing from the feed so that they can be resent."""
    return history.find_id_gaps(load(spark, data_dir, "order_events"))


def fact_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that fail each of the eight data quality checks for prepared orders."""
    return history.audit(load(spark, data_dir, "order_items"))
