"""Streaming queries on the live feed, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.plans.output import cast_totals_to_double
from ticketrail.sources.catalog import load, load_stream
from ticketrail.sources.scratch import scratch_folder
from ticketrail.streaming.alerts import OverloadAlerts
from ticketrail.streaming.corrections import WindowCorrections
from ticketrail.streaming.job import StreamJob
from ticketrail.streaming.layers import LiveLayers
from ticketrail.streaming.lines import PreparedLines
from ticketrail.streaming.queues import OrderQueues
from ticketrail.streaming.sessions import RushSessions
from ticketrail.streaming.totals import (
    KitchenWorkload,
    LoadAgainstHistory,
    OrderCompletion,
    PopularItems,
)
from ticketrail.streaming.windows import CountWindows, LiveServingView, TimeWindows


def _run_stream_job(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, **settings: object
) -> DataFrame:
    job = job_type(spark, scratch_folder(spark, job_type.__name__), **settings)
    return cast_totals_to_double(
        job.catch_up(load_stream(spark, data_dir, job.source_table))
    )


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into speed layer windows of 50 event IDs, regardless of arrival order."""
    return _run_stream_job(CountWindows, spark, data_dir)


def stream_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed layer metrics and alerts over one-minute tumbling event-time windows."""
    return _run_stream_job(TimeWindows, spark, data_dir)


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed layer metrics and alerts over one-minute event-time windows that slide every five seconds."""
    return _run_stream_job(TimeWindows, spark, data_dir, slide_seconds=5)


def stream_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's historical load and its status based on the feed's latest ten windows."""
    return _run_stream_job(
        LiveServingView, spark, data_dir, history=load(spark, data_dir, "order_items")
    )


def stream_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's totals, alerts and status from the raw stream alone."""
    return _run_stream_job(LiveLayers, spark, data_dir)


def stream_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each one-minute window as finalized ten minutes after its end, with totals for late-arriving events."""
    job = WindowCorrections(spark, scratch_folder(spark, "corrections"))
    return cast_totals_to_double(job.replay(load(spark, data_dir, "stream_records")))


def stream_order_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's backlog of order lines and remaining work per 15-minute interval."""
    return _run_stream_job(OrderQueues, spark, data_dir)


def stream_kitchen_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of order lines, quantity and value per restaurant and station."""
    return _run_stream_job(KitchenWorkload, spark, data_dir)


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per 15-minute tumbling window in which a restaurant's station receives at least 40 lines."""
    return _run_stream_job(OverloadAlerts, spark, data_dir)


def stream_load_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's live hourly load with its historical average for the same weekday and hour."""
    return _run_stream_job(
        LoadAgainstHistory,
        spark,
        data_dir,
        history=load(spark, data_dir, "order_items"),
    )


def stream_rush_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each restaurant's orders, starting a new session after a gap of more than 15 minutes."""
    return _run_stream_job(RushSessions, spark, data_dir)


def stream_order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into orders and flag orders that are still missing lines."""
    return _run_stream_job(OrderCompletion, spark, data_dir)


def stream_prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw order lines, backfill their prices and assign stations as they arrive."""
    return _run_stream_job(
        PreparedLines, spark, data_dir, price_lists=load(spark, data_dir, "price_lists")
    )


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 1% of a station's streamed lines, with a count error within 0.25% of its total."""
    return _run_stream_job(PopularItems, spark, data_dir)
