"""Jobs that run the batch, speed and serving layers and write their results."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from ticketrail import schemas
from ticketrail.jobs.prepare import prepare_orders
from ticketrail.jobs.support import run_concurrently
from ticketrail.operators import serving, windows
from ticketrail.operators.reports import TOP_ITEMS, Report, batch_reports
from ticketrail.sources import zones
from ticketrail.sources.tables import read_table

log = logging.getLogger(__name__)


def build_report_tables(
    reports: dict[Report, DataFrame],
) -> dict[zones.ZoneTable, DataFrame]:
    """Sort each batch report by rank and rename its columns to match its output table's schema."""
    tables = {}
    for report, report_df in reports.items():
        table = zones.BATCH_REPORTS[report.name]
        tables[table] = report_df.orderBy(report.order()).toDF(*table.schema.names)
    return tables


def run_batch_layer(
    lines: DataFrame, root: str, top_items: int = TOP_ITEMS
) -> dict[Report, DataFrame]:
    """Overwrite the five batch reports under ``root`` and return their DataFrames."""
    reports = batch_reports(lines, top_items)
    write_tasks = [
        partial(table.write, report_df, root)
        for table, report_df in build_report_tables(reports).items()
    ]
    run_concurrently(lines.sparkSession, *write_tasks)
    log.info("%d batch reports written below %s", len(reports), root)
    return reports


def run_speed_layer(
    lines: DataFrame,
    root: str,
    limit: int = windows.RECENT_LINES,
    size: int = windows.WINDOW_SIZE,
    threshold: int = windows.OVERLOAD_THRESHOLD,
) -> Row:
    """Overwrite the speed view under ``root`` and return its window, record, value and alert totals."""
    zones.SPEED_VIEW.write(
        windows.build_speed_view(lines, limit, size, threshold).orderBy(
            "window_number"
        ),
        root,
    )
    summary = windows.summarize_run(
        zones.SPEED_VIEW.read(lines.sparkSession, root)
    ).first()
    log.info(
        "speed layer: %d windows, %d records, total value %s, %d alerts raised",
        *summary
    )
    return summary


def run_serving_layer(
    spark: SparkSession,
    root: str,
    workload_path: str | None = None,
    speed_path: str | None = None,
    busy_threshold: float = serving.BUSY_SHARE,
    overloaded_threshold: float = serving.OVERLOADED_SHARE,
) -> DataFrame:
    """Rebuild the serving view under ``root`` using only stored results, and return it.

    The station workload and speed view are read from their zones unless explicit paths are given.
    """
    workload_path = workload_path or zones.KITCHEN_WORKLOAD.location(root)
    speed_path = speed_path or zones.SPEED_VIEW.location(root)
    read_input = partial(
        read_table, spark, allow_absent_columns=True, keep_empty_text=True
    )
    workload_df = read_input(
        workload_path, schemas.KITCHEN_WORKLOAD, "the station workload"
    )
    speed_df = read_input(speed_path, schemas.SPEED_VIEW, "the speed view")
    zones.SERVING_VIEW.write(
        serving.busiest_first(
            serving.serving_view(
                workload_df, speed_df, busy_threshold, overloaded_threshold
            )
        ),
        root,
    )

    serving_df = zones.SERVING_VIEW.read(spark, root)
    log.info(
        "stations per status: %s", dict(serving.status_counts(serving_df).collect())
    )
    return serving_df


def run_layers(lines: DataFrame, root: str) -> DataFrame:
    """Run the batch and speed layers on one snapshot and, if both succeed, return the new serving view."""
    spark = lines.sparkSession
    run_concurrently(
        spark,
        partial(run_batch_layer, lines, root),
        partial(run_speed_layer, lines, root),
    )
    return run_serving_layer(spark, root)


def run_all_layers(
    source_files_df: DataFrame,
    root: str,
    strict: bool = False,
    one_price_per_item: bool = False,
) -> DataFrame:
    """Run the pipeline from raw exports to the serving view. Every table is fully overwritten, so reruns are safe."""
    return run_layers(
        prepare_orders(source_files_df, root, strict, one_price_per_item).orders, root
    )
