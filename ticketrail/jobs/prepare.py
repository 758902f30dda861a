"""Build the prepared order history from the restaurants' raw CSV exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ticketrail.errors import InvalidInputError
from ticketrail.jobs.support import observe_metrics, run_concurrently
from ticketrail.operators import cleaning, exports, pricing
from ticketrail.operators.preparation import enrich_lines, assign_event_ids
from ticketrail.operators.reports import dataset_profile
from ticketrail.sources import files, zones
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import read_csv, write_csv

log = logging.getLogger(__name__)

REJECTED_FILES = "reports/rejected_files"
DROPPED_LINES = "reports/dropped_lines"
LOADED_FILES = "reports/loaded_files"

_SOURCE_RECORD_KEYS = ["file_id", "record_number"]
# The source record keys only break ties between otherwise identical lines, so they can be split across partitions.
_TIEBREAK_COLUMNS = [
    "item_name",
    "quantity",
    "product_price",
    "total_products",
    *_SOURCE_RECORD_KEYS,
]
_MAX_FILES_IN_ERROR_MESSAGE = 20


@dataclass(frozen=True)
class PreparationResult:
    """The stored history, data quality counts, dataset profile and per-file load report."""

    orders: DataFrame
    rejected_files: int
    dropped_lines: int
    profile: Row
    files: DataFrame
    lines_without_value: int


def report_rejected_files(
    source_files_df: DataFrame, root: str, strict: bool = False
) -> int:
    """Write a report of files with missing or ambiguous columns and return their count.

    With ``strict``, a rejected order file raises an error. A rejected price file never does, since it only
    leaves some prices unfilled.
    """
    report_path = files.join(root, REJECTED_FILES)
    is_order_file = col("kind") == "orders"
    rejected_df = (
        exports.check_headers(source_files_df).where(~col("accepted")).drop("accepted")
    )
    report_df, metrics = observe_metrics(
        rejected_df, files=count("*"), order_files=count_if(is_order_file)
    )
    write_csv(report_df, report_path)
    if strict and (order_file_count := metrics.get["order_files"]):
        reasons = [
            f"file {file.file_id} of {file.restaurant_id}: "
            f"missing [{file.missing_columns}], ambiguous [{file.ambiguous_columns}]"
            for file in rejected_df.where(is_order_file).take(
                _MAX_FILES_IN_ERROR_MESSAGE
            )
        ]
        raise InvalidInputError(
            "\n".join(
                [
                    f"{order_file_count} order files rejected, all listed in {report_path}",
                    *reasons,
                ]
            )
        )
    log.info(
        "%d files rejected for their header, listed in %s",
        metrics.get["files"],
        report_path,
    )
    return metrics.get["files"]


def report_dropped_lines(dropped_counts_df: DataFrame, root: str) -> int:
    """Write per-restaurant counts of lines dropped for an invalid date, and return the total."""
    report_path = files.join(root, DROPPED_LINES)
    report_df, metrics = observe_metrics(
        dropped_counts_df, lines=F.sum("dropped_lines")
    )
    write_csv(report_df, report_path)
    log.info(
        "%d lines dropped for an invalid date, listed per restaurant in %s",
        metrics.get["lines"],
        report_path,
    )
    return metrics.get["lines"]


def report_loaded_files(report_df: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Write the per-file load report and dropped lines report; return the load report and total dropped count."""
    write_csv(report_df, files.join(root, LOADED_FILES))
    report_df = read_csv(
        report_df.sparkSession,
        files.join(root, LOADED_FILES),
        report_df.schema,
        keep_empty_text=True,
    )
    dropped_counts_df = report_df.groupBy("restaurant_id").agg(
        F.sum("dropped_rows").alias("dropped_lines")
    )
    return report_df, report_dropped_lines(
        dropped_counts_df.where("dropped_lines > 0"), root
    )


def prepare_orders(
    source_files_df: DataFrame,
    root: str,
    strict: bool = False,
    one_price_per_item: bool = False,
) -> PreparationResult:
    """Clean all exported lines, assign prices, stations and event ids, and overwrite the history under ``root``.

    An item with multiple listed prices fans out to one line per price, unless
    ``one_price_per_item`` is set, in which case only the highest price is used.
    """
    spark = source_files_df.sparkSession
    # Stage these few files separately so that most exports are scanned only twice.
    unusual_files_df = stage_to_parquet(
        exports.unusual_files(source_files_df), "unusual-files"
    )
    rejected_file_count = report_rejected_files(unusual_files_df, root, strict)

    select_prices = (
        pricing.highest_prices if one_price_per_item else pricing.distinct_prices
    )
    parsed_df = cleaning.parse_raw_lines(
        exports.read_order_lines(source_files_df, unusual_files_df)
    )
    enriched_df = enrich_lines(
        parsed_df, select_prices(exports.read_price_lists(unusual_files_df))
    )
    is_value_null = col("order_item_value").isNull()
    enriched_df, metrics = observe_metrics(
        enriched_df, dated=count("event_time"), without_value=count_if(is_value_null)
    )
    # Id assignment and the report both read these lines, so stage them to parse the CSV only once.
    lines = stage_to_parquet(enriched_df, "enriched-lines")
    if null_value_count := metrics.get["without_value"]:
        log.warning(
            "%d lines have a value too large to store, and are left without one",
            null_value_count,
        )
    valid_df = cleaning.drop_undated(lines)
    (report_df, dropped_line_count), _ = run_concurrently(
        spark,
        lambda: report_loaded_files(
            exports.build_file_report(source_files_df, unusual_files_df, lines), root
        ),
        lambda: zones.PREPARED_ORDERS.write(
            assign_event_ids(
                valid_df, _TIEBREAK_COLUMNS, row_count=metrics.get["dated"]
            ),
            root,
        ),
    )

    orders_df = zones.PREPARED_ORDERS.read(spark, root)
    profile = dataset_profile(orders_df).first()
    log.info(
        "prepared %d lines of %d orders with %d distinct items, from %s to %s", *profile
    )
    return PreparationResult(
        orders_df,
        rejected_file_count,
        dropped_line_count,
        profile,
        report_df,
        null_value_count,
    )
