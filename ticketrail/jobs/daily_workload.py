"""Incremental refresh of the daily station workload table, equivalent to a full rebuild from the history and feed."""

import logging
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, unix_micros
from pyspark.sql.types import BooleanType, DateType

from ticketrail import schemas
from ticketrail.operators.history import get_new_events
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import in_range_of, shuffle_partitions
from ticketrail.operators.reports import line_totals
from ticketrail.schemas import LONG, TEXT, concat_schemas, build_schema
from ticketrail.sources import files
from ticketrail.sources.batches import AppendTable
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import conform_to_schema, create_empty_df, write_days

log = logging.getLogger(__name__)

DAILY_WORKLOAD = "batch-results/daily_workload"
EVENT_LEDGER = "batch-results/daily_workload_events"
PROCESSED_FILES = "batch-results/daily_workload_files"

_STATION_DAY_KEYS = ["order_date", "restaurant_id", "kitchen_station"]
_RESTAURANT_DAY_SCHEMA = build_schema(order_date=DateType(), restaurant_id=TEXT)
_WORKLOAD_SCHEMA = concat_schemas(
    _RESTAURANT_DAY_SCHEMA, schemas.KITCHEN_WORKLOAD, build_schema(new_lines=LONG)
)
_LINE_SCHEMA = schemas.only(
    schemas.ORDER_EVENTS, "event_id", *_STATION_DAY_KEYS, "quantity", "order_item_value"
)
_FILE_STATS_SCHEMA = build_schema(
    file=TEXT, is_new=BooleanType(), order_date=DateType(), low_id=LONG, high_id=LONG
)


def refresh_daily_workload(
    stored_df: DataFrame, events_df: DataFrame, root: str
) -> DataFrame:
    """Refresh the daily workload under ``root`` from the full history and an event feed, and return it.

    Events missing from the history are deduplicated by id and appended to a ledger. If one later appears in the
    history, the history row takes precedence. A manifest tracks the dates in each processed file, so only dates
    affected by added, modified or deleted files are recomputed. Only partitions whose totals changed are overwritten.
    """
    spark = stored_df.sparkSession
    output_path = files.join(root, DAILY_WORKLOAD)
    ledger = AppendTable(spark, files.join(root, EVENT_LEDGER), _LINE_SCHEMA)
    manifest = AppendTable(spark, files.join(root, PROCESSED_FILES), _FILE_STATS_SCHEMA)
    known_ids_df = stored_df.select("event_id").union(ledger.read().select("event_id"))
    ledger.append(get_new_events(events_df.select(_LINE_SCHEMA.names), known_ids_df))
    history_df = _with_file_version(stored_df, is_new=False)
    ledger_df = _with_file_version(ledger.read(), is_new=True)

    def read_workload() -> DataFrame:
        if not files.is_complete(spark, output_path):
            return create_empty_df(spark, _WORKLOAD_SCHEMA)
        return (
            spark.read.schema(_WORKLOAD_SCHEMA)
            .parquet(output_path)
            .select(_WORKLOAD_SCHEMA.names)
            .where(col("order_count") > 0)
        )

    workload_df = read_workload()
    previous_stats_df = manifest.last_batch()
    current_stats_df = stage_to_parquet(
        _get_file_stats(history_df.union(ledger_df), previous_stats_df), "file-days"
    )
    needs_recompute = col("order_date").isin(
        _find_stale_dates(previous_stats_df, current_stats_df, workload_df)
    )
    totals_df = stage_to_parquet(
        _aggregate_daily_totals(history_df, ledger_df, needs_recompute), "daily-totals"
    )
    previous_totals_df = workload_df.where(needs_recompute)
    changed_dates = _collect_dates(
        totals_df.exceptAll(previous_totals_df).union(
            previous_totals_df.exceptAll(totals_df)
        )
    )
    if changed_dates or not files.is_complete(spark, output_path):
        # A partition is only overwritten if rows are written to it, so dates with no lines left get zeroed rows.
        zero_totals = dict.fromkeys([*schemas.LINE_TOTALS.names, "new_lines"], lit(0))
        zeroed_df = stage_to_parquet(
            _exclude_dates(previous_totals_df, totals_df).withColumns(zero_totals),
            "emptied-days",
        )
        output_df = conform_to_schema(
            totals_df.where(col("order_date").isin(changed_dates)).union(zeroed_df),
            _WORKLOAD_SCHEMA,
        )
        # Range partitioning writes one file for a small date partition and splits a large one across tasks.
        output_df = output_df.repartitionByRange(
            shuffle_partitions(output_df), *_STATION_DAY_KEYS
        )
        write_days(
            output_df,
            output_path,
            keep_other_days=files.is_complete(spark, output_path),
        )
    manifest.append(current_stats_df)
    log.info("daily workload: %d days refreshed", len(changed_dates))
    return read_workload()


def _with_file_version(lines: DataFrame, is_new: bool) -> DataFrame:
    """Add each row's source file version as ``file``. Rows without file metadata are always treated as changed."""
    columns = [*_LINE_SCHEMA.names, lit(is_new).alias("is_new")]
    modified_at = unix_micros("_metadata.file_modification_time")
    version = concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)
    try:
        return lines.select(*columns, version.alias("file"))
    except AnalysisException:
        return lines.select(*columns, lit(uuid4().hex).alias("file"))


def _get_file_stats(lines: DataFrame, previous_stats_df: DataFrame) -> DataFrame:
    """Return the event id range per file and date. Data columns are read only from unprocessed files."""
    current_files_df = stage_to_parquet(lines.select("file").distinct(), "files")
    new_files = [
        row.file
        for row in current_files_df.join(
            previous_stats_df, "file", "left_anti"
        ).collect()
    ]
    new_stats = lines.where(col("file").isin(new_files)).groupBy(
        "file", "is_new", "order_date"
    )
    new_stats = new_stats.agg(
        F.min("event_id").alias("low_id"), F.max("event_id").alias("high_id")
    )
    return previous_stats_df.join(current_files_df, "file", "left_semi").unionByName(
        new_stats
    )


def _find_stale_dates(
    previous_stats_df: DataFrame, current_stats_df: DataFrame, workload_df: DataFrame
) -> list:
    """Return dates that have changed files, possibly superseded ledger events, or no rows in the workload table."""
    changed_df = current_stats_df.exceptAll(previous_stats_df).union(
        previous_stats_df.exceptAll(current_stats_df)
    )
    low_id, high_id = (
        changed_df.where("NOT is_new").agg(F.min("low_id"), F.max("high_id")).first()
    )
    overlapping_df = current_stats_df.where(
        col("is_new") & (col("high_id") >= low_id) & (col("low_id") <= high_id)
    )
    return _collect_dates(
        changed_df.union(overlapping_df).union(
            _exclude_dates(current_stats_df, workload_df)
        )
    )


def _exclude_dates(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, excluded_df.select("order_date").distinct(), ["order_date"], "anti"
    )


def _collect_dates(df: DataFrame) -> list:
    return [row.order_date for row in df.select("order_date").distinct().collect()]


def _aggregate_daily_totals(
    history_df: DataFrame, ledger_df: DataFrame, date_filter: Column
) -> DataFrame:
    in_ledger_range = in_range_of(ledger_df, "event_id")
    filtered_history_df = history_df.where(date_filter)
    overlapping_df = (
        filtered_history_df.where(in_ledger_range)
        .drop("is_new")
        .join(ledger_df.select("event_id", "is_new"), "event_id", "left")
    )
    ledger_only_df = ledger_df.where(date_filter).join(
        history_df.where(in_ledger_range), "event_id", "left_anti"
    )
    lines = (
        filtered_history_df.where(~in_ledger_range)
        .unionByName(overlapping_df)
        .unionByName(ledger_only_df)
    )
    return conform_to_schema(
        lines.groupBy(_STATION_DAY_KEYS).agg(
            *line_totals(), count_if("is_new").alias("new_lines")
        ),
        _WORKLOAD_SCHEMA,
    )
