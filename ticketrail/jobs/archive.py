"""Jobs that process the raw event archive, which contains overlapping runs and invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ticketrail.jobs.layers import run_layers
from ticketrail.jobs.support import observe_metrics, run_concurrently
from ticketrail.operators.events import (
    EVENT_COLUMNS,
    decode_events,
    deduplicate_events,
    is_event,
)
from ticketrail.operators.partitioning import spread
from ticketrail.sources import files
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.sources.tables import write_parquet

log = logging.getLogger(__name__)

ARCHIVED_EVENTS = "processed/archived_events"
QUARANTINE = "quarantine/archive_lines"


@dataclass(frozen=True)
class CompactionResult:
    """The stored typed events, with counts of duplicate and quarantined archive lines."""

    events: DataFrame
    repeated_lines: int
    skipped_lines: int


def compact_archive(archive_df: DataFrame, root: str) -> CompactionResult:
    """Overwrite the typed events table with the first occurrence of each event, and quarantine non-event lines."""
    decoded_df = decode_events(spread(archive_df, "line_id"), "line")
    # Both outputs read these rows, so stage them to parse the JSON only once.
    decoded_df = stage_to_parquet(
        decoded_df.withColumn("line", when(~is_event(), col("line"))), "decoded-archive"
    )

    valid_df = decoded_df.where(is_event()).select(
        *EVENT_COLUMNS, "ingest_run", "line_id"
    )
    events_df, duplicate_metrics = observe_metrics(
        deduplicate_events(valid_df, "line_id").drop("line_id"),
        lines=F.sum(col("copies") - 1),
    )
    invalid_df, invalid_metrics = observe_metrics(
        decoded_df.where(~is_event()).select(*archive_df.columns, "status"),
        lines=count("*"),
    )
    stored_df, _ = run_concurrently(
        archive_df.sparkSession,
        lambda: write_parquet(events_df, files.join(root, ARCHIVED_EVENTS)),
        lambda: write_parquet(invalid_df, files.join(root, QUARANTINE)),
    )
    duplicate_count = duplicate_metrics.get["lines"]
    invalid_count = invalid_metrics.get["lines"]
    log.info(
        "archive: %d lines repeated an event, %d were no event and went to %s",
        duplicate_count,
        invalid_count,
        QUARANTINE,
    )
    return CompactionResult(stored_df, duplicate_count, invalid_count)


def serve_from_archive(archive_df: DataFrame, root: str) -> DataFrame:
    """Rebuild all three layers from the archive alone and return the serving view."""
    events_df = compact_archive(archive_df, root).events
    return run_layers(events_df.fillna(0, ["quantity", "order_item_value"]), root)
