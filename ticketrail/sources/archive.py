"""The raw JSONL archive of the order stream: one folder per run, one line per message."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, shiftleft

from ticketrail import schemas
from ticketrail.operators.ordering import with_row_number
from ticketrail.sources import files
from ticketrail.sources.scratch import checkpoint, stage_to_parquet
from ticketrail.sources.tables import read_table
from ticketrail.sources.text_files import ROW_BITS, SPLIT_KEY, read_lines

RAW_ZONE = "raw"

# Format string and regex for the run timestamp (yyyyMMdd_HHmmss).
_RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_LAST_RUN_TIMESTAMP_PATTERN = r".*(\d{8}_\d{6})"


def run_stamp() -> str:
    """Return the current time as a run timestamp, in UTC so that runs always sort chronologically."""
    return time.strftime(_RUN_TIMESTAMP_FORMAT, time.gmtime())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all runs with the ``archive_lines`` schema.

    ``path`` is either an archive root with text files under ``raw``, whose paths contain the run timestamp, or
    a Parquet table that already has this schema. Line IDs increase by run, file and line but are not consecutive.
    """
    description = "the event archive"
    files.require_input(spark, path, description)
    raw_path = files.join(path, RAW_ZONE)
    if not files.is_folder(spark, raw_path):
        return read_table(spark, path, schemas.ARCHIVE_LINES, description)

    lines_df = read_lines(spark, raw_path)
    splits_df = (
        lines_df.select(SPLIT_KEY)
        .distinct()
        .withColumns(
            {
                "ingest_run": regexp_extract("path", _LAST_RUN_TIMESTAMP_PATTERN, 1),
                "batch": regexp_extract("path", r"/batch=(\d+)/[^/]*$", 1).try_cast(
                    "long"
                ),
            }
        )
    )
    splits_df = with_row_number(
        checkpoint(splits_df), ["ingest_run", "batch", "path", "offset"]
    )
    line_id = shiftleft("position", ROW_BITS) + col("row")
    return lines_df.join(
        stage_to_parquet(splits_df, "archive-splits"), SPLIT_KEY
    ).select(line_id.alias("line_id"), "ingest_run", "line")
