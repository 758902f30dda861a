"""Read text files in parallel while tracking their line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, monotonically_increasing_id

from ticketrail.sources.scratch import stage_to_parquet

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_BITS = 33

SPLIT_KEY = ["path", "offset"]


def read_lines(
    spark: SparkSession, location: str | list[str], file_filter: Column | None = None
) -> DataFrame:
    """Read LF-delimited lines from the files under ``location``, with an optional ``file_filter`` on ``_metadata``.

    ``path`` and ``offset`` identify the file split where each ``line`` starts, and ``row`` increases within a split.
    """
    text_df = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    return (text_df if file_filter is None else text_df.where(file_filter)).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1).alias("row"),
        col("value").alias("line"),
    )


def with_line_numbers(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``line_number`` to :func:`read_lines` output, continuing across files with the same ``keys``.

    Uses per-split line counts to avoid shuffling the lines for a window. Files are ordered by Spark's file numbering.
    """
    splits_df = lines_df.groupBy(*keys, *SPLIT_KEY).agg(
        F.min("row").alias("first_row"), count("*").alias("lines")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(length("path"), *SPLIT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_offset = F.sum("lines").over(running_window) - col("lines") - col("first_row")
    joined_df = lines_df.join(
        stage_to_parquet(
            splits_df.select(*SPLIT_KEY, line_offset.alias("shift")), "line-counts"
        ),
        SPLIT_KEY,
    )
    return joined_df.withColumn("line_number", col("row") + col("shift")).drop("shift")
