"""Scan and shuffle tuning: file skipping, parallelism and partition sizing."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

# Grouping this many rows takes a few hundred megabytes per task when most keys are unique.
MAX_GROUPED_ROWS = 500_000
# Sorting this many order lines or messages takes about the same amount of memory.
MAX_SORTED_ROWS = 1_000_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grouping_partition_count(df: DataFrame) -> int:
    """Return a partition count that bounds per-task memory for a high-cardinality grouping of a scan.

    By default, Spark coalesces partitions by compressed size, a small fraction of the memory that grouping needs.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / MAX_GROUPED_ROWS),
    )


def sort_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the configured shuffle partition count, increased if needed to sort the rows in memory."""
    return max(shuffle_partitions(df), math.ceil(row_count / MAX_SORTED_ROWS))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` to use all cores for expensive per-row work.

    A scan with at least one partition per core is returned unchanged, so large inputs are not shuffled.
    """
    if not is_underpartitioned(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def in_range_of(df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a predicate matching an integer column's min/max range in ``df``, widened by ``margin``.

    New rows overlap only the tail of a large table. Filtering that table by the range excludes the other
    rows from a join and enables file skipping when the files are sorted by the column.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return (
        lit(False)
        if min_value is None
        else col(column).between(min_value - margin, max_value + margin)
    )


def count_and_max(df: DataFrame, column: str) -> Row:
    """Return a column's non-null count as ``total`` and its maximum as ``highest``."""
    return df.agg(
        F.count(column).alias("total"), F.max(column).alias("highest")
    ).first()


def compute_range_bounds(
    df: DataFrame, column: str, max_rows: int, stats: Row | None = None
) -> list[int]:
    """Return sorted inclusive upper bounds splitting an integer column into ranges of up to about ``max_rows`` rows.

    Passing ``stats`` from :func:`count_and_max` saves a scan.
    """
    count, max_value = stats or count_and_max(df, column)
    range_count = math.ceil(count / max_rows)
    if range_count <= 1:
        return [max_value] * range_count
    fractions = [step / range_count for step in range(1, range_count)]
    return sorted(
        {
            *df.agg(percentile_approx(column, fractions, 10 * range_count)).first()[0],
            max_value,
        }
    )
