"""Select the top-N, earliest or latest rows, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, row_number

from ticketrail.errors import require_positive
from ticketrail.operators.ordering import Order, with_row_number
from ticketrail.sources.scratch import stage_to_parquet

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_RANGE_GROWTH_FACTOR = 64


def descending(column: str) -> Column:
    """Invert an integer column so that an ascending sort puts its largest value first."""
    return bitwise_not(column)


def _is_limit_pushed_down(df: DataFrame, limit: int) -> bool:
    """Return whether Spark pushes a window group limit of this size down to the map tasks."""
    return limit <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))


def top_n_per_group(
    df: DataFrame,
    order_by: Order,
    limit: int,
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by`` ascending, numbered from 1 in column ``name``.

    Avoids sending an entire group to one task: small limits are applied before the shuffle, and large
    limits use range-partitioned slices.
    """
    require_positive(limit=limit)
    if _is_limit_pushed_down(df, limit):
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, order_by, keys, name)
    return ranked.where(col(name) <= limit).withColumn(name, col(name).cast("long"))


def get_earliest_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lines with the lowest ``event_id``, with a 1-based ``position``."""
    require_positive(limit=limit)
    return top_n_per_group(
        _filter_head_or_tail(lines, limit, latest=False), ["event_id"], limit
    )


def latest_lines(lines: DataFrame, limit: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``limit`` lines with the highest ``event_id``; ``position`` 1 is the oldest of them."""
    require_positive(limit=limit)
    candidates = lines if keys else _filter_head_or_tail(lines, limit, latest=True)
    latest = top_n_per_group(candidates, [descending("event_id")], limit, keys).drop(
        "position"
    )
    if not _is_limit_pushed_down(lines, limit):
        return with_row_number(
            stage_to_parquet(latest, "latest-lines"), ["event_id"], keys
        )
    oldest_first = Window.partitionBy(*keys).orderBy("event_id")
    return latest.withColumn("position", row_number().over(oldest_first).cast("long"))


def get_id_stats(lines: DataFrame) -> Row:
    """Return the minimum, maximum and count of ``event_id``."""
    return lines.agg(F.min("event_id"), F.max("event_id"), count("event_id")).first()


def _filter_head_or_tail(lines: DataFrame, limit: int, latest: bool) -> DataFrame:
    """Filter to a leading or trailing id range with at least ``limit`` lines, falling back to the whole table.

    Finding the range reads only the id column. The filter is then pushed down to the scan, which skips
    nearly all files when the history is stored in id order.
    """
    min_id, max_id, id_count = get_id_stats(lines)
    if id_count <= limit:
        return lines
    range_width = 4 * limit * (1 + (max_id - min_id) // id_count)
    while range_width < max_id - min_id:
        candidates = lines.where(
            col("event_id") > max_id - range_width
            if latest
            else col("event_id") < min_id + range_width
        )
        if candidates.count() >= limit:
            return candidates
        range_width *= _RANGE_GROWTH_FACTOR
    return lines
