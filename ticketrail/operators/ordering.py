"""Window functions over groups that are too large for one task.

``row_number() OVER (PARTITION BY restaurant ORDER BY id)`` sends all of a restaurant's rows to one task,
or the whole table if there is no ``PARTITION BY``. This module instead range-partitions the rows into
slices of roughly equal size. The window runs within each slice, and the state needed from preceding
slices (row count, last row or maximum) is computed from one summary row per slice.

Rows are shuffled once. All sorting is ascending with nulls first. The input is scanned more than
once, so it should be materialized or cheap to derive from a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from ticketrail.operators.joins import lookup_join
from ticketrail.operators.partitioning import sort_partition_count
from ticketrail.sources.scratch import stage_to_parquet

SLICE = "_slice"

MIN_SLICE_ROWS = 2_000
MAX_SLICES = 65_536
SAMPLE_SHARE = 0.02
_DRAWS_PER_SLICE = 32
_MIN_DRAWS = 4_096
# Enough to split a micro-batch of several billion rows into ranges of a million rows.
_PERCENTILES = 10_000
_KEY = "_sort_key"
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

Order = Sequence[Column | str]


class RangeSlices:
    """A DataFrame range-partitioned into slices by ``keys`` and then ``order_by``.

    ``labelled`` is the unshuffled input with a slice id, used to compute summaries.
    ``rows`` is repartitioned to one task per slice, for the ``within`` window. The ``across`` window
    runs over a group's slice summaries, and ``earlier`` over those preceding the current slice.
    Passing ``row_count`` saves one scan, and a ``sample`` from :func:`count_and_sample` saves another.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        row_count: int | None = None,
        sample: DataFrame | None = None,
    ):
        self.keys = list(keys)
        columns = [
            col(column) if isinstance(column, str) else column
            for column in [*keys, *order_by]
        ]
        sort_key = struct(
            *[column.alias(f"key{index}") for index, column in enumerate(columns)]
        )
        row_count = df.count() if row_count is None else row_count
        slice_count = _slice_count(df, row_count)
        self.labelled = _with_slice(
            df,
            sort_key,
            _estimate_slice_bounds(df, sort_key, row_count, slice_count, sample),
        )
        self.rows = self.labelled.repartitionById(slice_count, SLICE)
        self.within = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
        self.across = Window.partitionBy(*keys).orderBy(SLICE)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)
        self._is_single = slice_count == 1

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per slice and group."""
        return self.labelled.groupBy(SLICE, *self.keys).agg(*aggregates)

    def carry(
        self, df: DataFrame, summaries: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Evaluate ``value`` on ``summaries`` and join it to ``df`` as ``name``; null in a group's first slice.

        Only one group can span each slice boundary, so fewer than ``MAX_SLICES`` values are carried
        over regardless of the data. That bound makes the broadcast safe.
        """
        join_keys = [SLICE, *self.keys]
        carryover = summaries.select(*join_keys, value.alias(name)).where(
            col(name).isNotNull()
        )
        return lookup_join(
            df,
            broadcast(carryover.limit(0) if self._is_single else carryover),
            join_keys,
        )


def count_and_sample(df: DataFrame) -> tuple[int, DataFrame]:
    """Return the row count and a materialized sample (fraction ``SAMPLE_SHARE``) from a single scan."""
    observation = Observation()
    sample = stage_to_parquet(
        df.observe(observation, count("*").alias("rows")).sample(SAMPLE_SHARE, seed=0),
        "sample",
    )
    return observation.get["rows"], sample


def count_and_range_partition(df: DataFrame, column: str) -> tuple[int, DataFrame]:
    """Return the row count and ``df`` range-partitioned by an integer column.

    Ranges are ascending and small enough to sort in one task. The count and the bounds come from the
    same scan, whereas ``repartitionByRange`` would need another scan to find the bounds.
    """
    fractions = [step / _PERCENTILES for step in range(1, _PERCENTILES + 1)]
    percentiles_expr = percentile_approx(
        column, from_json(lit(str(fractions)), "array<double>"), _PERCENTILES
    )
    row_count, percentiles = df.agg(
        count("*"), percentiles_expr.alias("percentiles")
    ).first()
    partition_count = sort_partition_count(df, row_count)
    range_ends = (
        {
            percentiles[index * _PERCENTILES // partition_count]
            for index in range(1, partition_count)
        }
        if percentiles
        else set()
    )
    bounds = [str(end + 1) for end in sorted(range_ends) if end < percentiles[-1]]
    return row_count, _with_slice(df, col(column), bounds).repartitionById(
        len(bounds) + 1, SLICE
    ).drop(SLICE)


def _slice_count(df: DataFrame, row_count: int) -> int:
    return max(
        1,
        min(
            sort_partition_count(df, row_count), row_count // MIN_SLICE_ROWS, MAX_SLICES
        ),
    )


def _estimate_slice_bounds(
    df: DataFrame,
    sort_key: Column,
    row_count: int,
    slice_count: int,
    sample: DataFrame | None,
) -> list[str]:
    """Estimate the lower bound of each slice after the first, as a JSON-encoded sort key.

    Sampling error only affects how balanced the slices are. The bounds enter the plan as literals, so
    slice assignment is deterministic across scans and task retries; ``repartitionByRange`` would
    choose new bounds for each scan.
    """
    if slice_count == 1:
        return []
    fraction = min(1.0, max(_MIN_DRAWS, _DRAWS_PER_SLICE * slice_count) / row_count)
    if sample is not None and fraction <= SAMPLE_SHARE:
        df, fraction = sample, fraction / SAMPLE_SHARE
    sampled_keys = df.sample(fraction, seed=1).agg(
        sort_array(collect_list(sort_key)).alias("keys")
    )
    positions = transform(
        sequence(lit(1), lit(slice_count - 1)),
        lambda slice_id: slice_id / slice_count * size("keys"),
    )
    bounds = transform(
        positions,
        lambda position: to_json(get("keys", position.cast("int")), _EXACT_TIMES),
    )
    return sampled_keys.select(array_compact(bounds)).first()[0]


def _with_slice(df: DataFrame, sort_key: Column, bounds: list[str]) -> DataFrame:
    """Add the slice id, using binary search to count the bounds at or below the sort key."""
    df = df.withColumns({_KEY: sort_key, SLICE: lit(0)})
    bounds_type = ArrayType(df.schema[_KEY].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(from_json(lit(f"[{pivots}]"), bounds_type, _EXACT_TIMES), SLICE)
        df = df.withColumn(
            SLICE, col(SLICE) * 2 + when(pivot <= col(_KEY), 1).otherwise(0)
        )
    return df.drop(_KEY)


def with_row_number(
    df: DataFrame,
    order_by: Order,
    keys: Sequence[str] = (),
    name: str = "position",
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1 without gaps. The result is sorted by ``keys`` and ``order_by``."""
    slices = RangeSlices(df, keys, order_by, row_count, sample)
    numbered = slices.rows.withColumn(name, row_number().over(slices.within))
    slice_sizes = slices.summarise(count("*").alias("_size"))
    numbered = slices.carry(
        numbered, slice_sizes, "_before", F.sum("_size").over(slices.earlier)
    )
    return numbered.withColumn(name, coalesce("_before", lit(0)) + col(name)).drop(
        SLICE, "_before"
    )


def with_previous(
    df: DataFrame, order_by: str, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row; null for each group's first row."""
    slices = RangeSlices(df, keys, [order_by])
    values = struct(*columns)
    lagged = slices.rows.withColumn("previous", lag(values).over(slices.within))
    last_rows = slices.summarise(max_by(values, order_by).alias("_last"))
    lagged = slices.carry(
        lagged, last_rows, "_before", lag("_last").over(slices.across)
    )
    return lagged.withColumn("previous", coalesce("previous", "_before")).drop(
        SLICE, "_before"
    )


def with_preceding_max(
    df: DataFrame,
    order_by: Order,
    column: str,
    name: str,
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``name``, the maximum of ``column`` over the group's preceding rows; null for its first row."""
    slices = RangeSlices(df, keys, order_by, row_count)
    running_max = slices.rows.withColumn(
        name,
        F.max(column).over(slices.within.rowsBetween(Window.unboundedPreceding, -1)),
    )
    slice_maxima = slices.summarise(F.max(column).alias("_max"))
    running_max = slices.carry(
        running_max, slice_maxima, "_before", F.max("_max").over(slices.earlier)
    )
    return running_max.withColumn(name, greatest(name, "_before")).drop(
        SLICE, "_before"
    )
