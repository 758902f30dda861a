"""Range buckets for finding the stored batches that cover a time or ID range without scanning the others.

Each batch creates an empty marker folder in every coarse bucket that it has rows in. Once a bucket reaches
``MAX_MARKS`` markers, the job compacts its rows into a new generation, which starts without markers. The files that
a micro-batch lists and opens therefore depend on the buckets it touches, not on how long the job has run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, sequence

from ticketrail.functions.numbers import floor_divide

MAX_MARKS = 24
IDS_PER_BUCKET = 2**24

# Bucket IDs wrap around, which bounds the size of any bucket list no matter how scattered the values are.
_BUCKET_COUNT = 4096


@dataclass(frozen=True)
class RangeBuckets:
    """Buckets that divide an integer ``column`` into ranges of ``width`` values."""

    column: str
    width: int

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(floor_divide(col(self.column), self.width), lit(_BUCKET_COUNT))

    def around(self, df: DataFrame, margin: int) -> tuple[list[int], Column]:
        """Return the bucket IDs within ``margin`` of any row, and a filter for the value range including the margin."""
        low = col(self.column) - margin
        high = col(self.column) + margin
        overlapping_bucket = explode(
            sequence(floor_divide(low, self.width), floor_divide(high, self.width))
        )
        bucket_ids_agg = collect_set(pmod("reached", lit(_BUCKET_COUNT)))
        bucket_ids, *bounds = (
            df.withColumn("reached", overlapping_bucket)
            .agg(bucket_ids_agg, F.min(low), F.max(high))
            .first()
        )
        return bucket_ids, col(self.column).between(*bounds)

    def between(self, low: int | None, high: int | None) -> list[int]:
        """Return the bucket IDs covering ``low`` to ``high`` inclusive, or an empty list if either is None."""
        if low is None or high is None:
            return []
        return [
            bucket % _BUCKET_COUNT
            for bucket in range(low // self.width, high // self.width + 1)[
                :_BUCKET_COUNT
            ]
        ]
