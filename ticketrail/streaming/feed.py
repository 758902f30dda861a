"""Deduplicate the live feed of typed events, which can contain duplicate and late events."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from ticketrail.functions.clock import to_wall_clock_seconds
from ticketrail.streaming.job import StreamJob

# Watermarks need an instant rather than a wall-clock time. This column is the event time interpreted as UTC.
INSTANT_COLUMN = "instant"


def deduplicate_events(
    events_df: DataFrame, columns: Sequence[str], lateness_seconds: int | None = None
) -> DataFrame:
    """Deduplicate a stream by ``event_id``, keeping the first occurrence, and select ``columns``.

    Without ``lateness_seconds``, all late events are kept at the cost of unbounded state. With it,
    events more than that far behind the latest event time are dropped and old IDs are evicted from state.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Dictionary-encode first: with nulls present, NumPy would cast the IDs to floats and large IDs could collide.
            codes = (
                batch["event_id"]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    timestamped_df = events_df.withColumn(
        INSTANT_COLUMN, timestamp_seconds(to_wall_clock_seconds(col("event_time")))
    )
    state_columns = (
        ["event_id"] if lateness_seconds is None else ["event_id", INSTANT_COLUMN]
    )
    projected_df = timestamped_df.select(*dict.fromkeys([*state_columns, *columns]))
    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch before the shuffle. Otherwise
    # an event that a faulty producer resends endlessly would become a hot key and overload a single task.
    prededuplicated_df = projected_df.mapInArrow(
        deduplicate_arrow_batches, projected_df.schema
    )
    if lateness_seconds is None:
        return prededuplicated_df.dropDuplicates(["event_id"]).select(*columns)
    watermarked_df = prededuplicated_df.withWatermark(
        INSTANT_COLUMN, f"{lateness_seconds} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["event_id"]).select(*columns)


class DeduplicatedFeedJob(StreamJob):
    """Base class for jobs that count each event once. See :func:`deduplicate_events` for late event handling."""

    def __init__(
        self, spark: SparkSession, root: str, lateness_seconds: int | None = None
    ):
        super().__init__(spark, root)
        self.lateness_seconds = lateness_seconds

    def unique_events(self, stream_df: DataFrame, *columns: str) -> DataFrame:
        """Return the given columns of the deduplicated stream."""
        return deduplicate_events(stream_df, columns, self.lateness_seconds)
