"""Finalize event-time windows and capture late events for the batch layer to correct."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, when
from pyspark.sql.types import BooleanType

from ticketrail import schemas
from ticketrail.errors import InvalidInputError, require_positive
from ticketrail.functions.clock import (
    MINUTE,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
)
from ticketrail.functions.numbers import floor_to_multiple
from ticketrail.operators.events import (
    EVENT_COLUMNS,
    decode_events,
    deduplicate_events,
    is_event,
    fill_missing_amounts,
)
from ticketrail.operators.ordering import with_preceding_max
from ticketrail.operators.partitioning import count_and_max, spread
from ticketrail.operators.reports import line_totals, summed_totals
from ticketrail.operators.windows import OVERLOAD_THRESHOLD
from ticketrail.schemas import LONG, TEXT, TIMESTAMP, concat_schemas, build_schema
from ticketrail.sources.buckets import IDS_PER_BUCKET, RangeBuckets
from ticketrail.sources.tables import create_single_row_df
from ticketrail.streaming.job import cached
from ticketrail.streaming.sequenced import SequencedJob

_AGGREGATE_KEY = ["start", "is_late", "kitchen_station"]
_AGGREGATE_SCHEMA = concat_schemas(
    build_schema(start=LONG, is_late=BooleanType()), schemas.KITCHEN_WORKLOAD
)
_CLOSED_WINDOW_SCHEMA = concat_schemas(
    build_schema(window_start=TIMESTAMP),
    schemas.LINE_TOTALS,
    build_schema(overload_alert=TEXT),
)
_LATE_TOTAL_COLUMNS = {
    "late_count": "order_count",
    "late_quantity": "total_quantity",
    "late_value": "total_value",
}


class WindowCorrections(SequencedJob):
    """Aggregate tumbling windows, closing each once any event is ``allowed_seconds`` past its end.

    A window's on-time totals are appended to ``closed_windows`` once, in the batch that closes it. Events that arrive
    afterwards are stored in full in ``late_events``. Events are deduplicated by ID, keeping the first record, but
    duplicates still advance the watermark and can close windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        duration_seconds: int = MINUTE,
        allowed_seconds: int = 10 * MINUTE,
        threshold: int = OVERLOAD_THRESHOLD,
    ):
        super().__init__(spark, root)
        require_positive(duration_seconds=duration_seconds, threshold=threshold)
        if allowed_seconds < 0:
            raise InvalidInputError(
                f"allowed_seconds must not be negative, but is {allowed_seconds}"
            )
        self.duration = duration_seconds
        self.allowed = allowed_seconds
        self.threshold = threshold
        self.closed_windows = self.append_table("closed_windows", _CLOSED_WINDOW_SCHEMA)
        self.late_events = self.append_table("late_events", schemas.ORDER_EVENTS)
        self.seen = self.append_table(
            "seen_ids",
            build_schema(event_id=LONG),
            RangeBuckets("event_id", IDS_PER_BUCKET),
        )
        self.tallies = self.append_table("tallies", _AGGREGATE_SCHEMA)
        self.open_tallies = self.state_table("open_tallies", _AGGREGATE_SCHEMA)
        self.clock = self.state_table("clock", build_schema(second=LONG))

    def fixed_settings(self) -> dict[str, object]:
        return {
            "duration": self.duration,
            "allowed": self.allowed,
            "threshold": self.threshold,
        }

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        previous_max_time = _latest(self.clock.last_batch(batch_number))
        decoded_df = decode_events(spread(batch_df, "sequence_number")).where(
            is_event()
        )
        event_seconds = to_wall_clock_seconds(col("event_time")).alias("second")
        with cached(
            decoded_df.select(*EVENT_COLUMNS, "sequence_number", event_seconds)
        ) as records_df:
            record_count, batch_max_time = count_and_max(records_df, "second")
            max_event_time = max(
                (
                    time
                    for time in (previous_max_time, batch_max_time)
                    if time is not None
                ),
                default=None,
            )
            with cached(
                self._first_arrivals(
                    records_df, record_count, previous_max_time, batch_number
                )
            ) as events_df:
                self.seen.write(events_df, batch_number)
                self.late_events.write(events_df.where("is_late"), batch_number)
                batch_totals_df = self.tallies.write(
                    fill_missing_amounts(events_df)
                    .groupBy(_AGGREGATE_KEY)
                    .agg(*line_totals()),
                    batch_number,
                )

        on_time_df = self.open_tallies.last_batch(batch_number).union(
            batch_totals_df.where("NOT is_late")
        )
        is_closed = self._is_closed(max_event_time)
        self.closed_windows.write(
            self._windows(on_time_df.where(is_closed), max_event_time), batch_number
        )
        self.open_tallies.write(
            on_time_df.where(~is_closed).groupBy(_AGGREGATE_KEY).agg(*summed_totals()),
            batch_number,
        )
        self.clock.write(
            create_single_row_df(self.spark, second=max_event_time), batch_number
        )

    def result(self) -> DataFrame:
        next_batch_number = max(self.clock.batch_numbers(), default=-1) + 1
        return self._windows(
            self.tallies.read(next_batch_number),
            _latest(self.clock.last_batch(next_batch_number)),
        )

    def _is_closed(self, max_event_time: Column | int | None) -> Column:
        return coalesce(
            col("start") + self.duration + self.allowed <= lit(max_event_time),
            lit(False),
        )

    def _first_arrivals(
        self,
        records_df: DataFrame,
        record_count: int,
        previous_max_time: int | None,
        batch_number: int,
    ) -> DataFrame:
        running_max_df = with_preceding_max(
            records_df,
            ["sequence_number"],
            "second",
            "newest_seen",
            row_count=record_count,
        )
        seen_ids_df = self.seen.around(records_df, before=batch_number)
        events_df = deduplicate_events(running_max_df, "sequence_number").join(
            seen_ids_df, "event_id", "left_anti"
        )
        events_df = events_df.withColumn(
            "start", floor_to_multiple(col("second"), self.duration)
        )
        return events_df.withColumn(
            "is_late", self._is_closed(greatest("newest_seen", lit(previous_max_time)))
        )

    def _windows(
        self, aggregates_df: DataFrame, max_event_time: int | None
    ) -> DataFrame:
        is_late = col("is_late")
        metrics = {
            name: when(~is_late, col(name)) for name in _LATE_TOTAL_COLUMNS.values()
        }
        metrics |= {
            late_name: when(is_late, col(name))
            for late_name, name in _LATE_TOTAL_COLUMNS.items()
        }
        sum_exprs = [
            F.sum(metric.otherwise(0)).alias(name) for name, metric in metrics.items()
        ]
        station_totals_df = aggregates_df.groupBy("start", "kitchen_station").agg(
            *sum_exprs
        )

        def build_overload_flag(line_count: Column) -> Column:
            is_overloaded = col("kitchen_station").isNotNull() & (
                line_count >= self.threshold
            )
            return when(bool_or(is_overloaded), "YES").otherwise("NO")

        window_keys = [
            from_wall_clock_seconds(col("start")).alias("window_start"),
            self._is_closed(max_event_time).alias("closed"),
        ]
        return station_totals_df.groupBy(*window_keys).agg(
            *[F.sum(name).alias(name) for name in _LATE_TOTAL_COLUMNS.values()],
            build_overload_flag(col("order_count")).alias("overload_alert"),
            *[F.sum(name).alias(name) for name in _LATE_TOTAL_COLUMNS],
            build_overload_flag(col("order_count") + col("late_count")).alias(
                "corrected_alert"
            ),
        )


def _latest(clock_df: DataFrame) -> int | None:
    """Return the maximum event time from the single-row ``clock`` state, or None before the first event."""
    row = clock_df.first()
    return row.second if row else None
