"""Sessionize each restaurant's incoming orders by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
)

from ticketrail import schemas
from ticketrail.errors import require_positive
from ticketrail.functions.clock import DAY, MINUTE, to_wall_clock_seconds, duration
from ticketrail.functions.numbers import floor_to_multiple
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.reports import line_totals, summed_totals
from ticketrail.schemas import LONG, TEXT, TIMESTAMP, concat_schemas, build_schema
from ticketrail.sources.buckets import RangeBuckets
from ticketrail.streaming.feed import DeduplicatedFeedJob
from ticketrail.streaming.job import cached

_SESSION_BOUNDS_SCHEMA = build_schema(session_start=TIMESTAMP, session_end=TIMESTAMP)
_SLOT_SCHEMA = concat_schemas(
    build_schema(slot=LONG, restaurant_id=TEXT, order_id=TEXT),
    _SESSION_BOUNDS_SCHEMA,
    schemas.LINE_TOTALS,
)
_SESSION_SCHEMA = concat_schemas(
    build_schema(restaurant_id=TEXT),
    _SESSION_BOUNDS_SCHEMA,
    schemas.LINE_TOTALS,
    build_schema(unique_orders=LONG),
)
_SESSION_KEY = ["restaurant_id", "session_start"]


class RushSessions(DeduplicatedFeedJob):
    """Group events into sessions separated by gaps of more than ``gap_seconds``, including open sessions.

    Spark's ``session_window`` cannot update a stored session and sorts each restaurant in a single task. Instead,
    events are pre-aggregated per order into time slots of ``gap_seconds``. A slot cannot contain a session gap, so
    sessions are sequences of slots, and the number of slots per restaurant and day is bounded regardless of volume.
    Each batch recomputes only the affected sessions, which are stored under every day they span for lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = 15 * MINUTE,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        require_positive(gap_seconds=gap_seconds)
        self.gap_seconds = gap_seconds
        self.slots = self.append_table("slots", _SLOT_SCHEMA, RangeBuckets("slot", DAY))
        daily_schema = concat_schemas(build_schema(day=LONG), _SESSION_SCHEMA)
        self.sessions = self.upsert_table(
            "sessions", daily_schema, ["day", *_SESSION_KEY], RangeBuckets("day", DAY)
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"gap": self.gap_seconds}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = self.unique_events(
            stream_df,
            "restaurant_id",
            "order_id",
            "event_time",
            "quantity",
            "order_item_value",
        )
        event_time = col("event_time")
        return events.withColumns(
            {
                "slot": self._slot(event_time),
                "session_start": event_time,
                "session_end": event_time,
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        slots = batch_df.groupBy("slot", "restaurant_id", "order_id").agg(
            *_aggregate_session_bounds(), *line_totals()
        )
        new_slots = self.slots.write(slots, batch_id)
        if batch_id == 0:
            self.sessions.write(_explode_by_day(self._sessions_of(new_slots)), batch_id)
            return
        with cached(self._reached_by(new_slots, batch_id)) as affected_sessions:
            self.sessions.write(
                _explode_by_day(self._revised(affected_sessions, new_slots, batch_id)),
                batch_id,
            )

    def result(self) -> DataFrame:
        sessions = (
            self.sessions.read()
            .where(col("day") == _floor_to_day("session_start"))
            .drop("day")
        )
        return sessions.where(col("order_count") > 0)

    def _slot(self, timestamp: Column) -> Column:
        return floor_to_multiple(to_wall_clock_seconds(timestamp), self.gap_seconds)

    def _sessions_of(self, slots: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy("restaurant_id").orderBy("slot")
        is_new_session = col("session_start") > lag("session_end").over(
            slot_window
        ) + duration(self.gap_seconds)
        session_ids = (
            slots.groupBy("restaurant_id", "slot")
            .agg(*_aggregate_session_bounds())
            .withColumn("after_gap", is_new_session)
            .select(
                "restaurant_id",
                "slot",
                count_if("after_gap").over(slot_window).alias("session"),
            )
        )
        return (
            lookup_join(slots, session_ids, ["restaurant_id", "slot"])
            .groupBy("restaurant_id", "session")
            .agg(
                *_aggregate_session_bounds(),
                *summed_totals(),
                count_distinct("order_id").alias("unique_orders")
            )
            .drop("session")
        )

    def _reached_by(self, new_slots: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within ``gap_seconds`` of the time range of each restaurant's new events."""
        scan_range = new_slots.agg(
            F.min("slot") - self.gap_seconds, F.max("slot") + 2 * self.gap_seconds
        ).first()
        stored_sessions = self.sessions.in_buckets(
            self.sessions.buckets.between(*scan_range), before=batch_id
        )
        return _filter_overlapping(
            stored_sessions.drop("day").distinct(),
            new_slots,
            duration(self.gap_seconds),
        )

    def _revised(
        self, affected_sessions: DataFrame, new_slots: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return new and updated sessions, plus tombstones (``order_count`` of 0) for the sessions they supersede."""
        scan_range = affected_sessions.agg(
            self._slot(F.min("session_start")), self._slot(F.max("session_end"))
        ).first()
        stored_slots = self.slots.in_buckets(
            self.slots.buckets.between(*scan_range), before=batch_id
        )
        updated_sessions = self._sessions_of(
            new_slots.unionByName(
                _filter_overlapping(stored_slots, affected_sessions, duration(0))
            )
        )
        tombstones = affected_sessions.join(
            updated_sessions, _SESSION_KEY, "left_anti"
        ).withColumn("order_count", lit(0))
        return updated_sessions.unionByName(tombstones)


def _floor_to_day(time_column: str) -> Column:
    return floor_to_multiple(to_wall_clock_seconds(col(time_column)), DAY)


def _explode_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "day",
        explode(
            sequence(
                _floor_to_day("session_start"), _floor_to_day("session_end"), lit(DAY)
            )
        ),
    )


def _aggregate_session_bounds() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]


def _filter_overlapping(
    df: DataFrame, reference_df: DataFrame, margin: Column
) -> DataFrame:
    """Return rows within ``margin`` of the time range that ``reference_df`` covers for the same restaurant."""
    time_ranges = (
        reference_df.groupBy("restaurant_id")
        .agg(*_aggregate_session_bounds())
        .toDF("restaurant_id", "start", "end")
    )
    overlaps = (col("session_end") >= col("start") - margin) & (
        col("session_start") <= col("end") + margin
    )
    return (
        lookup_join(df, time_ranges, ["restaurant_id"], "inner")
        .where(overlaps)
        .drop("start", "end")
    )
