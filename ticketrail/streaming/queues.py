"""Track each station's queue backlog from the event stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from ticketrail.errors import require_positive
from ticketrail.functions.clock import (
    DAY,
    MINUTE,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
)
from ticketrail.functions.numbers import floor_to_multiple
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.station_load import STATION_KEYS, with_queue_waits
from ticketrail.schemas import (
    LONG,
    ORDER_EVENTS,
    TIMESTAMP,
    concat_schemas,
    only,
    build_schema,
)
from ticketrail.sources.buckets import RangeBuckets
from ticketrail.streaming.feed import DeduplicatedFeedJob
from ticketrail.streaming.job import cached

_EVENT_SCHEMA = only(ORDER_EVENTS, "event_id", *STATION_KEYS, "event_time", "quantity")
_QUEUE_SCHEMA = concat_schemas(
    only(ORDER_EVENTS, *STATION_KEYS),
    build_schema(
        window_end=TIMESTAMP,
        order_count=LONG,
        open_lines=LONG,
        backlog_seconds=LONG,
        oldest_open_time=TIMESTAMP,
    ),
)


class OrderQueues(DeduplicatedFeedJob):
    """Compute each station's backlog at the end of every tumbling window in which it received an order line.

    A station processes one line at a time, ordered by event time and ID, at ``seconds_per_unit`` per unit. A new event
    can only delay lines that are unfinished when it arrives, so each batch reschedules only those lines and
    updates the windows from the station's earliest new event onwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seconds_per_unit: int = MINUTE,
        period_seconds: int = 15 * MINUTE,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        require_positive(
            seconds_per_unit=seconds_per_unit, period_seconds=period_seconds
        )
        self.pace = seconds_per_unit
        self.period = period_seconds
        schedule_schema = concat_schemas(
            build_schema(finish=LONG, start=LONG), _EVENT_SCHEMA
        )
        self.lines = self.upsert_table(
            "lines", schedule_schema, ["event_id"], RangeBuckets("finish", DAY)
        )
        self.horizon = self.state_table("horizon", build_schema(finish=LONG))
        self.queues = self.upsert_table(
            "queues", _QUEUE_SCHEMA, [*STATION_KEYS, "window_end"]
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"pace": self.pace, "period": self.period}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.unique_events(stream_df, *_EVENT_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        horizon_df = self.horizon.last_batch(batch_id)
        window_start = self._period_of_arrival()
        with cached(batch_df) as new_events:
            cutoffs = new_events.groupBy(STATION_KEYS).agg(
                F.min(window_start).alias("since")
            )
            scan_range = (
                cutoffs.agg(F.min("since")).first()[0],
                horizon_df.agg(F.max("finish")).first()[0],
            )
            stored_lines = self.lines.in_buckets(
                self.lines.buckets.between(*scan_range), before=batch_id
            )
            pending_lines = (
                lookup_join(stored_lines, cutoffs, STATION_KEYS, "inner")
                .where("finish >= since")
                .drop("finish", "since")
            )
            waits_df = with_queue_waits(
                new_events.unionByName(pending_lines, allowMissingColumns=True),
                self.pace,
                not_before="start",
            )
            start = col("arrival") + col("wait_seconds")
            scheduled_df = waits_df.withColumns(
                {"start": start, "finish": start + col("work_seconds")}
            )
            lines = self.lines.write(scheduled_df, batch_id)
            windows = lookup_join(self._periods(lines), cutoffs, STATION_KEYS).where(
                col("end") > col("since")
            )
            self.queues.write(
                windows.withColumn("window_end", from_wall_clock_seconds(col("end"))),
                batch_id,
            )
        self.horizon.write(
            horizon_df.union(lines.select("finish")).agg(
                F.max("finish").alias("finish")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.queues.read()

    def _period_of_arrival(self) -> Column:
        return floor_to_multiple(to_wall_clock_seconds(col("event_time")), self.period)

    def _periods(self, lines: DataFrame) -> DataFrame:
        """Compute queue metrics, enqueuing lines at their arrival window's end and dequeuing at the first end >= finish.

        Window ends beyond the last arrival window are collapsed into one, so the window functions process one row
        per period regardless of queue length.
        """
        enqueue_at = self._period_of_arrival() + self.period
        max_window_end = lit(lines.agg(F.max(enqueue_at) + self.period).first()[0])
        dequeue_at = least(
            greatest(enqueue_at, -floor_to_multiple(-col("finish"), self.period)),
            max_window_end,
        )
        queue_events = lines.select(
            "*", posexplode(array(enqueue_at, dequeue_at)).alias("move", "end")
        )
        is_enqueue = col("move") == 0
        window_stats = queue_events.groupBy(*STATION_KEYS, "end").agg(
            count_if(is_enqueue).alias("order_count"),
            count_if(~is_enqueue).alias("finished"),
            F.max(when(is_enqueue, col("finish"))).alias("last_finish"),
            F.min(when(~is_enqueue, col("event_time"))).alias("oldest_finished"),
        )
        cumulative_window = Window.partitionBy(*STATION_KEYS).orderBy("end")
        lookahead_window = (
            Window.partitionBy(*STATION_KEYS)
            .orderBy(desc("end"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        open_lines = F.sum(col("order_count") - col("finished")).over(cumulative_window)
        metrics = {
            "open_lines": open_lines,
            "backlog_seconds": greatest(
                F.max("last_finish").over(cumulative_window) - col("end"), lit(0)
            ),
            "oldest_open_time": when(
                open_lines > 0, F.min("oldest_finished").over(lookahead_window)
            ),
        }
        return window_stats.withColumns(metrics).where(col("order_count") > 0)
