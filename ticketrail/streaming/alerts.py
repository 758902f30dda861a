"""Detect kitchen station overloads in the live event feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BooleanType

from ticketrail.errors import require_positive
from ticketrail.functions.clock import (
    DAY,
    MINUTE,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
)
from ticketrail.functions.numbers import floor_to_multiple
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.ranking import top_n_per_group
from ticketrail.operators.station_load import STATION_KEYS
from ticketrail.operators.windows import OVERLOAD_THRESHOLD
from ticketrail.schemas import LONG, TEXT, TIMESTAMP, concat_schemas, build_schema
from ticketrail.sources.buckets import RangeBuckets
from ticketrail.streaming.feed import DeduplicatedFeedJob

_GROUP_KEY = ["period", *STATION_KEYS]
_TIMESTAMP_TOTALS_SCHEMA = build_schema(
    period=LONG,
    restaurant_id=TEXT,
    kitchen_station=TEXT,
    event_time=TIMESTAMP,
    lines=LONG,
    units=LONG,
)
_ALERT_SCHEMA = build_schema(
    restaurant_id=TEXT,
    kitchen_station=TEXT,
    window_start=TIMESTAMP,
    order_count=LONG,
    total_quantity=LONG,
    reached_at=TIMESTAMP,
)
_ALERT_KEY = [*STATION_KEYS, "window_start"]


class OverloadAlerts(DeduplicatedFeedJob):
    """Emit one alert per tumbling window in which a restaurant's station receives at least ``threshold`` order lines.

    Each alert is appended to the ``raised`` table exactly once, in the batch that reaches the threshold, so use
    that table for notifications. The result keeps each alert's metrics up to date as more events arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_seconds: int = 15 * MINUTE,
        threshold: int = OVERLOAD_THRESHOLD,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        require_positive(period_seconds=period_seconds, threshold=threshold)
        self.period_seconds = period_seconds
        self.threshold = threshold
        self.moments = self.append_table(
            "moments", _TIMESTAMP_TOTALS_SCHEMA, RangeBuckets("period", DAY)
        )
        self.alerts = self.upsert_table(
            "alerts",
            concat_schemas(_ALERT_SCHEMA, build_schema(is_new=BooleanType())),
            _ALERT_KEY,
        )
        self.raised = self.append_table("raised", _ALERT_SCHEMA)

    def fixed_settings(self) -> dict[str, object]:
        return {"period": self.period_seconds, "threshold": self.threshold}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        period = floor_to_multiple(
            to_wall_clock_seconds(col("event_time")), self.period_seconds
        )
        return self.unique_events(
            stream_df, *STATION_KEYS, "event_time", "quantity"
        ).withColumn("period", period)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        by_timestamp = batch_df.groupBy(*_GROUP_KEY, "event_time")
        new_df = self.moments.write(
            by_timestamp.agg(
                count("*").alias("lines"), F.sum("quantity").alias("units")
            ),
            batch_number,
        )
        candidates_df = self.moments.around(new_df, before=batch_number)
        previous_df = lookup_join(
            candidates_df, new_df.select(_GROUP_KEY).distinct(), _GROUP_KEY, "left_semi"
        )
        timestamp_totals_df = new_df.withColumn("new_lines", col("lines")).unionByName(
            previous_df.withColumn("new_lines", lit(0))
        )

        window_totals_df = timestamp_totals_df.groupBy(_GROUP_KEY).agg(
            F.sum("lines").alias("order_count"),
            F.sum("units").alias("total_quantity"),
            F.sum("new_lines").alias("new_lines"),
        )
        changed_df = window_totals_df.where(
            (col("order_count") >= self.threshold) & (col("new_lines") > 0)
        )
        reached_at_df = self._reached_at(
            lookup_join(timestamp_totals_df, changed_df, _GROUP_KEY, "left_semi")
        )
        alerts_df = changed_df.join(reached_at_df, _GROUP_KEY).withColumns(
            {
                "window_start": from_wall_clock_seconds(col("period")),
                "is_new": col("order_count") - col("new_lines") < self.threshold,
            }
        )
        self.raised.write(
            self.alerts.write(alerts_df, batch_number).where("is_new"), batch_number
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("is_new")

    def _reached_at(self, timestamp_totals_df: DataFrame) -> DataFrame:
        """Return the event time at which each group's running count reached the threshold.

        Only the first ``threshold`` rows per group are needed, since each counts at least one order line.
        """
        earliest_df = top_n_per_group(
            timestamp_totals_df, ["event_time"], self.threshold, _GROUP_KEY
        )
        cumulative_df = earliest_df.withColumn(
            "lines",
            F.sum("lines").over(Window.partitionBy(*_GROUP_KEY).orderBy("event_time")),
        )
        reached_df = cumulative_df.where(col("lines") >= self.threshold)
        return reached_df.groupBy(_GROUP_KEY).agg(
            F.min("event_time").alias("reached_at")
        )
