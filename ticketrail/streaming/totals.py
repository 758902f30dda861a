"""Running aggregates over the event stream. Spark manages the state, and each batch upserts the changed rows."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hour,
    inline,
    lit,
    try_divide,
    unix_seconds,
    weekday,
    when,
    window,
)
from pyspark.sql.types import ArrayType, DoubleType

from ticketrail import schemas
from ticketrail.errors import InvalidInputError
from ticketrail.functions.clock import from_wall_clock_seconds
from ticketrail.operators.reports import line_totals
from ticketrail.operators.sales import ORDER
from ticketrail.operators.station_load import STATION_KEYS, mean_hourly_load
from ticketrail.schemas import (
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    build_schema,
)
from ticketrail.sources.scratch import stage_to_parquet
from ticketrail.streaming.feed import INSTANT_COLUMN, DeduplicatedFeedJob


class KitchenWorkload(DeduplicatedFeedJob):
    """Maintain running totals of order lines, units and value per restaurant and station."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, lateness_seconds: int | None = None
    ):
        super().__init__(spark, root, lateness_seconds)
        schema = concat_schemas(
            build_schema(restaurant_id=TEXT),
            schemas.KITCHEN_WORKLOAD,
            build_schema(last_event_time=TIMESTAMP),
        )
        self.totals = self.upsert_table("workload", schema, STATION_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = self.unique_events(
            stream_df, *STATION_KEYS, "event_time", "quantity", "order_item_value"
        )
        return events.groupBy(STATION_KEYS).agg(
            *line_totals(), F.max("event_time").alias("last_event_time")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class OrderCompletion(DeduplicatedFeedJob):
    """Aggregate lines into orders and track whether all expected lines have arrived."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, lateness_seconds: int | None = None
    ):
        super().__init__(spark, root, lateness_seconds)
        schema = build_schema(
            restaurant_id=TEXT,
            order_id=TEXT,
            order_time=TIMESTAMP,
            received_lines=LONG,
            expected_lines=LONG,
            total_value=MONEY_TOTAL,
            order_status=TEXT,
        )
        self.orders = self.upsert_table("orders", schema, ORDER)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        order_lines = stream_df.where(col("order_id").isNotNull())
        events = self.unique_events(
            order_lines, *ORDER, "event_time", "total_products", "order_item_value"
        )
        orders = events.groupBy(ORDER).agg(
            F.min("event_time").alias("order_time"),
            count("*").alias("received_lines"),
            F.max("total_products").alias("expected_lines"),
            F.sum("order_item_value").alias("total_value"),
        )
        received = col("received_lines")
        expected = col("expected_lines")
        status = (
            when(expected.isNull() | (expected <= 0), "unknown")
            .when(received < expected, "short")
            .when(received > expected, "over")
            .otherwise("complete")
        )
        return orders.withColumn("order_status", status)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


class LoadAgainstHistory(DeduplicatedFeedJob):
    """Compare each station's hourly line count with its historical mean for the same weekday and hour."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        self.history = history
        schema = build_schema(
            restaurant_id=TEXT,
            kitchen_station=TEXT,
            hour_start=TIMESTAMP,
            order_count=LONG,
            usual_count=DoubleType(),
            load_ratio=DoubleType(),
        )
        self.hours = self.upsert_table(
            "hourly_load", schema, [*STATION_KEYS, "hour_start"]
        )

    @cached_property
    def usual_load(self) -> DataFrame:
        """The historical mean hourly load, materialized once per run to avoid recomputing it for every batch."""
        return stage_to_parquet(mean_hourly_load(self.history), "usual-load")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Group by a time window so that the watermark, if set, can evict state for completed hours.
        hourly_counts = (
            self.unique_events(stream_df, *STATION_KEYS, INSTANT_COLUMN)
            .groupBy(*STATION_KEYS, window(INSTANT_COLUMN, "1 hour"))
            .count()
        )
        hour_start = from_wall_clock_seconds(unix_seconds("window.start"))
        return hourly_counts.select(
            *STATION_KEYS,
            hour_start.alias("hour_start"),
            col("count").alias("order_count"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = col("hour_start")
        comparison_df = (
            batch_df.withColumns(
                {
                    "weekday": weekday(hour_start.cast("date")),
                    "order_hour": hour(hour_start),
                }
            )
            .join(self.usual_load, [*STATION_KEYS, "weekday", "order_hour"], "left")
            .fillna({"usual_count": 0.0})
            .withColumn("load_ratio", try_divide("order_count", "usual_count"))
        )
        self.hours.write(comparison_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class PopularItems(DeduplicatedFeedJob):
    """Find items that account for at least ``share`` of a station's lines, using a fixed-size frequent-items sketch.

    The frequency error is less than ``share / 4``, so every qualifying item is reported and items with a
    frequency below ``share / 2`` are always excluded.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        share: float = 0.01,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        if not 0 < share <= 1:
            raise InvalidInputError(f"share must be above 0 and at most 1, not {share}")
        self.share = share
        schema = build_schema(
            kitchen_station=TEXT,
            station_lines=LONG,
            leaders=ArrayType(build_schema(item=TEXT, count=LONG)),
        )
        self.stations = self.upsert_table("popular_items", schema, ["kitchen_station"])

    def fixed_settings(self) -> dict[str, object]:
        return {"share": self.share}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = self.unique_events(
            stream_df.where(col("item_name").isNotNull()),
            "kitchen_station",
            "item_name",
        )
        # A frequent-items sketch with m counters has a count error of at most 3.5 / m times the stream length.
        num_counters = math.ceil(3.5 / (self.share / 4))
        top_k = math.ceil(2 / self.share)
        top_items = call_function(
            "approx_top_k", col("item_name"), lit(top_k), lit(num_counters)
        )
        return events.groupBy("kitchen_station").agg(
            count("*").alias("station_lines"), top_items.alias("leaders")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stations.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        items = self.stations.read().select(
            "*", inline("leaders").alias("item_name", "approx_lines")
        )
        popular_items = items.where(
            col("approx_lines") >= col("station_lines") * (self.share * 3 / 4)
        )
        return popular_items.select(
            "kitchen_station", "item_name", "station_lines", "approx_lines"
        )
