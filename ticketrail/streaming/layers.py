"""Maintain all three layers incrementally from the raw message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketrail import schemas
from ticketrail.operators import serving
from ticketrail.operators.events import fill_missing_amounts
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.reports import line_totals
from ticketrail.operators.windows import (
    OVERLOAD_THRESHOLD,
    RECENT_LINES,
    WINDOW_INPUT_COLUMNS,
    WINDOW_SIZE,
    summarise,
    compute_partial_aggregates,
    position_to_window,
)
from ticketrail.schemas import LONG, concat_schemas, build_schema
from ticketrail.streaming.job import cached
from ticketrail.streaming.records import UniqueEvents
from ticketrail.streaming.windows import WINDOW, LiveView

_ALERT_COUNT_SCHEMA = build_schema(alert_windows=LONG)
_STATION_METRIC_COLUMNS = [*schemas.LINE_TOTALS.names, *_ALERT_COUNT_SCHEMA.names]


class LiveLayers(UniqueEvents):
    """Compute station totals, count windows and the serving view directly from the raw stream.

    Events are deduplicated by ID, keeping the lowest sequence number, and missing amounts default to 0. Each batch
    recomputes the windows with new or replaced events and applies the resulting delta to the station totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recent_windows: int = RECENT_LINES // WINDOW_SIZE,
        size: int = WINDOW_SIZE,
        threshold: int = OVERLOAD_THRESHOLD,
        busy: float = serving.BUSY_SHARE,
        overloaded: float = serving.OVERLOADED_SHARE,
    ):
        super().__init__(spark, root)
        self.size, self.threshold = size, threshold
        self.windows = self.upsert_table("windows", schemas.SPEED_VIEW, WINDOW)
        self.totals = self.state_table(
            "station_totals",
            concat_schemas(schemas.KITCHEN_WORKLOAD, _ALERT_COUNT_SCHEMA),
        )
        view_schema = concat_schemas(
            schemas.SERVING_VIEW[:4], _ALERT_COUNT_SCHEMA, schemas.SERVING_VIEW[4:]
        )
        self.view = LiveView(self, view_schema, recent_windows, busy, overloaded)

    def fixed_settings(self) -> dict[str, object]:
        return {
            "size": self.size,
            "threshold": self.threshold,
            "recent_windows": self.view.recent_windows,
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self._in_windows(self.store_events(batch_df, batch_id))
        stored_df = self._in_windows(
            self.events.around(changed_df, before=batch_id, margin=self.size)
        )
        with cached(
            stored_df.join(changed_df.select(WINDOW).distinct(), WINDOW, "left_semi")
        ) as previous_df:
            updated_df = changed_df.unionByName(
                previous_df.join(changed_df, "event_id", "left_anti")
            )
            windows = self.windows.write(
                summarise(
                    compute_partial_aggregates(updated_df, WINDOW),
                    WINDOW,
                    self.threshold,
                ),
                batch_id,
            )
            metrics = (
                self.totals.last_batch(batch_id)
                .union(self._figures(updated_df, 1))
                .union(self._figures(previous_df, -1))
            )
            totals = metrics.groupBy("kitchen_station").agg(
                *[F.sum(name).alias(name) for name in _STATION_METRIC_COLUMNS]
            )
            totals = self.totals.write(totals.where(col("order_count") > 0), batch_id)
        view = self.view.merged(totals, self.view.keep_recent(windows, batch_id))
        self.view.write(
            lookup_join(
                view,
                totals.select("kitchen_station", "alert_windows"),
                ["kitchen_station"],
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.view.versions.last_batch()

    def _in_windows(self, events: DataFrame) -> DataFrame:
        window_number = position_to_window(col("event_id"), self.size).alias(
            "window_number"
        )
        return fill_missing_amounts(events).select(window_number, *WINDOW_INPUT_COLUMNS)

    def _figures(self, events: DataFrame, sign: int) -> DataFrame:
        station_totals = events.groupBy(*WINDOW, "kitchen_station").agg(*line_totals())
        is_overloaded = col("kitchen_station").isNotNull() & (
            col("order_count") >= self.threshold
        )
        station_totals = station_totals.withColumn(
            "alert_windows", is_overloaded.cast("long")
        )
        return station_totals.select(
            "kitchen_station", *[col(name) * sign for name in _STATION_METRIC_COLUMNS]
        )
