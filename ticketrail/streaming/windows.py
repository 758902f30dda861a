"""Streaming jobs for the speed and serving layers."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from ticketrail import schemas
from ticketrail.errors import InvalidInputError, require_positive
from ticketrail.functions.clock import (
    DAY,
    MINUTE,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
)
from ticketrail.functions.numbers import floor_to_multiple
from ticketrail.functions.reuse import prevent_pushdown
from ticketrail.jobs.support import observe_metrics
from ticketrail.operators import serving
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.reports import kitchen_workload
from ticketrail.operators.windows import (
    OVERLOAD_THRESHOLD,
    RECENT_LINES,
    PARTIAL_AGGREGATES_SCHEMA,
    WINDOW_INPUT_COLUMNS,
    WINDOW_SIZE,
    merge_tallies,
    summarise,
    compute_partial_aggregates,
    position_to_window,
)
from ticketrail.schemas import LONG, TIMESTAMP, concat_schemas, build_schema
from ticketrail.sources import zones
from ticketrail.sources.buckets import IDS_PER_BUCKET, RangeBuckets
from ticketrail.sources.scratch import checkpoint
from ticketrail.streaming.feed import DeduplicatedFeedJob
from ticketrail.streaming.job import StreamJob, cached

WINDOW = ["window_number"]

# A task needs tens of megabytes to merge and rank this many sliding-window partial aggregates.
MAX_WINDOW_TALLIES = 100_000


class CountWindows(StreamJob):
    """Maintain windows of ``size`` consecutive event IDs, allowing events to arrive out of order.

    Events are kept in state only while their window is incomplete. A full window is immutable, so only
    a completion marker is retained. Events are deduplicated by ID, keeping the one from the earliest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        size: int = WINDOW_SIZE,
        first_id: int = 1,
        threshold: int = OVERLOAD_THRESHOLD,
    ):
        super().__init__(spark, root)
        require_positive(window_size=size)
        self.size = size
        self.first_id = first_id
        self.threshold = threshold
        self.windows = self.upsert_table("windows", schemas.SPEED_VIEW, WINDOW)
        contents_schema = build_schema(
            window_number=LONG,
            events=ArrayType(schemas.only(schemas.ORDER_EVENTS, *WINDOW_INPUT_COLUMNS)),
        )
        self.contents = self.upsert_table(
            "contents",
            contents_schema,
            WINDOW,
            RangeBuckets(*WINDOW, IDS_PER_BUCKET // size + 1),
        )

    def fixed_settings(self) -> dict[str, object]:
        return {
            "size": self.size,
            "first_id": self.first_id,
            "threshold": self.threshold,
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_windows(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()

    def store_windows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's events into their windows and return the updated summaries, skipping already full windows."""
        window_number = position_to_window(
            col("event_id"), self.size, self.first_id
        ).alias("window_number")
        # collect_set drops exact duplicates before the shuffle.
        event_struct = struct(
            *self.contents.schema["events"].dataType.elementType.names
        )
        with cached(
            batch_df.groupBy(window_number).agg(
                sort_array(collect_set(event_struct)).alias("arrived")
            )
        ) as incoming_df:
            state_df = self.contents.around(incoming_df, before=batch_id).withColumn(
                "is_full", col("events").isNull()
            )
            windows_df = incoming_df.join(state_df, WINDOW, "left").where(
                "is_full IS NOT TRUE"
            )
            windows_df = windows_df.withColumn(
                "events", coalesce(concat("events", "arrived"), "arrived")
            )
            windows_df = windows_df.withColumn(
                "ids", prevent_pushdown(col("events.event_id"))
            )
            deduplicated_events = F.filter(
                "events",
                lambda event, index: array_position("ids", event["event_id"])
                == index + 1,
            )
            windows_df = windows_df.select(
                *WINDOW, prevent_pushdown(deduplicated_events).alias("events")
            )
            events_if_incomplete = when(F.size("events") < self.size, col("events"))
            self.contents.write(
                windows_df.withColumn("events", events_if_incomplete), batch_id
            )
            partials_df = compute_partial_aggregates(
                windows_df.select(*WINDOW, inline("events")), WINDOW
            )
            return self.windows.write(
                summarise(partials_df, WINDOW, self.threshold), batch_id
            )


class LiveView:
    """A job's serving view, versioned per batch so that readers always see a complete snapshot."""

    def __init__(
        self,
        job: StreamJob,
        schema: StructType,
        recent_windows: int,
        busy: float,
        overloaded: float,
    ):
        require_positive(recent_windows=recent_windows)
        serving.validate_status_thresholds(busy, overloaded)
        self.recent_windows = recent_windows
        self.busy = busy
        self.overloaded = overloaded
        self.recent = job.state_table("recent_windows", schemas.SPEED_VIEW)
        self.versions = job.state_table("serving_views", schema)

    def keep_recent(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge the changed windows with the previous batch's recent windows and store the latest ones."""
        changed_df = self._latest(changed_df)
        unchanged_df = self.recent.last_batch(before=batch_id).join(
            changed_df, WINDOW, "left_anti"
        )
        return self.recent.write(
            self._latest(changed_df.unionByName(unchanged_df)), batch_id
        )

    def merged(self, workload_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        """Build the serving view from station totals and recent windows."""
        return serving.serving_view(workload_df, recent_df, self.busy, self.overloaded)

    def write(self, view_df: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's version of the view, sorted with the busiest station first."""
        return self.versions.write(serving.busiest_first(view_df), batch_id)

    def _latest(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.orderBy(desc("window_number")).limit(self.recent_windows)


class LiveServingView(CountWindows):
    """Rebuild the serving view after each batch from historical data and the latest count windows.

    Use ``result()`` while the job is running. The CSV copy in the serving zone is for use between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        recent_windows: int = RECENT_LINES // WINDOW_SIZE,
        size: int = WINDOW_SIZE,
        busy: float = serving.BUSY_SHARE,
        overloaded: float = serving.OVERLOADED_SHARE,
    ):
        super().__init__(spark, root, size)
        self.history = history
        self.view = LiveView(
            self, schemas.SERVING_VIEW, recent_windows, busy, overloaded
        )

    @cached_property
    def workload(self) -> DataFrame:
        """Historical totals per station, computed once per run rather than once per batch."""
        return checkpoint(kitchen_workload(self.history))

    def fixed_settings(self) -> dict[str, object]:
        return {**super().fixed_settings(), "recent_windows": self.view.recent_windows}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        recent_df = self.view.keep_recent(
            self.store_windows(batch_df, batch_id), batch_id
        )
        zones.SERVING_VIEW.write(
            self.view.write(self.view.merged(self.workload, recent_df), batch_id),
            self.root,
        )

    def result(self) -> DataFrame:
        if completed_batch_ids := self.view.versions.batch_numbers():
            return self.view.versions.last_batch(before=completed_batch_ids[-1] + 1)
        return serving.busiest_first(
            self.view.merged(self.workload, self.view.recent.last_batch())
        )


class TimeWindows(DeduplicatedFeedJob):
    """Compute speed-layer metrics over tumbling or sliding event-time windows.

    Events are pre-aggregated once into panes, the longest fixed intervals that never cross a window
    boundary. Each batch appends its partial aggregates and recomputes the affected windows from the
    surrounding panes. A window is therefore written as soon as it has an event, and late events update it.

    Windows are recomputed in groups of ``overlap`` consecutive windows, keyed by the ``stretch`` column.
    Each partial aggregate is shuffled to at most two groups and only then exploded to one row per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        duration_seconds: int = MINUTE,
        slide_seconds: int | None = None,
        threshold: int = OVERLOAD_THRESHOLD,
        lateness_seconds: int | None = None,
    ):
        super().__init__(spark, root, lateness_seconds)
        self.duration = duration_seconds
        self.slide = duration_seconds if slide_seconds is None else slide_seconds
        self.threshold = threshold
        require_positive(duration_seconds=self.duration, slide_seconds=self.slide)
        if self.slide > self.duration:
            raise InvalidInputError(
                "windows that slide by more than their duration would leave events out"
            )
        self.overlap = math.ceil(self.duration / self.slide)
        self.tallies = self.append_table(
            "tallies",
            concat_schemas(build_schema(pane=LONG), PARTIAL_AGGREGATES_SCHEMA),
            RangeBuckets("pane", DAY),
        )
        schema = concat_schemas(
            build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP),
            schemas.WINDOW_SUMMARY,
        )
        self.windows = self.upsert_table("windows", schema, ["window_start"])

    def fixed_settings(self) -> dict[str, object]:
        return {
            "duration": self.duration,
            "slide": self.slide,
            "threshold": self.threshold,
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        pane = floor_to_multiple(
            to_wall_clock_seconds(col("event_time")),
            math.gcd(self.duration, self.slide),
        )
        return self.unique_events(
            stream_df, "event_time", *WINDOW_INPUT_COLUMNS
        ).withColumn("pane", pane)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        observed_df, size_metrics = observe_metrics(
            compute_partial_aggregates(batch_df, ["pane"]), **_build_size_aggregates()
        )
        new_partials_df = self.tallies.write(observed_df, batch_id)
        nearby_partials_df = self.tallies.around(
            new_partials_df, before=batch_id, margin=self.duration
        )
        affected_windows_df = self._in_windows(
            self._in_stretches(new_partials_df.select("pane").distinct())
        )
        affected_windows_df = affected_windows_df.groupBy("stretch").agg(
            collect_set("start").alias("touched")
        )
        prior_partials_df = lookup_join(
            self._in_stretches(nearby_partials_df),
            affected_windows_df,
            ["stretch"],
            "inner",
        )
        partials_df = self._in_stretches(new_partials_df).unionByName(
            prior_partials_df, allowMissingColumns=True
        )
        group_keys = ["start"]
        if self.overlap > 1:
            row_count, label_count = (
                prior_partials_df.agg(*_build_size_aggregates().values()).first()
                if batch_id
                else (0, 0)
            )
            partials_df = self._in_bounded_tasks(
                partials_df,
                row_count + size_metrics.get["count"],
                label_count + size_metrics.get["labels"],
            )
            group_keys = ["stretch", "share", "start"]

        start = col("start")
        partials_df = self._in_windows(partials_df).where(
            col("touched").isNull() | array_contains("touched", start)
        )
        windows_df = summarise(
            merge_tallies(partials_df, group_keys), ["start"], self.threshold
        )
        bounds = {
            "window_start": from_wall_clock_seconds(start),
            "window_end": from_wall_clock_seconds(start + self.duration),
        }
        self.windows.write(windows_df.withColumns(bounds), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _starts_around_pane(self) -> tuple[Column, Column]:
        """Return the start times of the earliest and latest windows containing a row's pane."""
        pane = col("pane")
        return floor_to_multiple(
            pane - self.duration, self.slide
        ) + self.slide, floor_to_multiple(pane, self.slide)

    def _in_stretches(self, panes_df: DataFrame) -> DataFrame:
        """Explode to one row per window group covering the pane, with the group's start time in ``stretch``."""
        (earliest_start, latest_start), group_seconds = (
            self._starts_around_pane(),
            self.overlap * self.slide,
        )
        group_starts = sequence(
            floor_to_multiple(earliest_start, group_seconds),
            latest_start,
            lit(group_seconds),
        )
        return panes_df.withColumn("stretch", explode(group_starts))

    def _in_windows(self, panes_df: DataFrame) -> DataFrame:
        """Explode to one row per window in the group that covers the pane, with its start time in ``start``."""
        (earliest_start, latest_start), last_start_in_group = (
            self._starts_around_pane(),
            col("stretch") + (self.overlap - 1) * self.slide,
        )
        window_starts = sequence(
            greatest(earliest_start, "stretch"),
            least(latest_start, last_start_in_group),
            lit(self.slide),
        )
        return panes_df.withColumn("start", explode(window_starts))

    def _in_bounded_tasks(
        self, partials_df: DataFrame, row_count: int, label_count: int
    ) -> DataFrame:
        """Repartition ``row_count`` partial aggregates by window group to bound task size after the explode.

        A single traffic spike can contain all ``label_count`` labels, so each group is split by label hash
        into buckets (the ``share`` column) that each fit in one task.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(row_count * self.overlap / MAX_WINDOW_TALLIES),
        )
        num_buckets = max(1, math.ceil(label_count * self.overlap / MAX_WINDOW_TALLIES))
        label_bucket = pmod(xxhash64("label"), lit(num_buckets))
        return partials_df.withColumn("share", label_bucket).repartition(
            num_partitions, "stretch", "share"
        )


def _build_size_aggregates() -> dict[str, Column]:
    return {"count": count("*"), "labels": approx_count_distinct("label")}
