"""Station load metrics per restaurant: baselines, peaks, queue wait times and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    get,
    greatest,
    hour,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from ticketrail.errors import require_positive
from ticketrail.functions.clock import (
    MINUTE,
    to_wall_clock_seconds,
    day_name,
    duration,
    from_wall_clock_seconds,
    count_matching_weekdays,
)
from ticketrail.functions.numbers import floor_divide
from ticketrail.operators.ordering import SLICE, RangeSlices

STATION_KEYS = ["restaurant_id", "kitchen_station"]

_SPANS_PER_BLOCK = 4


def date_bounds(lines: DataFrame, date: Column) -> tuple[Column, Column]:
    """Collect the minimum and maximum ``date`` and return them as constant columns."""
    epoch_days = lines.agg(unix_date(F.min(date)), unix_date(F.max(date))).first()
    min_date, max_date = (date_from_unix_date(lit(day)) for day in epoch_days)
    return min_date, max_date


def mean_hourly_load(lines: DataFrame) -> DataFrame:
    """Compute each station's mean line count by ``weekday`` (0 is Monday) and hour over the full date range."""
    date = col("event_time").cast("date")
    min_date, max_date = date_bounds(lines, date)
    return lines.groupBy(
        *STATION_KEYS,
        weekday(date).alias("weekday"),
        hour("event_time").alias("order_hour"),
    ).agg(
        (F.count("*") / count_matching_weekdays(F.min(date), min_date, max_date)).alias(
            "usual_count"
        )
    )


def hourly_baseline(lines: DataFrame) -> DataFrame:
    """Compute the mean, 90th percentile and maximum of each station's line count by weekday and hour.

    Every date in the range is counted, including those with no lines in that hour. These zero counts are
    not materialized: they would rank lowest, so they only shift the index of the percentile.
    """
    date = col("event_time").cast("date")
    min_date, max_date = date_bounds(lines, date)
    grouped_by_hour = lines.groupBy(
        *STATION_KEYS, date.alias("date"), hour("event_time").alias("order_hour")
    )
    hourly_counts = grouped_by_hour.agg(F.count("*").alias("lines"))
    # The collected list is bounded: at most one count per week of history.
    series = hourly_counts.groupBy(
        *STATION_KEYS, day_name(col("date")).alias("day_name"), "order_hour"
    ).agg(
        count_matching_weekdays(F.min("date"), min_date, max_date).alias("day_count"),
        F.sum("lines").alias("order_count"),
        sort_array(collect_list("lines"), asc=False).alias("busiest_first"),
    )
    p90_index = floor_divide(col("day_count"), 10).cast("int")
    return series.withColumns(
        {
            "mean_count": col("order_count") / col("day_count"),
            "p90_count": coalesce(get("busiest_first", p90_index), lit(0)),
            "max_count": get("busiest_first", 0),
        }
    ).drop("busiest_first")


def peak_load(lines: DataFrame, span_seconds: int = 15 * MINUTE) -> DataFrame:
    """Find each station's peak line count in a sliding window of ``span_seconds``, and when it first occurred.

    A line enters the window on arrival and expires one span later, so the load is a running sum of deltas.
    The sum is partitioned into time blocks; a line that expires in the next block has its arrival replicated there.
    Lines are pre-aggregated by timestamp, so a block's size is bounded by its duration rather than its line count.
    """
    require_positive(span_seconds=span_seconds)
    arrivals = lines.groupBy(*STATION_KEYS, "event_time").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    arrival_time = col("event_time")
    expiry_time = col("event_time") + duration(span_seconds)
    arrival_seconds = to_wall_clock_seconds(arrival_time)
    block_seconds = span_seconds * _SPANS_PER_BLOCK
    arrivals = arrivals.withColumns(
        {
            "arrives_in": floor_divide(arrival_seconds, block_seconds),
            "leaves_in": floor_divide(arrival_seconds + span_seconds, block_seconds),
        }
    )

    def build_delta(block_col: str, timestamp: Column, sign: int) -> Column:
        return struct(
            col(block_col).alias("block"),
            timestamp.alias("time"),
            lit(sign).alias("sign"),
        )

    base_deltas = [
        build_delta("arrives_in", arrival_time, 1),
        build_delta("leaves_in", expiry_time, -1),
    ]
    deltas = when(col("arrives_in") == col("leaves_in"), array(*base_deltas)).otherwise(
        array(*base_deltas, build_delta("leaves_in", arrival_time, 1))
    )
    running_window = Window.partitionBy(*STATION_KEYS, "block").orderBy("time")
    running_load = (
        arrivals.select("*", inline(deltas))
        .withColumns(
            {
                col_name: F.sum(col(col_name) * col("sign")).over(running_window)
                for col_name in ("lines", "units")
            }
        )
        .where((col("sign") == 1) & (col("block") == col("arrives_in")))
    )
    peaks = running_load.groupBy(STATION_KEYS).agg(
        F.min(struct(-col("lines"), "time", "lines", "units")).alias("peak")
    )
    return peaks.select(
        *STATION_KEYS,
        col("peak.time").alias("peak_time"),
        col("peak.lines").alias("peak_order_count"),
        col("peak.units").alias("peak_quantity"),
    )


def with_queue_waits(
    lines: DataFrame, seconds_per_unit: int = MINUTE, not_before: str = "arrival"
) -> DataFrame:
    """Add ``arrival`` (in wall-clock seconds), ``wait_seconds`` and ``work_seconds`` to each line.

    Each station is a single-server FIFO queue. The recurrence ``start = max(arrival, previous finish)``
    unrolls to the cumulative prior work plus the running maximum of ``arrival - prior work``.
    Both the running sum and the running maximum can be computed in parallel over range slices.
    ``not_before`` names a column, in wall-clock seconds, that can delay a line's start beyond its arrival.
    """
    queued_lines = lines.withColumns(
        {
            "arrival": to_wall_clock_seconds(col("event_time")),
            "work_seconds": greatest("quantity", lit(0)) * seconds_per_unit,
        }
    )
    slices = RangeSlices(queued_lines, STATION_KEYS, ["arrival", "event_id"])
    running_window = slices.within.rowsBetween(Window.unboundedPreceding, 0)
    sliced_lines = slices.rows.withColumn(
        "_work_before", F.sum("work_seconds").over(running_window) - col("work_seconds")
    )
    sliced_lines = sliced_lines.withColumn(
        "_lead", greatest("arrival", not_before) - col("_work_before")
    )

    slice_stats = (
        sliced_lines.groupBy(SLICE, *STATION_KEYS)
        .agg(F.sum("work_seconds").alias("work"), F.max("_lead").alias("lead"))
        .withColumn("done", F.sum("work").over(slices.across))
        .withColumn(
            "finish",
            col("done")
            + F.max(col("lead") - col("done") + col("work")).over(slices.across),
        )
    )
    queue_state = sliced_lines.withColumn("_lead", F.max("_lead").over(running_window))
    queue_state = slices.carry(
        queue_state, slice_stats, "_busy_until", lag("finish").over(slices.across)
    )
    start_time = col("_work_before") + greatest("_lead", "_busy_until")
    return queue_state.select(
        *lines.columns,
        "arrival",
        (start_time - col("arrival")).alias("wait_seconds"),
        "work_seconds",
    )


def daily_queue_wait(lines: DataFrame, seconds_per_unit: int = MINUTE) -> DataFrame:
    """Aggregate queue wait times by station and day. Queues are not reset at midnight."""
    wait_times = with_queue_waits(
        lines.select(*STATION_KEYS, "event_id", "event_time", "quantity"),
        seconds_per_unit,
    )
    return wait_times.groupBy(
        *STATION_KEYS,
        from_wall_clock_seconds(col("arrival")).cast("date").alias("order_date"),
    ).agg(
        F.count("*").alias("order_count"),
        count_if(col("wait_seconds") > 0).alias("waiting_lines"),
        avg("wait_seconds").alias("mean_wait_seconds"),
        F.max("wait_seconds").alias("max_wait_seconds"),
    )


def order_bottlenecks(lines: DataFrame, seconds_per_unit: int = MINUTE) -> DataFrame:
    """Count the orders that each station finishes last and measure the delay it adds.

    An order is complete only when its slowest station finishes. Only multi-station orders are included.
    If two stations tie for last, neither counts as the bottleneck.
    """
    wait_times = with_queue_waits(
        lines.select(*STATION_KEYS, "order_id", "event_id", "event_time", "quantity"),
        seconds_per_unit,
    )
    finish_time = col("arrival") + col("wait_seconds") + col("work_seconds")
    completions = (
        wait_times.where(col("order_id").isNotNull())
        .groupBy(*STATION_KEYS, "order_id")
        .agg(F.max(finish_time).alias("done"))
    )
    # Each window partition is small: one row per station in an order.
    order_window = Window.partitionBy("restaurant_id", "order_id").orderBy("done")
    prev_finish = lag("done").over(order_window)
    next_finish = lead("done").over(order_window)
    multi_station_orders = completions.select(
        *STATION_KEYS,
        coalesce(prev_finish, next_finish).isNotNull().alias("is_shared"),
        when(
            next_finish.isNull() & (col("done") > prev_finish),
            col("done") - prev_finish,
        ).alias("held_seconds"),
    ).where("is_shared")
    return multi_station_orders.groupBy(STATION_KEYS).agg(
        F.count("*").alias("shared_orders"),
        F.count("held_seconds").alias("orders_held_up"),
        avg("held_seconds").alias("mean_held_seconds"),
        F.max("held_seconds").alias("max_held_seconds"),
    )


def _median(sorted_values: Column) -> Column:
    """Return the median of a sorted array."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def detect_anomalous_days(lines: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Find days on which a station's line count is an outlier for that weekday.

    The score is the distance from the median in median absolute deviations (MAD), so outliers do not
    inflate the expected spread. The MAD has a lower bound of one line. Days with no lines count as 0.
    """
    date = col("order_date")
    min_date, max_date = date_bounds(lines, date)
    daily_counts = lines.groupBy(*STATION_KEYS, date).agg(F.count("*").alias("lines"))
    # The collected map is bounded: at most one entry per week of history.
    series = daily_counts.groupBy(*STATION_KEYS, weekday(date)).agg(
        date_add(min_date, datediff(F.min(date), min_date) % 7).alias("start"),
        map_from_entries(collect_list(struct(date, "lines"))).alias("lines_on"),
    )
    day_offsets = sequence(lit(0), datediff(max_date, "start"), lit(7))
    dates = transform(day_offsets, lambda offset: date_add("start", offset))
    counts = transform(
        dates, lambda day: coalesce(try_element_at("lines_on", day), lit(0))
    )
    deviations = transform("counts", lambda count: F.abs(count - col("usual_count")))
    daily_stats = (
        series.withColumn("counts", counts)
        .withColumn("usual_count", _median(sort_array("counts")))
        .withColumn("deviations", sort_array(deviations))
        .withColumn("spread", greatest(_median(col("deviations")), lit(1.0)))
        .select(
            *STATION_KEYS,
            "start",
            "usual_count",
            "spread",
            posexplode_outer("counts").alias("week", "order_count"),
        )
    )
    return daily_stats.select(
        *STATION_KEYS,
        date_add("start", col("week") * 7).alias("order_date"),
        "order_count",
        "usual_count",
        "spread",
        ((col("order_count") - col("usual_count")) / col("spread")).alias("score"),
    ).where(F.abs("score") >= min_score)
