"""DuckDB reference SQL for the kitchen load queries."""

from ticketrail.plans.shared_sql import assign_count_windows_sql

_STATION_WINDOWS = f"""(
    SELECT restaurant_id, window_number, kitchen_station, count(*) AS lines,
        min(event_time) AS start_time, max(event_time) AS end_time
    FROM {assign_count_windows_sql("order_items", "restaurant_id")} GROUP BY ALL)"""


def _calendar_sql(date_expr: str) -> str:
    return f"(SELECT unnest(generate_series(min({date_expr}), max({date_expr}), INTERVAL 1 DAY))::DATE AS date FROM order_items)"


EVENT_CALENDAR = _calendar_sql("event_time::DATE")

SLIDING_COUNT_ALERTS = """
    SELECT event_id, restaurant_id, kitchen_station, event_time,
        len(list_filter(stations, lambda station: station = kitchen_station)) AS station_count, window_first_event_id
    FROM (
        SELECT *, list(kitchen_station) OVER recent AS stations, min(event_id) OVER recent AS window_first_event_id
        FROM order_items WINDOW recent AS (PARTITION BY restaurant_id ORDER BY event_id ROWS 49 PRECEDING))
    WHERE station_count >= 40"""

OVERLOAD_EPISODES = f"""
    SELECT restaurant_id, min(window_number) AS first_window, max(window_number) AS last_window, kitchen_station,
        sum(lines)::BIGINT AS station_lines, max(lines) AS peak_count,
        min(start_time) AS start_time, max(end_time) AS end_time
    FROM (
        SELECT *, window_number - row_number() OVER (
            PARTITION BY restaurant_id, kitchen_station ORDER BY window_number) AS episode
        FROM {_STATION_WINDOWS} WHERE lines >= 40)
    GROUP BY restaurant_id, kitchen_station, episode"""

ALERT_THRESHOLD_SWEEP = f"""
    WITH tops AS (SELECT restaurant_id, window_number, max(lines) AS lines FROM {_STATION_WINDOWS} GROUP BY ALL)
    SELECT threshold::INT AS threshold, count(lines) AS alert_windows,
        count(DISTINCT restaurant_id) AS alert_restaurants,
        count(lines) / (SELECT greatest(count(*), 1) FROM tops) AS alert_share
    FROM generate_series(1, 50) thresholds (threshold) LEFT JOIN tops ON lines >= threshold
    GROUP BY threshold"""

STATION_HOURLY_BASELINE = f"""
    WITH hours AS (
        SELECT restaurant_id, kitchen_station, dayname(event_time) AS day_name, hour(event_time)::INT AS order_hour,
            event_time::DATE AS date, count(*) AS lines
        FROM order_items GROUP BY ALL)
    SELECT restaurant_id, kitchen_station, day_name, order_hour, count(*) AS day_count,
        sum(lines)::BIGINT AS order_count, avg(coalesce(lines, 0)) AS mean_count,
        list(coalesce(lines, 0) ORDER BY lines NULLS FIRST)[(9 * count(*) + 9) // 10] AS p90_count,
        max(lines) AS max_count
    FROM (SELECT DISTINCT * EXCLUDE (date, lines) FROM hours)
    JOIN {EVENT_CALENDAR} ON dayname(date) = day_name
    LEFT JOIN hours USING (restaurant_id, kitchen_station, day_name, order_hour, date)
    GROUP BY restaurant_id, kitchen_station, day_name, order_hour"""

STATION_PEAK_LOAD = """
    SELECT * FROM (
        SELECT restaurant_id, kitchen_station, event_time AS peak_time, count(*) OVER span AS peak_order_count,
            (sum(quantity) OVER span)::BIGINT AS peak_quantity
        FROM order_items
        WINDOW span AS (
            PARTITION BY restaurant_id, kitchen_station ORDER BY epoch_us(event_time) RANGE 899999999 PRECEDING))
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, kitchen_station ORDER BY peak_order_count DESC, peak_time) = 1"""

_LINE_WAIT_TIMES = """(
    SELECT *, work_before + max(arrival - work_before) OVER queue - arrival AS wait
    FROM (
        SELECT *, sum(work) OVER (PARTITION BY restaurant_id, kitchen_station ORDER BY arrival, event_id) - work
            AS work_before
        FROM (
            SELECT *, epoch(date_trunc('second', event_time))::BIGINT AS arrival, 60 * greatest(quantity, 0) AS work
            FROM order_items))
    WINDOW queue AS (PARTITION BY restaurant_id, kitchen_station ORDER BY arrival, event_id))"""

STATION_QUEUE_WAIT = f"""
    SELECT restaurant_id, kitchen_station, event_time::DATE AS order_date, count(*) AS order_count,
        count(*) FILTER (wait > 0) AS waiting_lines, avg(wait) AS mean_wait_seconds,
        max(wait)::BIGINT AS max_wait_seconds
    FROM {_LINE_WAIT_TIMES} GROUP BY 1, 2, 3"""

ORDER_BOTTLENECKS = f"""
    WITH parts AS (
        SELECT restaurant_id, kitchen_station, order_id, max(arrival + wait + work)::BIGINT AS done
        FROM {_LINE_WAIT_TIMES} GROUP BY ALL)
    SELECT restaurant_id, kitchen_station, count(*) AS shared_orders, count(*) FILTER (held > 0) AS orders_held_up,
        avg(held) FILTER (held > 0) AS mean_held_seconds, max(held) FILTER (held > 0) AS max_held_seconds
    FROM (
        SELECT restaurant_id, own.kitchen_station, min(own.done - other.done) AS held
        FROM parts own JOIN parts other USING (restaurant_id, order_id)
        WHERE own.kitchen_station <> other.kitchen_station
        GROUP BY restaurant_id, own.kitchen_station, order_id)
    GROUP BY ALL"""

UNUSUAL_STATION_DAYS = f"""
    WITH days AS (
        SELECT restaurant_id, kitchen_station, order_date, count(event_id) AS order_count
        FROM (
            SELECT *, unnest((SELECT list(date) FROM {_calendar_sql("order_date")})) AS order_date
            FROM (SELECT DISTINCT restaurant_id, kitchen_station FROM order_items))
        LEFT JOIN order_items USING (restaurant_id, kitchen_station, order_date)
        GROUP BY ALL),
    usual AS (
        SELECT *, median(order_count) OVER (PARTITION BY restaurant_id, kitchen_station, dayname(order_date))
            AS usual_count
        FROM days),
    spreads AS (
        SELECT *, greatest(1, median(abs(order_count - usual_count)) OVER (
            PARTITION BY restaurant_id, kitchen_station, dayname(order_date))) AS spread
        FROM usual)
    SELECT *, (order_count - usual_count) / spread AS score FROM spreads WHERE abs(score) >= 5"""
