"""DuckDB SQL for the results of the streaming jobs after all available input is processed."""

from ticketrail.plans.kitchen_sql import EVENT_CALENDAR
from ticketrail.plans.shared_sql import (
    DEDUPLICATED_EVENTS,
    TOTALS_SQL,
    enriched_lines,
    select_max_prices_sql,
    compute_station_statuses_sql,
    summarize_windows_sql,
)


def _build_minute_windows_sql(slide_seconds: int) -> str:
    windowed_events_sql = f"""(
        SELECT *, window_start + INTERVAL 1 MINUTE AS window_end FROM (
            SELECT *, time_bucket(INTERVAL {slide_seconds} SECONDS, event_time)
                - to_seconds(unnest(range(0, 60, {slide_seconds}))) AS window_start
            FROM {DEDUPLICATED_EVENTS}))"""
    return f"SELECT * FROM {summarize_windows_sql(windowed_events_sql, 'window_start, window_end')}"


STREAM_COUNT_WINDOWS = "SELECT * FROM " + summarize_windows_sql(
    f"(SELECT *, floor((event_id - 1) / 50)::BIGINT + 1 AS window_number FROM {DEDUPLICATED_EVENTS})",
    "window_number",
)

STREAM_TUMBLING_WINDOWS = _build_minute_windows_sql(60)

STREAM_SLIDING_WINDOWS = _build_minute_windows_sql(5)

STREAM_SERVING_VIEW = "SELECT * EXCLUDE (kitchen) FROM " + compute_station_statuses_sql(
    "order_items",
    f"(SELECT *, 0 AS kitchen FROM ({STREAM_COUNT_WINDOWS}) ORDER BY window_number DESC LIMIT 10)",
)

STREAM_KITCHEN_WORKLOAD = f"""
    SELECT restaurant_id, kitchen_station, {TOTALS_SQL}, max(event_time) AS last_event_time FROM {DEDUPLICATED_EVENTS} GROUP BY ALL"""

STREAM_OVERLOAD_ALERTS = f"""
    SELECT restaurant_id, kitchen_station, time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start,
        count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
        list(event_time ORDER BY event_time)[40] AS reached_at
    FROM {DEDUPLICATED_EVENTS} GROUP BY 1, 2, 3 HAVING count(*) >= 40"""

STREAM_LOAD_AGAINST_HISTORY = f"""
    WITH live AS (
        SELECT restaurant_id, kitchen_station, date_trunc('hour', event_time) AS hour_start,
            dayname(event_time) AS weekday, hour(event_time) AS hour, count(*) AS order_count
        FROM {DEDUPLICATED_EVENTS} GROUP BY ALL),
    past AS (
        SELECT restaurant_id, kitchen_station, dayname(event_time) AS weekday, hour(event_time) AS hour,
            count(*) AS lines
        FROM order_items GROUP BY ALL),
    weekdays AS (SELECT dayname(date) AS weekday, count(*) AS days FROM {EVENT_CALENDAR} GROUP BY ALL)
    SELECT restaurant_id, kitchen_station, hour_start, order_count, coalesce(lines / days, 0) AS usual_count,
        order_count / (lines / days) AS load_ratio
    FROM live LEFT JOIN past USING (restaurant_id, kitchen_station, weekday, hour) LEFT JOIN weekdays USING (weekday)"""

STREAM_RUSH_SESSIONS = f"""
    SELECT restaurant_id, min(event_time) AS session_start, max(event_time) AS session_end, {TOTALS_SQL},
        count(DISTINCT order_id) AS unique_orders
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTES) OVER (PARTITION BY restaurant_id ORDER BY event_time)
            AS session
        FROM (
            SELECT *, event_time - lag(event_time) OVER (PARTITION BY restaurant_id ORDER BY event_time) AS pause
            FROM {DEDUPLICATED_EVENTS}))
    GROUP BY restaurant_id, session"""

STREAM_ORDER_COMPLETION = f"""
    SELECT restaurant_id, order_id, min(event_time) AS order_time, count(*) AS received_lines,
        max(total_products) AS expected_lines, sum(order_item_value)::DOUBLE AS total_value, CASE
            WHEN expected_lines <= 0 THEN 'unknown'
            WHEN received_lines = expected_lines THEN 'complete'
            WHEN received_lines < expected_lines THEN 'short'
            ELSE 'over' END AS order_status
    FROM {DEDUPLICATED_EVENTS} WHERE order_id IS NOT NULL GROUP BY restaurant_id, order_id"""

STREAM_PREPARE_LINES = f"""
    SELECT line_id, restaurant_id, order_id, original_order_id, event_time, order_date, order_hour, day_name,
        item_name, quantity, product_price, total_products, order_item_value, kitchen_station
    FROM {enriched_lines("raw_order_lines", select_max_prices_sql("price_lists"))} WHERE event_time IS NOT NULL"""
