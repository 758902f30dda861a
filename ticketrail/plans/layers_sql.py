"""The batch, speed and serving queries in DuckDB SQL."""

from ticketrail.plans.preparation_sql import PREPARE_ORDERS
from ticketrail.plans.shared_sql import (
    ARCHIVED_EVENTS,
    TOTALS_SQL,
    assign_count_windows_sql,
    recent_windows,
    compute_station_statuses_sql,
    summarize_windows_sql,
)


def _build_serving_view_sql(history_sql: str) -> str:
    statuses_sql = compute_station_statuses_sql("history", recent_windows("history"))
    return f"WITH history AS ({history_sql}) SELECT * EXCLUDE (kitchen) FROM {statuses_sql}"


BATCH_REPORTS = f"""
    SELECT 'kitchen_workload' AS report, row_number() OVER (ORDER BY count(*) DESC, kitchen_station) AS report_rank,
        kitchen_station AS group_value, {TOTALS_SQL}
    FROM order_items GROUP BY kitchen_station
    UNION ALL
    SELECT 'orders_by_restaurant', row_number() OVER (ORDER BY count(*) DESC, restaurant_id),
        restaurant_id, count(*), NULL, NULL
    FROM order_items GROUP BY restaurant_id
    UNION ALL
    SELECT 'orders_by_hour', row_number() OVER (ORDER BY order_hour), order_hour::VARCHAR, count(*), NULL, NULL
    FROM order_items GROUP BY order_hour
    UNION ALL
    SELECT 'popular_items', row_number() OVER (ORDER BY sum(quantity) DESC, item_name NULLS FIRST) AS place,
        item_name, NULL, sum(quantity)::BIGINT, NULL
    FROM order_items GROUP BY item_name QUALIFY place <= 10
    UNION ALL
    SELECT 'revenue_by_restaurant', row_number() OVER (ORDER BY sum(order_item_value) DESC, restaurant_id),
        restaurant_id, NULL, NULL, sum(order_item_value)::DOUBLE
    FROM order_items GROUP BY restaurant_id"""

DATASET_PROFILE = """
    SELECT count(*) AS total_rows, count(DISTINCT order_id) AS unique_orders, count(DISTINCT item_name) AS unique_items,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM order_items"""

VALUE_FREQUENCIES = """
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, column_value) AS frequency_rank
    FROM (
        SELECT 'restaurant_id' AS column_name, restaurant_id AS column_value, count(*) AS row_count
        FROM order_items GROUP BY ALL
        UNION ALL
        SELECT 'kitchen_station', kitchen_station, count(*) FROM order_items GROUP BY ALL)"""

SPEED_VIEW = f"SELECT * EXCLUDE (kitchen) FROM {recent_windows('order_items')}"

SPEED_RUN_SUMMARY = f"""
    SELECT count(*) AS total_windows, coalesce(sum(order_count), 0)::BIGINT AS total_records,
        coalesce(sum(total_value::DECIMAL(38, 2)), 0)::DOUBLE AS total_value,
        count(*) FILTER (overload_alert = 'YES') AS alerts_raised
    FROM ({SPEED_VIEW})"""

HISTORY_COUNT_WINDOWS = f"SELECT * FROM {summarize_windows_sql(assign_count_windows_sql('order_items'), 'window_number')}"

_RESTAURANT_WINDOWS = recent_windows("order_items", "restaurant_id")

RESTAURANT_SPEED_VIEWS = (
    f"SELECT * RENAME (kitchen AS restaurant_id) FROM {_RESTAURANT_WINDOWS}"
)

SERVING_VIEW = _build_serving_view_sql("FROM order_items")

WORKLOAD_STATUS_COUNTS = (
    f"SELECT workload_status, count(*) AS stations FROM ({SERVING_VIEW}) GROUP BY ALL"
)

RESTAURANT_SERVING_VIEWS = f"""
    SELECT * RENAME (kitchen AS restaurant_id)
    FROM {compute_station_statuses_sql("order_items", _RESTAURANT_WINDOWS, "restaurant_id")}"""

RECENT_STATION_LOAD = """
    SELECT restaurant_id, kitchen_station, count(*) FILTER (age <= 500) AS recent_order_count,
        coalesce(sum(quantity) FILTER (age <= 500), 0)::BIGINT AS recent_quantity,
        coalesce(sum(order_item_value) FILTER (age <= 500), 0)::DOUBLE AS recent_value,
        count(*) FILTER (age <= 500) / least(max(lines), 500) AS recent_share, count(*) / max(lines) AS historical_share
    FROM (
        SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY event_id DESC) AS age,
            count(*) OVER (PARTITION BY restaurant_id) AS lines
        FROM order_items)
    GROUP BY restaurant_id, kitchen_station"""

DAILY_STATUS_HISTORY = f"""
    WITH snapshots AS (
        SELECT as_of, event_id, kitchen_station, item_name, quantity, order_item_value
        FROM (SELECT DISTINCT order_date AS as_of FROM order_items) JOIN order_items ON order_date <= as_of)
    SELECT kitchen AS order_date, kitchen_station, historical_order_count, recent_order_count,
        windows_as_top_station, workload_status
    FROM {compute_station_statuses_sql("snapshots", recent_windows("snapshots", "as_of"), "as_of")}"""

RUN_ALL_LAYERS = _build_serving_view_sql(PREPARE_ORDERS)

SERVE_FROM_ARCHIVE = _build_serving_view_sql(
    f"""
    SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(order_item_value, 0) AS order_item_value)
    FROM {ARCHIVED_EVENTS} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1"""
)

PUBLISH_RESULT_ZONES = """
    SELECT unnest([
            'combined_orders', 'batch_orders_by_restaurant', 'batch_orders_by_hour', 'batch_popular_items',
            'batch_revenue_by_restaurant', 'batch_kitchen_workload', 'speed_layer_results', 'serving_view'
        ]) AS table_name,
        unnest(['processed'] || repeat(['batch-results'], 5) || ['speed-results', 'serving-results']) AS zone,
        unnest([
            lines, restaurants, hours, least(items, 10), restaurants, stations, (least(lines, 500) + 49) // 50, stations
        ]) AS row_count,
        'published' AS status
    FROM (
        SELECT count(*) AS lines, count(DISTINCT restaurant_id) AS restaurants, count(DISTINCT order_hour) AS hours,
            count(DISTINCT [item_name]) AS items, count(DISTINCT kitchen_station) AS stations
        FROM order_items)"""
