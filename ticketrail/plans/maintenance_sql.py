"""The maintenance queries in DuckDB SQL."""

from ticketrail.plans.preparation_sql import READ_PRICE_FILES
from ticketrail.plans.shared_sql import (
    EVENT_COLUMNS_SQL,
    DEDUPLICATED_EVENTS,
    HISTORY_COLUMNS_SQL,
    TOTALS_SQL,
    enriched_lines,
    assign_station_sql,
    parse_price_lists_sql,
)

_NEW_EVENTS = f"(FROM {DEDUPLICATED_EVENTS} WHERE event_id NOT IN (SELECT event_id FROM order_items))"
_UNCHANGED_EVENT_IDS = f"(SELECT event_id FROM (SELECT {EVENT_COLUMNS_SQL} FROM order_items INTERSECT FROM order_events))"

APPEND_NEW_ORDERS = f"""
    SELECT * FROM order_items
    UNION ALL
    SELECT {HISTORY_COLUMNS_SQL} FROM (
        SELECT *, (SELECT coalesce(max(event_id), 0) FROM order_items) + row_number() OVER (
            ORDER BY event_time, restaurant_id, original_order_id, line_id, product_price) AS event_id
        FROM {enriched_lines("raw_order_lines", parse_price_lists_sql("price_lists"))} ANTI JOIN order_items USING (order_id)
        WHERE event_time IS NOT NULL AND order_id IS NOT NULL)"""

UPSERT_EVENTS_INTO_HISTORY = f"""
    SELECT *, 'unchanged' AS merge_action FROM order_items ANTI JOIN order_events USING (event_id)
    UNION ALL BY NAME
    SELECT fed.*, original_order_id, CASE
        WHEN stored.event_id IS NULL THEN 'inserted'
        WHEN fed.event_id IN {_UNCHANGED_EVENT_IDS} THEN 'unchanged'
        ELSE 'updated' END AS merge_action
    FROM {DEDUPLICATED_EVENTS} fed LEFT JOIN order_items stored ON stored.event_id = fed.event_id"""

REFRESH_DAILY_WORKLOAD = f"""
    SELECT order_date, restaurant_id, kitchen_station, {TOTALS_SQL}, count(is_new) AS new_lines
    FROM (FROM order_items UNION ALL BY NAME SELECT *, true AS is_new FROM {_NEW_EVENTS})
    GROUP BY ALL"""

MERGE_PRICE_LISTS = f"""
    SELECT restaurant_id, item_name, old_price, coalesce(new_price, old_price) AS product_price, CASE
        WHEN old_price IS NULL THEN 'inserted' WHEN new_price <> old_price THEN 'updated' ELSE 'unchanged'
    END AS merge_action
    FROM (
        SELECT restaurant_id, item_name, max(lookup_product_price) FILTER (NOT received) AS old_price,
            max(lookup_product_price) FILTER (received) AS new_price
        FROM (
            SELECT *, false AS received FROM {parse_price_lists_sql("price_lists")}
            UNION ALL SELECT *, true FROM ({READ_PRICE_FILES}))
        WHERE item_name IS NOT NULL AND lookup_product_price > 0
        GROUP BY ALL)"""

RECLASSIFY_STATIONS = """
    SELECT event_id, previous_station, coalesce(kitchen_station, 'General Kitchen') AS kitchen_station, rule_id,
        previous_station <> coalesce(kitchen_station, 'General Kitchen') AS changed
    FROM (
        SELECT event_id, kitchen_station AS previous_station, (
            SELECT min(rule_id) FROM station_rules WHERE keyword <> '' AND contains(lower(item_name), lower(keyword))
        ) AS rule_id
        FROM order_items)
    LEFT JOIN station_rules USING (rule_id)"""

FACT_CSV_ROUND_TRIP = """
    SELECT * REPLACE (
        date_trunc('second', event_time) AS event_time, nullif(restaurant_id, '') AS restaurant_id,
        nullif(order_id, '') AS order_id, nullif(original_order_id, '') AS original_order_id,
        nullif(day_name, '') AS day_name, nullif(item_name, '') AS item_name,
        nullif(kitchen_station, '') AS kitchen_station)
    FROM order_items"""

RENUMBER_EVENTS = f"""
    SELECT event_id, event_time,
        row_number() OVER (ORDER BY event_time, restaurant_id, order_id NULLS FIRST, event_id) AS new_event_id
    FROM (FROM order_items UNION ALL BY NAME FROM {_NEW_EVENTS})"""

RECONCILE_FEED_WITH_HISTORY = f"""
    SELECT coalesce(stored.restaurant_id, fed.restaurant_id) AS restaurant_id,
        coalesce(stored.order_date, fed.order_date) AS order_date,
        count(same.event_id) AS matching,
        count(*) FILTER (stored.event_id = fed.event_id AND same.event_id IS NULL) AS differing,
        count(*) FILTER (fed.event_id IS NULL) AS history_only,
        count(*) FILTER (stored.event_id IS NULL) AS feed_only,
        coalesce(sum(fed.order_item_value - stored.order_item_value), 0)::DOUBLE AS value_difference
    FROM order_items stored FULL JOIN {DEDUPLICATED_EVENTS} fed ON stored.event_id = fed.event_id
    LEFT JOIN {_UNCHANGED_EVENT_IDS} same ON same.event_id = stored.event_id
    GROUP BY 1, 2"""

LOST_EVENT_RANGES = f"""
    SELECT lag(event_id) OVER ids + 1 AS first_missing_id, event_id - 1 AS last_missing_id,
        event_id - 1 - lag(event_id) OVER ids AS missing_count,
        lag(event_time) OVER ids AS time_before, event_time AS time_after
    FROM {DEDUPLICATED_EVENTS} WINDOW ids AS (ORDER BY event_id) QUALIFY missing_count > 0"""

FACT_TABLE_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS failing_rows, min(event_id) AS first_event_id
        FROM (SELECT event_id, {failure_condition} AS fails FROM order_items) WHERE fails"""
    for check_name, failure_condition in {
        "line_value": "order_item_value <> quantity * product_price",
        "calendar": "(order_date, order_hour, day_name) <> (event_time::DATE, hour(event_time), dayname(event_time))",
        "order_key": "(order_id = restaurant_id || '_' || original_order_id) IS NOT TRUE",
        "station": f"kitchen_station <> {assign_station_sql('item_name')}",
        "quantity": "quantity <= 0",
        "price": "product_price <= 0",
        "id_gap": "event_id - lag(event_id) OVER (ORDER BY event_id) > 1",
        "time_order": "lag(event_time) OVER (ORDER BY event_id) > event_time",
    }.items()
)
