"""DuckDB SQL for the sales queries, except name grouping, because DuckDB computes edit distance in bytes."""

from ticketrail.plans.shared_sql import select_max_prices_sql, parse_price_lists_sql

_ORDER_CONTENTS_CTE = """
    contents AS (
        SELECT DISTINCT restaurant_id, order_id, item_name FROM order_items
        WHERE order_id IS NOT NULL AND item_name IS NOT NULL),
    all_orders AS (SELECT count(DISTINCT (restaurant_id, order_id)) FROM contents),
    items AS (SELECT item_name, count(*) AS orders FROM contents GROUP BY ALL)"""

TOP_ITEMS_PER_RESTAURANT = """
    SELECT restaurant_id,
        row_number() OVER (PARTITION BY restaurant_id ORDER BY sum(quantity) DESC, item_name NULLS FIRST) AS item_rank,
        item_name, sum(quantity)::BIGINT AS total_quantity, sum(order_item_value)::DOUBLE AS total_value
    FROM order_items GROUP BY restaurant_id, item_name QUALIFY item_rank <= 10"""

REVENUE_ROLLUP = """
    SELECT CASE grouping(restaurant_id, order_month, kitchen_station)
            WHEN 0 THEN 'station' WHEN 1 THEN 'month' WHEN 3 THEN 'restaurant' ELSE 'all' END AS rollup_level,
        restaurant_id, order_month, kitchen_station, count(*) AS order_count, count(DISTINCT order_id) AS unique_orders,
        sum(quantity)::BIGINT AS total_quantity, sum(order_item_value)::DOUBLE AS total_value
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM order_items)
    GROUP BY ROLLUP (restaurant_id, order_month, kitchen_station) HAVING count(*) > 0"""

DAILY_REVENUE_TREND = """
    WITH days AS (
        SELECT restaurant_id, order_date, count(event_id) AS order_count, coalesce(sum(order_item_value), 0) AS revenue
        FROM (
            SELECT restaurant_id,
                unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
            FROM order_items GROUP BY restaurant_id)
        LEFT JOIN order_items USING (restaurant_id, order_date)
        GROUP BY ALL)
    SELECT restaurant_id, order_date, order_count, revenue::DOUBLE AS total_revenue,
        avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS mean_revenue_7d,
        (revenue - lag(revenue, 7) OVER by_day)::DOUBLE AS weekly_change,
        (sum(revenue) OVER by_day)::DOUBLE AS running_revenue
    FROM days WINDOW by_day AS (PARTITION BY restaurant_id ORDER BY order_date)"""

ORDER_TOTALS = """
    SELECT restaurant_id, order_id, min(event_time) AS order_time, count(*) AS line_count,
        sum(quantity)::BIGINT AS total_quantity, sum(order_item_value)::DOUBLE AS total_value,
        string_agg(DISTINCT kitchen_station, ',' ORDER BY kitchen_station) AS stations,
        max(total_products) AS claimed_lines, max(total_products) = count(*) AS lines_match
    FROM order_items WHERE order_id IS NOT NULL GROUP BY restaurant_id, order_id"""

ITEM_PRICE_HISTORY = """
    WITH days AS (
        SELECT restaurant_id, item_name, order_date, product_price FROM order_items
        WHERE item_name IS NOT NULL AND product_price > 0
        GROUP BY restaurant_id, item_name, order_date, product_price
        QUALIFY row_number() OVER (
            PARTITION BY restaurant_id, item_name, order_date ORDER BY count(*) DESC, product_price DESC) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY restaurant_id, item_name ORDER BY order_date)
            - row_number() OVER (PARTITION BY restaurant_id, item_name, product_price ORDER BY order_date) AS run
        FROM days)
    SELECT restaurant_id, item_name, min(order_date) AS valid_from,
        lead(min(order_date)) OVER (PARTITION BY restaurant_id, item_name ORDER BY min(order_date)) AS valid_to,
        product_price, count(*) AS selling_days
    FROM runs GROUP BY restaurant_id, item_name, product_price, run"""

PRICE_LIST_COVERAGE = f"""
    WITH sold AS (
        SELECT restaurant_id, item_name, count(*) AS lines, count(*) FILTER (on_list IS NULL) AS off_list
        FROM order_items LEFT JOIN (
            SELECT * RENAME (lookup_product_price AS product_price), true AS on_list FROM {parse_price_lists_sql("price_lists")}
        ) USING (restaurant_id, item_name, product_price)
        GROUP BY ALL)
    SELECT restaurant_id, item_name, CASE
            WHEN lines IS NULL THEN 'listed_only' WHEN lookup_product_price IS NULL THEN 'sold_only' ELSE 'both'
        END AS coverage,
        lookup_product_price AS listed_price, coalesce(lines, 0) AS order_count, coalesce(off_list, 0) AS off_list_lines
    FROM sold FULL JOIN {select_max_prices_sql("price_lists")} USING (restaurant_id, item_name)
    WHERE item_name IS NOT NULL"""

ITEM_PAIRS = f"""
    WITH {_ORDER_CONTENTS_CTE}, held AS (FROM contents JOIN items USING (item_name))
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b, count(*) * (FROM all_orders) / (a.orders * b.orders) AS lift
    FROM held a JOIN held b USING (restaurant_id, order_id)
    WHERE a.item_name < b.item_name
    GROUP BY a.item_name, b.item_name, a.orders, b.orders HAVING count(*) >= 5"""

FREQUENT_ITEM_SETS = f"""
    WITH RECURSIVE {_ORDER_CONTENTS_CTE},
    needed AS (SELECT greatest(10, ((FROM all_orders) + 499) // 500)),
    held AS (SELECT contents.* FROM contents JOIN items USING (item_name) WHERE orders >= (FROM needed)),
    holders AS (
        SELECT restaurant_id, order_id, [item_name] AS item_names FROM held
        UNION ALL
        SELECT restaurant_id, order_id, list_append(item_names, item_name)
        FROM holders JOIN held USING (restaurant_id, order_id)
        WHERE item_name > item_names[-1]
        QUALIFY count(*) OVER (PARTITION BY item_names, item_name) >= (FROM needed))
    SELECT item_names, len(item_names)::INT AS set_size, count(*) AS set_orders, count(*) / (FROM all_orders) AS support
    FROM holders WHERE len(item_names) > 1 GROUP BY item_names"""
