"""The preparation queries in DuckDB SQL."""

from ticketrail.plans.shared_sql import (
    HISTORY_COLUMNS_SQL,
    parse_count_sql,
    enriched_lines,
    select_max_prices_sql,
    parse_price_sql,
    assign_station_sql,
    parse_timestamp_sql,
    parse_order_lines_sql,
    parse_price_lists_sql,
)

# Parse each CSV file into one row per field. A record ends at the first line break outside quotes.
_CSV_FIELDS_CTE = r"""
    tokens AS (
        SELECT file_id, restaurant_id, kind, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT *, regexp_extract_all(
            ltrim(content, chr(65279)) || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS found FROM source_files)),
    counted AS (
        SELECT *, count(*) FILTER (token LIKE '%' || chr(10)) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line,
            regexp_replace(token, '(,|\r?\n)$', '') AS written
        FROM tokens),
    fields AS (
        SELECT file_id, restaurant_id, kind,
            dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_number,
            row_number() OVER (PARTITION BY file_id, line ORDER BY place) AS field_number,
            nullif(if(written LIKE '"%', replace(written[2:-2], '""', '"'), written), '') AS value
        FROM (FROM counted QUALIFY written <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)),
    headers AS (
        SELECT file_id, field_number, CASE
            WHEN kind = 'prices' THEN CASE
                WHEN value ILIKE '%item name%' THEN 'item_name'
                WHEN value ILIKE '%price%' THEN 'lookup_product_price' END
            WHEN value ILIKE '%order number%' OR value ILIKE '%order id%' THEN 'original_order_id'
            WHEN value ILIKE '%order date%' THEN 'order_date_raw'
            WHEN value ILIKE '%item name%' THEN 'item_name'
            WHEN value ILIKE '%quantity%' THEN 'quantity'
            WHEN value ILIKE '%product price%' THEN 'product_price'
            WHEN value ILIKE '%total products%' THEN 'total_products' END AS name
        FROM fields WHERE record_number = 0),
    wanted AS (
        SELECT kind, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM (VALUES
            ('orders', [
                'original_order_id', 'order_date_raw', 'item_name', 'quantity', 'product_price', 'total_products']),
            ('prices', ['item_name', 'lookup_product_price'])) kinds (kind, names)),
    checked AS (
        SELECT file_id, restaurant_id, kind,
            coalesce(string_agg(name, ',' ORDER BY place) FILTER (times = 0), '') AS missing_columns,
            coalesce(string_agg(name, ',' ORDER BY place) FILTER (times > 1), '') AS ambiguous_columns,
            bool_and(times = 1) AS accepted
        FROM (
            SELECT file_id, restaurant_id, kind, name, place, count(field_number) AS times
            FROM source_files JOIN wanted USING (kind) LEFT JOIN headers USING (file_id, name) GROUP BY ALL)
        GROUP BY ALL)"""


def _build_records_sql(file_kind: str, *column_names: str) -> str:
    columns_sql = ", ".join(
        f"max(value) FILTER (name = '{name}') AS {name}" for name in column_names
    )
    return f"""
        WITH {_CSV_FIELDS_CTE}
        SELECT file_id, record_number, restaurant_id, {columns_sql}
        FROM fields LEFT JOIN headers USING (file_id, field_number)
        WHERE kind = '{file_kind}' AND record_number > 0 AND file_id IN (SELECT file_id FROM checked WHERE accepted)
        GROUP BY ALL"""


CHECK_FILE_HEADERS = f"WITH {_CSV_FIELDS_CTE} SELECT * FROM checked"

READ_ORDER_FILES = _build_records_sql(
    "orders",
    "original_order_id",
    "order_date_raw",
    "item_name",
    "quantity",
    "product_price",
    "total_products",
)

_PRICE_RECORDS = _build_records_sql("prices", "item_name", "lookup_product_price")

READ_PRICE_FILES = "SELECT * FROM " + parse_price_lists_sql(
    f"(SELECT * RENAME (lookup_product_price AS product_price) FROM ({_PRICE_RECORDS}))"
)

PREPARE_ORDERS = f"""
    SELECT {HISTORY_COLUMNS_SQL} FROM (
        SELECT *, row_number() OVER (
            ORDER BY event_time, restaurant_id, original_order_id NULLS FIRST, item_name NULLS FIRST,
                quantity, product_price, total_products) AS event_id
        FROM {enriched_lines(f"({READ_ORDER_FILES})", f"({READ_PRICE_FILES})")} WHERE event_time IS NOT NULL)"""

CLEAN_ORDER_LINES = f"""
    SELECT line_id, restaurant_id, order_id, original_order_id, event_time, order_date, order_hour, day_name,
        item_name, quantity, product_price, total_products
    FROM {parse_order_lines_sql("raw_order_lines")} WHERE event_time IS NOT NULL"""

PRICE_BACKFILL = f"""
    SELECT line_id, lookup_product_price, quantity, product_price, backfilled, order_item_value
    FROM {enriched_lines("raw_order_lines", parse_price_lists_sql("price_lists"))}"""

PRICE_BACKFILL_HIGHEST = f"""
    SELECT line_id, lookup_product_price, product_price, backfilled
    FROM {enriched_lines("raw_order_lines", select_max_prices_sql("price_lists"))}"""

STATION_ASSIGNMENT = f"SELECT line_id, item_name, {assign_station_sql('item_name')} AS kitchen_station FROM raw_order_lines"

RAW_QUALITY_REPORT = f"""
    SELECT restaurant_id, count(*) AS line_count, count(*) FILTER (NOT kept) AS invalid_dates,
        count(*) FILTER (kept) AS kept_lines,
        count(*) FILTER (kept AND coalesce(trim(original_order_id, ' '), '') = '') AS missing_order_ids,
        count(*) FILTER (kept AND coalesce(trim(item_name, ' '), '') = '') AS missing_item_names,
        count(*) FILTER (kept AND {parse_count_sql("quantity")} IS NULL) AS unreadable_quantities,
        count(*) FILTER (kept AND {parse_price_sql("product_price")} IS NULL) AS unreadable_prices
    FROM (SELECT *, {parse_timestamp_sql("order_date_raw")} IS NOT NULL AS kept FROM raw_order_lines)
    GROUP BY ALL"""

PRICE_LIST_CONFLICTS = f"""
    SELECT *, order_lines * (price_count - 1) AS extra_lines FROM (
        SELECT listed.*, (
            SELECT count(*) FROM raw_order_lines line
            WHERE line.restaurant_id = listed.restaurant_id AND line.item_name IS NOT DISTINCT FROM listed.item_name
        ) AS order_lines
        FROM (
            SELECT restaurant_id, item_name, count(*) AS price_count,
                min(lookup_product_price) AS lowest_price, max(lookup_product_price) AS highest_price
            FROM {parse_price_lists_sql("price_lists")} GROUP BY ALL HAVING count(*) > 1) listed)"""

REPEATED_ORDER_LINES = """
    SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, restaurant_id, original_order_id, item_name,
        count(*) AS copies
    FROM raw_order_lines
    GROUP BY restaurant_id, original_order_id, order_date_raw, item_name, quantity, product_price, total_products
    HAVING count(*) > 1"""

UNCLASSIFIED_ITEM_WORDS = rf"""
    SELECT word, count(*) FILTER (unclassified) AS unclassified_lines,
        count(DISTINCT restaurant_id) FILTER (unclassified) AS restaurants, count(*) AS all_lines
    FROM (
        SELECT DISTINCT line_id, restaurant_id, {assign_station_sql("item_name")} = 'General Kitchen' AS unclassified,
            unnest(regexp_extract_all(lower(item_name), '[\pL\pM]+')) AS word
        FROM raw_order_lines)
    GROUP BY word HAVING bool_or(unclassified)"""
