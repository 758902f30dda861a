"""DuckDB SQL fragments shared by several queries."""

from ticketrail.operators.events import EVENT_COLUMNS
from ticketrail.operators.stations import DEFAULT_STATION, STATION_KEYWORDS
from ticketrail.schemas import ORDER_ITEMS

HISTORY_COLUMNS_SQL = ", ".join(ORDER_ITEMS.names)
EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)

DEDUPLICATED_EVENTS = "(SELECT DISTINCT * FROM order_events)"

TOTALS_SQL = """count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
    sum(order_item_value)::DOUBLE AS total_value"""


def _extract_number_sql(expr: str) -> str:
    return rf"nullif(regexp_extract({expr}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')"


def parse_count_sql(expr: str) -> str:
    """Return SQL that parses a string as a number truncated to an integer, or null if invalid."""
    return f"TRY_CAST(trunc(TRY_CAST({_extract_number_sql(expr)} AS DECIMAL(38, 18))) AS BIGINT)"


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses a string as a decimal price, or null if invalid."""
    return f"TRY_CAST({_extract_number_sql(expr)} AS DECIMAL(12, 2))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as an order timestamp, or null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:[0-5]\d)?)? *')
        THEN try_strptime(trim({expr}), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
        WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:[0-5]\d)?)? *')
        THEN try_strptime(replace(trim({expr}), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
    END"""


def assign_station_sql(item_name: str) -> str:
    """Return SQL that maps an item name to a kitchen station using the built-in keywords."""
    cases = " ".join(
        f"WHEN regexp_matches(lower({item_name}), '{'|'.join(keywords)}') THEN '{station}'"
        for station, keywords in STATION_KEYWORDS.items()
    )
    return f"CASE {cases} ELSE '{DEFAULT_STATION}' END"


def parse_price_lists_sql(price_lists: str) -> str:
    """Return SQL that parses price lists into distinct restaurant, item and price rows."""
    return f"""(
        SELECT DISTINCT restaurant_id, item_name, coalesce({parse_price_sql("product_price")}, 0) AS lookup_product_price
        FROM {price_lists})"""


def select_max_prices_sql(price_lists: str) -> str:
    """Return SQL that selects the maximum list price per restaurant and item."""
    return f"""(
        SELECT restaurant_id, item_name, max(lookup_product_price) AS lookup_product_price
        FROM {parse_price_lists_sql(price_lists)} GROUP BY ALL)"""


def parse_order_lines_sql(raw_lines: str) -> str:
    """Return SQL that parses raw order lines into typed columns, keeping rows without a valid date."""
    return f"""(
        SELECT * REPLACE (
                coalesce({parse_count_sql("quantity")}, 0) AS quantity,
                coalesce({parse_price_sql("product_price")}, 0) AS product_price,
                coalesce({parse_count_sql("total_products")}, 0) AS total_products),
            restaurant_id || '_' || original_order_id AS order_id, event_time::DATE AS order_date,
            hour(event_time)::INT AS order_hour, dayname(event_time) AS day_name
        FROM (SELECT *, {parse_timestamp_sql("order_date_raw")} AS event_time FROM {raw_lines}))"""


def enriched_lines(raw_lines: str, prices: str) -> str:
    """Return SQL that parses order lines, backfills zero prices and adds list price, line value and station."""
    return f"""(
        SELECT *, TRY_CAST(quantity::DECIMAL(19) * product_price AS DECIMAL(18, 2)) AS order_item_value,
            {assign_station_sql("item_name")} AS kitchen_station
        FROM (
            SELECT coalesce(line.product_price = 0 AND lookup_product_price > 0, false) AS backfilled,
                lookup_product_price,
                line.* REPLACE (if(backfilled, lookup_product_price, line.product_price) AS product_price)
            FROM {parse_order_lines_sql(raw_lines)} line LEFT JOIN {prices} listed
                ON line.restaurant_id = listed.restaurant_id
                AND line.item_name IS NOT DISTINCT FROM listed.item_name))"""


def assign_count_windows_sql(lines: str, group_key: str = "0") -> str:
    """Return SQL that adds ``group_key`` as ``kitchen`` and assigns each group's lines to 50-row tumbling windows."""
    return f"""(
        SELECT *, {group_key} AS kitchen,
            (row_number() OVER (PARTITION BY {group_key} ORDER BY event_id) - 1) // 50 + 1 AS window_number
        FROM {lines})"""


def recent_windows(lines: str, group_key: str = "0") -> str:
    """Return SQL that builds the speed view from the latest 500 lines of each group."""
    latest_lines = f"(FROM {lines} QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY event_id DESC) <= 500)"
    return summarize_windows_sql(
        assign_count_windows_sql(latest_lines, group_key), "kitchen, window_number"
    )


def summarize_windows_sql(lines: str, window_keys: str) -> str:
    """Return SQL that computes speed layer metrics per window. ``lines`` must have the ``window_keys`` columns."""

    def top_value_sql(column: str) -> str:
        return f"""(
            SELECT {window_keys}, {column} AS name, count(*) AS lines FROM windowed WHERE {column} IS NOT NULL
            GROUP BY {window_keys}, {column}
            QUALIFY row_number() OVER (PARTITION BY {window_keys} ORDER BY count(*) DESC, min(event_id)) = 1)"""

    return f"""(
        WITH windowed AS {lines}
        SELECT totals.*,
            coalesce(station.name, 'Unknown') AS top_kitchen_station, coalesce(station.lines, 0) AS top_station_count,
            coalesce(item.name, 'Unknown') AS top_food_item, coalesce(item.lines, 0) AS top_item_count,
            if(station.lines >= 40, 'YES', 'NO') AS overload_alert
        FROM (SELECT {window_keys}, {TOTALS_SQL} FROM windowed GROUP BY ALL) totals
        LEFT JOIN {top_value_sql("kitchen_station")} station USING ({window_keys})
        LEFT JOIN {top_value_sql("item_name")} item USING ({window_keys}))"""


def compute_station_statuses_sql(
    lines: str, window_summaries: str, group_key: str = "0"
) -> str:
    """Return SQL that builds the serving view per ``kitchen`` from its order lines and recent window summaries."""
    return f"""(
        SELECT *,
            coalesce(round_even(100.0 * recent_order_count / nullif(sum(recent_order_count) OVER own, 0), 2), 0)::DOUBLE
                AS recent_workload_percentage,
            CASE WHEN recent_order_count = 0 THEN 'Normal'
                WHEN 10 * recent_order_count >= 6 * max(recent_order_count) OVER own THEN 'Overloaded'
                WHEN 10 * recent_order_count >= 3 * max(recent_order_count) OVER own THEN 'Busy'
                ELSE 'Normal' END AS workload_status
        FROM (
            SELECT past.kitchen, kitchen_station, past.order_count AS historical_order_count,
                past.total_quantity AS historical_quantity, past.total_value AS historical_order_value,
                coalesce(sum(top_station_count), 0)::BIGINT AS recent_order_count,
                coalesce(sum(won.total_value::DECIMAL(38, 2)), 0)::DOUBLE AS recent_order_value,
                count(window_number) AS windows_as_top_station
            FROM (SELECT {group_key} AS kitchen, kitchen_station, {TOTALS_SQL} FROM {lines} GROUP BY ALL) past
            LEFT JOIN {window_summaries} won
                ON won.kitchen = past.kitchen AND top_kitchen_station = kitchen_station AND top_station_count > 0
            GROUP BY ALL)
        WINDOW own AS (PARTITION BY kitchen))"""


def decode_events_sql(messages: str, json_expr: str) -> str:
    """Return SQL that parses ``json_expr`` into typed event fields and drops messages that are not events."""

    def json_field(name: str, *json_types: str) -> str:
        return f"CASE WHEN json_type(document, '$.{name}') IN {list(json_types)} THEN document ->> '$.{name}' END"

    def string_field(name: str) -> str:
        return f"{json_field(name, 'VARCHAR')} AS {name}"

    def int_field(name: str, sql_type: str = "BIGINT") -> str:
        return (
            f"TRY_CAST({json_field(name, 'BIGINT', 'UBIGINT')} AS {sql_type}) AS {name}"
        )

    def decimal_field(name: str, precision: int) -> str:
        return f"TRY_CAST({json_field(name, 'BIGINT', 'UBIGINT', 'DOUBLE')} AS DECIMAL({precision}, 2)) AS {name}"

    def regex_field(name: str, pattern: str, sql_type: str) -> str:
        return f"TRY_CAST(regexp_extract({json_field(name, 'VARCHAR')}, '^{pattern}$') AS {sql_type}) AS {name}"

    date_pattern = r"\d{4}-\d\d-\d\d"
    timestamp_pattern = date_pattern + r" ([01]\d|2[0-3]):\d\d:[0-5]\d"
    return f"""(
        FROM (
            SELECT * EXCLUDE (document), {int_field("event_id")}, {string_field("restaurant_id")}, {string_field("order_id")},
                {regex_field("event_time", timestamp_pattern, "TIMESTAMP")}, {regex_field("order_date", date_pattern, "DATE")},
                {int_field("order_hour", "INT")}, {string_field("day_name")}, {string_field("item_name")}, {int_field("quantity")},
                {decimal_field("product_price", 12)}, {int_field("total_products")}, {decimal_field("order_item_value", 18)},
                {string_field("kitchen_station")}
            FROM (SELECT *, if(json_valid({json_expr}), {json_expr}, NULL) AS document FROM {messages}))
        WHERE event_id IS NOT NULL AND event_time IS NOT NULL)"""


EVENT_RECORDS = decode_events_sql("stream_records", "try(decode(payload))")
ARCHIVED_EVENTS = decode_events_sql("archive_lines", "line")
