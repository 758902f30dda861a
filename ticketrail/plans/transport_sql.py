"""DuckDB SQL for the transport queries, except those that return JSON text, invalid bytes or timings."""

from ticketrail.plans.shared_sql import (
    ARCHIVED_EVENTS,
    EVENT_COLUMNS_SQL,
    EVENT_RECORDS,
)

EVENT_ROUND_TRIP = """
    SELECT * EXCLUDE (original_order_id) REPLACE (date_trunc('second', event_time) AS event_time) FROM order_items"""

COMPACT_ARCHIVE = f"""
    SELECT {EVENT_COLUMNS_SQL}, ingest_run, count(*) OVER (PARTITION BY event_id) AS copies
    FROM {ARCHIVED_EVENTS} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1"""

INGEST_COUNTERS = """
    SELECT shard_id, date_trunc('hour', arrival_time) AS hour_start, count(*) AS processed,
        count(*) FILTER (json_valid(try(decode(payload))) IS NOT TRUE) AS failed,
        sum(octet_length(payload))::BIGINT AS payload_bytes, count(*) / 3600 AS records_per_second
    FROM stream_records GROUP BY ALL"""

STREAM_UNIQUE_EVENTS = f"""
    SELECT {EVENT_COLUMNS_SQL}, sequence_number
    FROM {EVENT_RECORDS} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sequence_number) = 1"""

STREAM_LATE_EVENTS = f"""
    SELECT *, date_diff('second', event_time, newest_seen) AS seconds_behind
    FROM (
        SELECT sequence_number, shard_id, event_id, event_time, max(event_time) OVER (
            PARTITION BY shard_id ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_seen
        FROM {EVENT_RECORDS})
    WHERE event_time < newest_seen - INTERVAL 600 SECONDS"""
