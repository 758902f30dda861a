"""Order event serialisation: encode events, decode stream messages and format archive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    min_by,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField

from ticketrail import schemas
from ticketrail.functions.json_text import (
    is_json,
    json_fields,
    json_object,
    fast_parse_json,
    decode_utf8_lossy,
)
from ticketrail.functions.reuse import prevent_pushdown
from ticketrail.operators.ordering import count_and_sample, with_row_number
from ticketrail.operators.ranking import top_n_per_group

EVENT_COLUMNS = schemas.ORDER_EVENTS.names

# Field that holds a non-JSON message in the archive.
RAW_FIELD = "raw_data"

# Default row limits for previewing events and peeking at a shard.
PREVIEW_EVENTS = 50
PEEK_RECORDS = 20


def _default_value(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return lit(0).cast(field.dataType)
    return lit(0.0 if isinstance(field.dataType, DecimalType) else "")


def to_events(lines: DataFrame) -> DataFrame:
    """Select the 13 event fields, defaulting columns missing from ``lines`` to 0, 0.0 or an empty string."""
    defaults = {
        field.name: _default_value(field)
        for field in schemas.ORDER_EVENTS
        if field.name not in lines.columns
    }
    return lines.withColumns(defaults).select(EVENT_COLUMNS)


def event_payload() -> Column:
    """Serialise a row's event fields to JSON."""
    return json_object(*map(col, EVENT_COLUMNS)).alias("payload")


def compact_payload(lines: DataFrame) -> Column:
    """Serialise the nine compact event fields to JSON, writing null for columns missing from ``lines``."""
    null_value = lit(None).cast("string")
    fields = [
        col(name) if name in lines.columns else null_value.alias(name)
        for name in schemas.COMPACT_EVENTS.names
    ]
    return json_object(*fields).alias("payload")


def to_keyed_messages(lines: DataFrame) -> DataFrame:
    """Convert lines to JSON messages keyed by restaurant, sorted by key and by position within each key."""
    events = to_events(lines)
    row_count, sample = count_and_sample(events.select("restaurant_id", "event_id"))
    numbered_events = with_row_number(
        events, ["event_id"], ["restaurant_id"], "key_position", row_count, sample
    )
    return numbered_events.select(
        "event_id",
        col("restaurant_id").alias("partition_key"),
        "key_position",
        event_payload(),
    )


def decode_events(messages: DataFrame, column: str = "payload") -> DataFrame:
    """Add a ``status`` and the typed event fields to every message, including invalid ones.

    An ``event`` is a JSON object with an integer ``event_id`` and a valid ``event_time``. Any other
    JSON value is ``other_json``, and invalid JSON is ``malformed``; for both, all event fields are null.
    """
    fields = col("_fields")
    has_required_fields = (
        fields["event_id"].isNotNull() & fields["event_time"].isNotNull()
    )
    status = (
        when(has_required_fields, "event")
        .when(fields.isNotNull(), "other_json")
        .otherwise("malformed")
    )
    parsed = messages.withColumn(
        "_quick", prevent_pushdown(fast_parse_json(col(column), schemas.ORDER_EVENTS))
    )
    parsed = parsed.withColumn(
        "_fields", prevent_pushdown(json_fields(column, "_quick", schemas.ORDER_EVENTS))
    )
    event = when(has_required_fields, fields).alias("_event")
    return parsed.select("*", event).select(
        *messages.columns, status.alias("status"), "_event.*"
    )


def is_event() -> Column:
    """Return a predicate matching the valid events in the output of :func:`decode_events`."""
    return col("status") == "event"


def fill_missing_amounts(events: DataFrame) -> DataFrame:
    """Replace null ``quantity`` and ``order_item_value`` with 0 in decoded events."""
    amount_fields = [
        schemas.ORDER_EVENTS[name] for name in ("quantity", "order_item_value")
    ]
    return events.withColumns(
        {
            field.name: coalesce(field.name, lit(0).cast(field.dataType))
            for field in amount_fields
        }
    )


def parse_event_records(records: DataFrame) -> DataFrame:
    """Parse raw stream records and return the valid events in the typed feed's schema."""
    return fill_missing_amounts(
        decode_events(records).where(is_event()).select(EVENT_COLUMNS)
    )


def deduplicate_events(events: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the lowest ``order_by`` value and adding a ``copies`` count."""
    values = struct(*[name for name in events.columns if name != "event_id"])
    deduplicated = events.groupBy("event_id").agg(
        min_by(values, order_by).alias("first"), count("*").alias("copies")
    )
    return deduplicated.select("event_id", "first.*", "copies")


def with_archive_line(messages: DataFrame) -> DataFrame:
    """Add each payload's JSONL archive ``line`` and a ``wrapped`` flag.

    Valid JSON is kept as is, with line breaks replaced by spaces. Other payloads are wrapped in an object to avoid data loss.
    """
    payload_text = decode_utf8_lossy(col("payload"))
    single_line = col("payload").cast("string")
    for line_break in "\r\n":
        single_line = replace(single_line, lit(line_break), lit(" "))
    line = when(col("wrapped"), json_object(payload_text.alias(RAW_FIELD))).otherwise(
        single_line
    )
    return messages.withColumn("wrapped", ~is_json(col("payload"))).withColumn(
        "line", line
    )


def archived_content() -> Column:
    """Extract the message text from an archive ``line``, unwrapping it if ``wrapped`` is true."""
    unwrapped = from_json("line", schemas.build_schema(**{RAW_FIELD: schemas.TEXT}))[
        RAW_FIELD
    ]
    return when(col("wrapped"), unwrapped).otherwise(col("line"))


def peek_shards(records: DataFrame, max_records: int = PEEK_RECORDS) -> DataFrame:
    """Return the oldest records in each shard as text, without advancing any consumer offset."""
    oldest_records = top_n_per_group(
        records, ["sequence_number"], max_records, ["shard_id"], "shard_position"
    )
    payload_text = decode_utf8_lossy(col("payload")).alias("payload_text")
    return oldest_records.select(
        "shard_id", "shard_position", "sequence_number", "partition_key", payload_text
    )
