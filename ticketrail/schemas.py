"""Fixed schemas for the input tables and the results passed between layers.

Timestamps are wall-clock times without a time zone. Monetary values are decimals, so totals never
depend on the order in which partitions are aggregated.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
LINE_VALUE = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def only(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema`` in the given order."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


SOURCE_FILES = build_schema(file_id=LONG, restaurant_id=TEXT, kind=TEXT, content=TEXT)

RAW_ORDER_LINES = build_schema(
    line_id=LONG,
    restaurant_id=TEXT,
    original_order_id=TEXT,
    order_date_raw=TEXT,
    item_name=TEXT,
    quantity=TEXT,
    product_price=TEXT,
    total_products=TEXT,
)

PRICE_LISTS = build_schema(restaurant_id=TEXT, item_name=TEXT, product_price=TEXT)

STATION_RULES = build_schema(rule_id=LONG, keyword=TEXT, kitchen_station=TEXT)

ORDER_ITEMS = build_schema(
    event_id=LONG,
    restaurant_id=TEXT,
    order_id=TEXT,
    original_order_id=TEXT,
    event_time=TIMESTAMP,
    order_date=DateType(),
    order_hour=IntegerType(),
    day_name=TEXT,
    item_name=TEXT,
    quantity=LONG,
    product_price=PRICE,
    total_products=LONG,
    order_item_value=LINE_VALUE,
    kitchen_station=TEXT,
)

ORDER_EVENTS = drop_fields(ORDER_ITEMS, "original_order_id")

COMPACT_EVENTS = drop_fields(
    ORDER_EVENTS, "order_date", "order_hour", "day_name", "total_products"
)

PUBLISHED_MESSAGES = build_schema(
    event_id=LONG, partition_key=TEXT, key_position=LONG, payload=TEXT
)

STREAM_RECORDS = build_schema(
    sequence_number=LONG,
    shard_id=TEXT,
    partition_key=TEXT,
    arrival_time=TIMESTAMP,
    payload=BinaryType(),
)

ARCHIVE_LINES = build_schema(line_id=LONG, ingest_run=TEXT, line=TEXT)

LINE_TOTALS = build_schema(
    order_count=LONG, total_quantity=LONG, total_value=MONEY_TOTAL
)

KITCHEN_WORKLOAD = concat_schemas(build_schema(kitchen_station=TEXT), LINE_TOTALS)

WINDOW_SUMMARY = concat_schemas(
    LINE_TOTALS,
    build_schema(
        top_kitchen_station=TEXT,
        top_station_count=LONG,
        top_food_item=TEXT,
        top_item_count=LONG,
        overload_alert=TEXT,
    ),
)

SPEED_VIEW = concat_schemas(build_schema(window_number=LONG), WINDOW_SUMMARY)

SERVING_VIEW = build_schema(
    kitchen_station=TEXT,
    historical_order_count=LONG,
    historical_quantity=LONG,
    historical_order_value=MONEY_TOTAL,
    recent_order_count=LONG,
    recent_order_value=MONEY_TOTAL,
    windows_as_top_station=LONG,
    recent_workload_percentage=DoubleType(),
    workload_status=TEXT,
)
