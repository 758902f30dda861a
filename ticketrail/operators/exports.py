"""Parse whole CSV files into rows, resolving columns from each file's own header."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from ticketrail.functions.csv_text import (
    field_value,
    first_record,
    split_fields,
    split_records,
)
from ticketrail.functions.reuse import prevent_pushdown
from ticketrail.operators.partitioning import is_underpartitioned, shuffle_partitions

# Standard columns for each file kind, with the header substrings that identify them.
# A header field maps to the first column that it matches.
HEADER_PHRASES = {
    "orders": {
        "original_order_id": ["order number", "order id"],
        "order_date_raw": ["order date"],
        "item_name": ["item name"],
        "quantity": ["quantity"],
        "product_price": ["product price"],
        "total_products": ["total products"],
    },
    "prices": {
        "item_name": ["item name"],
        "lookup_product_price": ["price"],
    },
}

LARGE_FILE_BYTES = 4 * 2**20


@cache
def _standard_header(kind: str) -> Column:
    """Map each header field to its standard column name, or to an empty string if none matches."""

    def to_standard_name(field: Column) -> Column:
        matches = [
            when(field.contains(phrase), column)
            for column, phrases in HEADER_PHRASES[kind].items()
            for phrase in phrases
        ]
        return coalesce(*matches, lit(""))

    return transform(
        split_fields(lower(first_record(col("content")))), to_standard_name
    )


def _header_occurrences(column: Column) -> Column:
    return size("header") - size(array_remove("header", column))


def _with_header(source_files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter to the given file kinds and add the standardised ``header`` and the required columns (``wanted``)."""
    kind = col("kind")
    header = coalesce(*[when(kind == name, _standard_header(name)) for name in kinds])
    required_columns = coalesce(
        *[when(kind == name, lit(list(HEADER_PHRASES[name]))) for name in kinds]
    )
    return (
        source_files.where(kind.isin(*kinds))
        .withColumn("header", prevent_pushdown(header))
        .withColumn("wanted", required_columns)
    )


def _has_valid_header() -> Column:
    return forall("wanted", lambda column: _header_occurrences(column) == 1)


def check_headers(source_files: DataFrame) -> DataFrame:
    """Validate the header of each order and price file, reporting missing and ambiguous standard columns."""
    validation_columns = {
        "missing_columns": array_join(
            F.filter("wanted", lambda column: _header_occurrences(column) == 0), ","
        ),
        "ambiguous_columns": array_join(
            F.filter("wanted", lambda column: _header_occurrences(column) > 1), ","
        ),
        "accepted": _has_valid_header(),
    }
    first_chunks = source_files.where(_record_offset(source_files) == 0).drop(
        "records_before"
    )
    return (
        _with_header(first_chunks, list(HEADER_PHRASES))
        .withColumns(validation_columns)
        .drop("content", "header", "wanted")
    )


def _record_offset(source_files: DataFrame) -> Column:
    """Return a row's record offset within its file, which is non-zero for the later chunks of a large file."""
    return col("records_before") if "records_before" in source_files.columns else lit(0)


def _is_large_file() -> Column:
    return octet_length("content") > LARGE_FILE_BYTES


def unusual_files(source_files: DataFrame) -> DataFrame:
    """Return the files that need special handling: price files, large files and files with invalid headers."""
    needs_special_handling = (
        (col("kind") == "prices") | _is_large_file() | ~_has_valid_header()
    )
    return (
        _with_header(source_files, list(HEADER_PHRASES))
        .where(needs_special_handling)
        .select(source_files.columns)
    )


def _extract_records(source_files: DataFrame, kind: str) -> DataFrame:
    """Split the accepted files of the given kind into records, with the standard column positions in ``places``."""
    column_positions = transform(
        "wanted", lambda column: array_position("header", column).cast("int")
    )
    accepted_files = (
        _with_header(source_files, [kind])
        .where(_has_valid_header())
        .withColumn("places", column_positions)
    )
    records = accepted_files.select(
        "*", posexplode(split_records(col("content"))).alias("place", "record")
    )
    record_number = (col("place") + _record_offset(source_files)).alias("record_number")
    return records.where(col("place") > 0).select(
        "file_id", "restaurant_id", "places", record_number, "record"
    )


def _repartition_records(records: DataFrame) -> DataFrame:
    return records.repartition(shuffle_partitions(records), "file_id", "record_number")


def _select_standard_columns(records: DataFrame, kind: str) -> DataFrame:
    standard_columns = [
        field_value(try_element_at("fields", col("places")[index])).alias(name)
        for index, name in enumerate(HEADER_PHRASES[kind])
    ]
    parsed_records = records.withColumn("fields", split_fields(col("record")))
    return parsed_records.select(
        "file_id", col("record_number").cast("long"), "restaurant_id", *standard_columns
    )


def read_order_lines(
    source_files: DataFrame, special_case_files: DataFrame | None = None
) -> DataFrame:
    """Parse all accepted order files into the standard columns, as untrimmed strings.

    ``record_number`` starts at 1 after the header. Empty and missing fields are null, and extra fields
    are ignored.

    The task that reads a large file only splits it into records, which are repartitioned for parsing.
    Small files are not shuffled unless they would leave cores idle. Pass the materialised result of
    :func:`unusual_files` as ``special_case_files`` to avoid a second scan to find the large files.
    """
    if is_underpartitioned(source_files):
        records = _repartition_records(_extract_records(source_files, "orders"))
    else:
        large_files = (
            source_files if special_case_files is None else special_case_files
        ).where(_is_large_file())
        records = _extract_records(
            source_files.where(~_is_large_file()), "orders"
        ).union(_repartition_records(_extract_records(large_files, "orders")))
    return _select_standard_columns(records, "orders")


def read_price_lists(source_files: DataFrame) -> DataFrame:
    """Parse all accepted price files into the schema of the ``price_lists`` table."""
    prices = _select_standard_columns(
        _repartition_records(_extract_records(source_files, "prices")), "prices"
    )
    return prices.select(
        "restaurant_id", "item_name", col("lookup_product_price").alias("product_price")
    )


def build_file_report(
    source_files: DataFrame, special_case_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Report load status and row counts per file, given :func:`unusual_files` and all parsed and priced ``lines``."""
    event_time = col("event_time")
    records = lines.groupBy("file_id", "record_number", event_time).agg(
        count(event_time).alias("rows")
    )
    records = records.unionByName(
        _extract_records(special_case_files, "prices").select("file_id"),
        allowMissingColumns=True,
    )
    load_stats = records.groupBy("file_id").agg(
        count("*").alias("loaded_rows"),
        count_if(col("rows") == 0).alias("dropped_rows"),
        F.sum("rows").alias("prepared_rows"),
        F.min(event_time).alias("first_event_time"),
        F.max(event_time).alias("last_event_time"),
    )
    rejected_files = (
        check_headers(special_case_files)
        .where(~col("accepted"))
        .select("file_id", lit("rejected").alias("status"))
    )
    is_known_kind = col("kind").isin(*HEADER_PHRASES)
    status = when(is_known_kind, coalesce("status", lit("loaded"))).otherwise(
        "unknown_kind"
    )
    file_metadata = source_files.where(_record_offset(source_files) == 0).drop(
        "content", "records_before"
    )
    report = (
        file_metadata.join(rejected_files, "file_id", "left")
        .withColumn("status", status)
        .join(load_stats, "file_id", "left")
    )
    return report.fillna(0, ["loaded_rows", "dropped_rows", "prepared_rows"])
