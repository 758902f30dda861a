"""Column functions for serializing rows to JSON and parsing typed fields from untrusted payloads."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract,
    rint,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StructType,
)

from ticketrail import schemas
from ticketrail.functions.clock import ISO_DATE
from ticketrail.functions.reuse import let

# Timestamp and date formats used in events and CSV files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
_TEMPORAL_PATTERNS = {
    schemas.TIMESTAMP: rf"\A{ISO_DATE} \d{{2}}:\d{{2}}:\d{{2}}\z",
    DateType(): rf"\A{ISO_DATE}\z",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_LOOKS_LIKE_JSON = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'

# Below this amount, a double has more than enough precision to distinguish every penny.
_MAX_EXACT_DOUBLE = 1e12


def json_object(*fields: Column) -> Column:
    """Serialize named columns to a single-line JSON object, preserving column order and null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": TIME_FORMAT,
        "dateFormat": DATE_FORMAT,
    }
    return to_json(struct(*fields), options)


def decode_utf8_lossy(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def _wrap_in_json_array(payload: Column) -> Column:
    """Return the string ``[payload,null]``, or null for invalid UTF-8.

    Spark's parsers stop after the first complete value. Wrapping forces them to read any trailing
    content, and the array has two elements only if the payload is a single value.
    """
    return concat(lit("["), try_validate_utf8(payload.cast("string")), lit(",null]"))


def is_json(payload: Column) -> Column:
    """Check whether a binary or string payload is valid UTF-8 and holds exactly one JSON value of any type."""
    parsed_array = from_json(
        _wrap_in_json_array(payload), ArrayType(schemas.TEXT), _STRICT_JSON_OPTIONS
    )
    return array_size(parsed_array).eqNullSafe(2)


def fast_parse_json(payload: Column, schema: StructType) -> Column:
    """Parse a payload with ``from_json``. Use :func:`json_fields` to validate the result."""
    parse_schema = schemas.build_schema(
        **{field.name: _fast_parse_type(field.dataType) for field in schema}
    )
    wrapped = concat(lit('{"pair":'), _wrap_in_json_array(payload), lit("}"))
    return from_json(
        wrapped,
        schemas.build_schema(pair=ArrayType(parse_schema), unparsed=schemas.TEXT),
        _STRICT_JSON_OPTIONS,
    )


@cache
def json_fields(payload_column: str, quick_column: str, schema: StructType) -> Column:
    """Return a payload's top-level fields as a struct, or null if it is not valid JSON.

    Missing or mistyped fields become null without affecting the others. ``quick_column`` holds the
    :func:`fast_parse_json` result. That parser is about twice as fast as variant parsing but coerces
    types (e.g. ``7`` to a string), so its result is used only when no value can have been coerced.
    """
    payload = col(payload_column)
    fast_result = col(quick_column)
    record = get(fast_result["pair"], 0)
    values = [(record[field.name], field) for field in schema]
    maybe_coerced = greatest(
        *[_may_be_coerced(value, field.dataType) for value, field in values], lit(False)
    )
    use_fast_path = (
        fast_result["unparsed"].isNull()
        & (array_size(fast_result["pair"]) == 2)
        & ~maybe_coerced
    )
    typed_fields = struct(
        *[
            _cast_parsed_value(value, field.dataType).alias(field.name)
            for value, field in values
        ]
    )

    def extract_variant_fields(variant_array: Column) -> Column:
        return struct(
            *[
                _extract_strict_field(variant_array, field.name, field.dataType)
                for field in schema
            ]
        )

    return when(use_fast_path, typed_fields).when(
        is_json(payload),
        let(try_parse_json(_wrap_in_json_array(payload)), extract_variant_fields),
    )


def _fast_parse_type(data_type: DataType) -> DataType:
    """Return the type to request from ``from_json``, which accepts quoted numbers as decimal but not as double."""
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return schemas.TEXT if data_type in _TEMPORAL_PATTERNS else data_type


def _may_be_coerced(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return (F.abs(value) >= _MAX_EXACT_DOUBLE) | (rint(value * 100) / 100 != value)
    return value.rlike(_LOOKS_LIKE_JSON) if data_type == schemas.TEXT else lit(False)


def _cast_parsed_value(value: Column, data_type: DataType) -> Column:
    if data_type in _TEMPORAL_PATTERNS:
        value = regexp_extract(value, _TEMPORAL_PATTERNS[data_type], 0)
    return value.try_cast(data_type)


def _extract_strict_field(
    variant_array: Column, name: str, data_type: DataType
) -> Column:
    value = try_variant_get(variant_array, f"$[0].{name}", "variant")
    json_type = schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        typed_value = when(json_type == "BIGINT", value.try_cast(data_type))
    elif isinstance(data_type, DecimalType):
        typed_value = when(
            ~json_type.isin("STRING", "BOOLEAN"), value.try_cast(data_type)
        )
    else:
        typed_value = when(
            json_type == "STRING", _cast_parsed_value(value.cast("string"), data_type)
        )
    return typed_value.alias(name)
