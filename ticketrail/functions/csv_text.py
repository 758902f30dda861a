"""Column functions for parsing CSV content stored in a string column.

Spark's file reader applies one header to every file in a scan, and ``from_csv`` parses one record at
a time. Each export has its own header, so exports are split with regular expressions instead. All
quantifiers are possessive, so matching takes linear time and cannot overflow the stack on large files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTED_FIELD = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def ends_inside_quoted_field(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field. Only a field's leading quote opens one."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTED_FIELD)


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped (not doubled) quote, which is required to open or close a field."""
    return replace(line, lit('""')).contains('"')


def first_record(content: Column) -> Column:
    """Return the first non-empty record after any byte order mark, or an empty string if there is none."""
    return regexp_extract(content, _NEXT_RECORD, 1)


def split_records(content: Column) -> Column:
    """Split content into non-empty records on LF or CRLF, preserving line breaks in quoted fields."""
    return array_remove(regexp_extract_all(content, lit(_NEXT_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
