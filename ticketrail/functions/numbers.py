"""Column functions for parsing numbers from raw strings and for exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from ticketrail import schemas
from ticketrail.functions.reuse import let

_PLAIN_NUMBER = r"\A[+-]?\d++(?:\.\d++)?\z"
_ANY_NUMBER = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"

# Shifting the decimal point beyond this padding overflows every column type or underflows to zero.
_PADDING = "0" * 20


def _expand_exponent(number: Column) -> Column:
    """Convert a numeric string with an optional exponent to plain decimal notation.

    The decimal point is shifted within the string because casting through ``double`` loses precision,
    and casting to ``decimal`` fails the task on extreme exponents.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _ANY_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = concat(lit(_PADDING), integer_part, fraction, lit(_PADDING))
    shifted_pos = (
        length(integer_part)
        + len(_PADDING)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    point_pos = least(
        greatest(shifted_pos, lit(1)), length(number) + 2 * len(_PADDING)
    ).cast("int")
    return when(
        number.rlike(_ANY_NUMBER),
        concat(sign, overlay(digits, lit("."), point_pos + 1, lit(0))),
    )


def _to_plain_decimal(text: Column) -> Column:
    """Normalize ``text`` to plain decimal notation, or return null if it is not numeric."""
    return when(text.rlike(_PLAIN_NUMBER), text).otherwise(
        let(trim(text), _expand_exponent)
    )


def parse_count(text: Column) -> Column:
    """Parse a count, truncating toward zero. Return null on invalid input or overflow."""
    return substring_index(_to_plain_decimal(text), ".", 1).try_cast(schemas.LONG)


def parse_price(text: Column) -> Column:
    """Parse a price to the nearest penny, rounding half away from zero. Return null on invalid input or overflow."""
    return _to_plain_decimal(text).try_cast(schemas.PRICE)


def count_or_zero(text: Column) -> Column:
    """Parse a count with :func:`parse_count`, defaulting to 0."""
    return coalesce(parse_count(text), lit(0))


def price_or_zero(text: Column) -> Column:
    """Parse a price with :func:`parse_price`, defaulting to 0."""
    return coalesce(parse_price(text), lit(0).cast(schemas.PRICE))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Results stay exact beyond ``double`` precision."""
    return call_function("div", floor_to_multiple(number, divisor), lit(divisor))
