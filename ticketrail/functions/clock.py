"""Column functions for timezone-naive (wall-clock) timestamps.

Several built-in functions convert these timestamps through the session time zone, which shifts them
around daylight saving transitions. These helpers avoid that, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    second,
    timestamp_add,
    trim,
    unix_date,
    weekday,
    when,
)

from ticketrail import schemas
from ticketrail.functions.numbers import floor_divide, floor_to_multiple

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Point-of-sale exports use day-first or ISO formats. Month-first is never inferred.
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = rf"\A{ISO_DATE}(?:[ T]\d{{2}}:\d{{2}}(?::\d{{2}})?)?\z"
_DAY_FIRST_TIME = (
    r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)\z"
)


def parse_order_time(text: Column) -> Column:
    """Parse a day-first or ISO timestamp. Date-only values become midnight; invalid values become null."""
    trimmed = trim(text)
    year_first = regexp_replace(trimmed, _DAY_FIRST_TIME, "$3-$2-$1$4")
    normalized = when(trimmed.rlike(_DAY_FIRST_TIME), year_first).when(
        trimmed.rlike(_ISO_TIME), trimmed
    )
    return normalized.try_cast(schemas.TIMESTAMP)


def day_name(date: Column) -> Column:
    """Return the full English weekday name of a date."""
    return get(lit(DAY_NAMES), weekday(date))


def derive_calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Derive ``order_date``, ``order_hour`` and ``day_name`` from an order timestamp."""
    date = timestamp.cast("date")
    return {
        "order_date": date,
        "order_hour": hour(timestamp),
        "day_name": day_name(date),
    }


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    days = unix_date(timestamp.cast("date")).cast("long")
    return (
        days * DAY
        + hour(timestamp) * HOUR
        + minute(timestamp) * MINUTE
        + second(timestamp)
    )


def from_wall_clock_seconds(seconds: Column) -> Column:
    """Convert the result of :func:`to_wall_clock_seconds` back to a timestamp."""
    return timestamp_add("SECOND", seconds, lit("1970-01-01").cast(schemas.TIMESTAMP))


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` in wall-clock time."""
    return from_wall_clock_seconds(
        floor_to_multiple(to_wall_clock_seconds(timestamp), seconds)
    )


def duration(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def count_matching_weekdays(date: Column, start: Column, end: Column) -> Column:
    """Count the days from ``start`` to ``end``, inclusive, that fall on the same weekday as ``date``."""
    return (
        floor_divide(datediff(date, start), 7)
        + floor_divide(datediff(end, date), 7)
        + 1
    )
