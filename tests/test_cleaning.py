"""Test parsing numbers and timestamps from raw strings. The malformed values are synthetic."""

import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from ticketrail import schemas
from ticketrail.functions.clock import (
    to_wall_clock_seconds,
    floor_time,
    from_wall_clock_seconds,
    parse_order_time,
)
from ticketrail.functions.numbers import parse_count, parse_price
from ticketrail.operators.cleaning import parse_raw_lines

TEXT_SCHEMA = schemas.build_schema(text=schemas.TEXT)


def evaluate_on_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [{"text": text} for text in texts], TEXT_SCHEMA)
    return dict(df.select("text", column_fn(col("text"))).collect())


def reference_decimal(text) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
        else None
    )


@pytest.fixture(scope="module")
def number_texts():
    integers = [
        "",
        "0",
        "007",
        "9999999999",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 50 + "4",
    ]
    fractions = [
        "",
        ".",
        ".5",
        ".005",
        ".995",
        ".00" + "4" + "9" * 45,
        "." + "9" * 45,
        "." + "0" * 40 + "7",
    ]
    exponents = ["", "e0", "E+2", "e-3", "e41", "e-60", "e400", "e"]
    literals = [
        "".join(parts)
        for parts in itertools.product(["", "+", "-"], integers, fractions, exponents)
    ]
    return literals + [
        " 3 ",
        "3\n",
        "\t3",
        "1 2",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "٣",
        "£4.60",
        "4,60",
        "--1",
    ]


def test_parse_count_truncates_exactly(spark, number_texts):
    def expected(text):
        number = reference_decimal(text)
        return (
            int(number)
            if number is not None and -(2**63) <= int(number) < 2**63
            else None
        )

    assert evaluate_on_texts(spark, parse_count, number_texts) == {
        text: expected(text) for text in number_texts
    }


def test_parse_price_rounds_half_up_to_two_decimals(spark, number_texts):
    def expected(text):
        number = reference_decimal(text)
        if number is None or number.copy_abs() >= Decimal("9999999999.995"):
            return None
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert evaluate_on_texts(spark, parse_price, number_texts) == {
        text: expected(text) for text in number_texts
    }


def test_extreme_exponents_do_not_raise(spark):
    expected = {
        "1e2147483647": None,
        "1e-2147483647": 0,
        "0e99999999999": 0,
        "1e" + "9" * 400: None,
    }
    assert evaluate_on_texts(spark, parse_count, expected) == expected
    assert evaluate_on_texts(spark, parse_price, expected) == expected


def test_parse_order_time_accepts_only_day_first_and_iso_formats(spark):
    valid = {
        "01/09/2015 14:42": datetime(2015, 9, 1, 14, 42),
        " 7/5/2024 8:04:09 ": datetime(2024, 5, 7, 8, 4, 9),
        "29/2/2024": datetime(2024, 2, 29),
        "31/03/2024 01:30": datetime(2024, 3, 31, 1, 30),
        "10/10/1582": datetime(1582, 10, 10),
        "2024-05-07": datetime(2024, 5, 7),
        "2024-05-07T08:04": datetime(2024, 5, 7, 8, 4),
        "2024-05-07 23:59:59": datetime(2024, 5, 7, 23, 59, 59),
    }
    out_of_range = [
        "29/2/2023",
        "05/13/2024",
        "1/1/0000",
        "1/5/2024 24:00",
        "1/5/2024 10:60",
        "2024-05-07 10:00:60",
    ]
    malformed = [
        "1/5/24",
        "2024-5-7",
        "2024-05-07 8:04",
        "2024-05-07T08:04Z",
        "1/5/2024T10:00",
        "1/5/2024\n",
    ]
    malformed += ["now", "", None]
    expected = valid | dict.fromkeys(out_of_range + malformed)
    assert evaluate_on_texts(spark, parse_order_time, expected) == expected


def test_wall_clock_arithmetic_ignores_dst_and_floors_before_epoch(spark):
    times = map(
        datetime.fromisoformat,
        ["1969-12-31 23:59:59.500", "2024-03-31 01:44:05", "2024-10-27 01:30:00"],
    )
    df = make_df(
        spark,
        [{"time": time} for time in times],
        schemas.build_schema(time=schemas.TIMESTAMP),
    )
    time_col = col("time")
    assert collect_sorted_tuples(
        df,
        from_wall_clock_seconds(to_wall_clock_seconds(time_col)),
        floor_time(time_col, 900),
    ) == [
        (datetime(1969, 12, 31, 23, 59, 59), datetime(1969, 12, 31, 23, 45)),
        (datetime(2024, 3, 31, 1, 44, 5), datetime(2024, 3, 31, 1, 30)),
        (datetime(2024, 10, 27, 1, 30), datetime(2024, 10, 27, 1, 30)),
    ]


def test_parse_raw_lines_returns_typed_columns(spark):
    values = [4, "north", "630", "01/09/2015 14:42", " Onion Bhaji", "2.7", "tbc", None]
    raw_df = make_df(
        spark,
        [dict(zip(schemas.RAW_ORDER_LINES.names, values))],
        schemas.RAW_ORDER_LINES,
    )
    event_time = datetime(2015, 9, 1, 14, 42)
    assert collect_dicts(parse_raw_lines(raw_df)) == [
        {
            "line_id": 4,
            "restaurant_id": "north",
            "order_id": "north_630",
            "original_order_id": "630",
            "event_time": event_time,
            "order_date": event_time.date(),
            "order_hour": 14,
            "day_name": "Tuesday",
            "item_name": " Onion Bhaji",
            "quantity": 2,
            "product_price": 0,
            "total_products": 0,
        }
    ]
