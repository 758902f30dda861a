"""Check queries against hand-computed results for sample orders with ties, gaps and boundary values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.helpers import (
    NOON,
    assert_same_rows,
    make_df,
    line,
    collect_sorted_tuples,
    write_table,
)
from ticketrail.operators.station_load import order_bottlenecks
from ticketrail.operators.stations import assign_stations
from ticketrail.plans.directory import QUERIES
from ticketrail.sources.catalog import TABLE_SCHEMAS

BREAD = "Bread Station"
RICE = "Rice Station"
NAAN = "Plain Naan"
PILAU = "Pilau Rice"
JUST_BEFORE, NEXT_DAY, LAST_DAY = (
    NOON + timedelta(minutes=minutes) for minutes in (-1, 24 * 60, 14 * 24 * 60)
)
MAY = NOON.date().replace(day=1)


def day(offset: int):
    return NOON.date() + timedelta(days=offset)


def rice(event_id: int, price: int = 3, **overrides) -> dict:
    fields = {
        "item_name": PILAU,
        "kitchen_station": RICE,
        "product_price": Decimal(price),
        "original_order_id": "2",
    }
    return line(event_id, **fields | overrides)


def make_tea_line(price: int) -> dict:
    fields = {
        "item_name": "Tea",
        "kitchen_station": "Drinks",
        "product_price": Decimal(price),
    }
    return line(
        54, restaurant_id="south", original_order_id=None, event_time=NEXT_DAY, **fields
    )


LAST_NAAN = line(
    53, original_order_id="3", event_time=LAST_DAY, quantity=0, product_price=Decimal(3)
)
INPUTS = {
    "order_items": [
        *[
            line(event_id, original_order_id="1", total_products=45)
            for event_id in range(1, 46)
        ],
        *[rice(event_id) for event_id in range(46, 51)],
        rice(52, price=4, quantity=40, event_time=NOON + timedelta(minutes=15)),
        LAST_NAAN,
        make_tea_line(price=0),
    ],
    "order_events": [
        LAST_NAAN,
        line(57, event_time=JUST_BEFORE),
        make_tea_line(price=1),
        LAST_NAAN,
    ],
    "price_lists": [
        *[("north", NAAN, price) for price in ("2.5", "2.50", "junk")],
        *[("north", None, price) for price in "12"],
        ("north", "Soup", "1.005"),
    ],
    "raw_order_lines": [
        *[
            (line_id, "north", "7", "1/5/2024", NAAN, "two", "0", "1")
            for line_id in (1, 2)
        ],
        (3, "north", " ", "1/5/2024", None, "0.5", None, "1"),
        (4, "north", None, "5/13/2024", "Plain soup, SOUP", "x", "x", "1"),
        (5, "south", "7", "2024-05-01", "Soup", "1", "1", "1"),
    ],
}

EXPECTED_RESULTS = {
    "raw_quality_report": [
        ("north", 4, 1, 3, 1, 1, 2, 1),
        ("south", 1, 0, 1, 0, 0, 0, 0),
    ],
    "price_list_conflicts": [
        ("north", NAAN, 2, Decimal(0), Decimal("2.5"), 2, 2),
        ("north", None, 2, Decimal(1), Decimal(2), 1, 1),
    ],
    "repeated_order_lines": [(1, 2, "north", "7", NAAN, 2)],
    "unclassified_item_words": [("plain", 1, 1, 3), ("soup", 2, 2, 2)],
    "value_frequencies": [
        *[("restaurant_id", *rest) for rest in [("north", 52, 1), ("south", 1, 2)]],
        *[
            ("kitchen_station", *rest)
            for rest in [(BREAD, 46, 1), (RICE, 6, 2), ("Drinks", 1, 3)]
        ],
    ],
    "history_count_windows": [
        (1, 50, 50, 127.5, BREAD, 45, NAAN, 45, "YES"),
        (2, 3, 41, 160.0, RICE, 1, PILAU, 1, "NO"),
    ],
    "workload_status_counts": [("Overloaded", 1), ("Normal", 2)],
    "recent_station_load": [
        ("north", BREAD, 46, 45, 112.5, 46 / 52, 46 / 52),
        ("north", RICE, 6, 45, 175.0, 6 / 52, 6 / 52),
        ("south", "Drinks", 1, 1, 0.0, 1.0, 1.0),
    ],
    "daily_status_history": [
        *[
            (day(offset), BREAD, line_count, 45, 1, "Overloaded")
            for offset, line_count in [(0, 45), (1, 45), (14, 46)]
        ],
        *[(day(offset), RICE, 6, 1, 1, "Normal") for offset in (0, 1, 14)],
        *[(day(offset), "Drinks", 1, 0, 0, "Normal") for offset in (1, 14)],
    ],
    "renumber_events": [
        *[(event_id, NOON, event_id + 1) for event_id in range(1, 51)],
        *[
            (57, JUST_BEFORE, 1),
            (52, NOON + timedelta(minutes=15), 52),
            (54, NEXT_DAY, 53),
            (53, LAST_DAY, 54),
        ],
    ],
    "reconcile_feed_with_history": [
        ("north", day(0), 0, 0, 51, 1, 0.0),
        ("north", day(14), 1, 0, 0, 0, 0.0),
        ("south", day(1), 0, 1, 0, 0, 1.0),
    ],
    "lost_event_ranges": [(55, 56, 2, NEXT_DAY, JUST_BEFORE)],
    "fact_table_audit": [
        *[
            ("line_value", 0, None),
            ("calendar", 0, None),
            ("id_gap", 1, 52),
            ("quantity", 1, 53),
        ],
        *[(check, 1, 54) for check in ("order_key", "station", "price", "time_order")],
    ],
    "sliding_count_alerts": [
        *[(event_id, "north", BREAD, NOON, event_id, 1) for event_id in range(40, 46)],
        (53, "north", BREAD, LAST_DAY, 44, 3),
    ],
    "overload_episodes": [("north", 1, 1, BREAD, 45, 45, NOON, NOON)],
    "alert_threshold_sweep": [
        (1, 3, 2, 1.0),
        *[(threshold, 1, 1, 1 / 3) for threshold in range(2, 46)],
        *[(threshold, 0, 0, 0.0) for threshold in range(46, 51)],
    ],
    "station_hourly_baseline": [
        ("north", BREAD, "Tuesday", 12, 3, 46, 46 / 3, 45, 45),
        ("north", RICE, "Tuesday", 12, 3, 6, 2.0, 6, 6),
        ("south", "Drinks", "Wednesday", 12, 2, 1, 0.5, 1, 1),
    ],
    "station_peak_load": [
        ("north", BREAD, NOON, 45, 45),
        ("north", RICE, NOON, 5, 5),
        ("south", "Drinks", NEXT_DAY, 1, 1),
    ],
    "unusual_station_days": [
        ("north", BREAD, day(0), 45, 1.0, 1.0, 44.0),
        ("north", RICE, day(0), 6, 0.0, 1.0, 6.0),
    ],
    "top_items_per_restaurant": [
        ("north", 1, PILAU, 45, 175.0),
        ("north", 2, NAAN, 45, 112.5),
        ("south", 1, "Tea", 1, 0.0),
    ],
    "revenue_rollup": [
        ("station", "north", MAY, BREAD, 46, 2, 45, 112.5),
        ("station", "north", MAY, RICE, 6, 1, 45, 175.0),
        ("station", "south", MAY, "Drinks", 1, 0, 1, 0.0),
        *[
            (level, "north", month, None, 52, 3, 90, 287.5)
            for level, month in [("month", MAY), ("restaurant", None)]
        ],
        *[
            (level, "south", month, None, 1, 0, 1, 0.0)
            for level, month in [("month", MAY), ("restaurant", None)]
        ],
        ("all", None, None, None, 53, 3, 91, 287.5),
    ],
    "daily_revenue_trend": [
        ("north", day(0), 51, 287.5, 287.5, None, 287.5),
        *[
            ("north", day(offset), 0, 0.0, 287.5 / (offset + 1), None, 287.5)
            for offset in range(1, 7)
        ],
        ("north", day(7), 0, 0.0, 0.0, -287.5, 287.5),
        *[
            ("north", day(offset), int(offset == 14), 0.0, 0.0, 0.0, 287.5)
            for offset in range(8, 15)
        ],
        ("south", day(1), 1, 0.0, 0.0, None, 0.0),
    ],
    "order_totals": [
        ("north", "north_1", NOON, 45, 45, 112.5, BREAD, 45, True),
        ("north", "north_2", NOON, 6, 45, 175.0, RICE, 1, False),
        ("north", "north_3", LAST_DAY, 1, 0, 0.0, BREAD, 1, True),
    ],
    "item_price_history": [
        ("north", NAAN, day(0), day(14), Decimal("2.5"), 1),
        ("north", NAAN, day(14), None, Decimal(3), 1),
        ("north", PILAU, day(0), None, Decimal(3), 1),
    ],
    "price_list_coverage": [
        ("north", NAAN, "both", Decimal("2.5"), 46, 1),
        ("north", PILAU, "sold_only", None, 6, 6),
        ("north", "Soup", "listed_only", Decimal("1.01"), 0, 0),
        ("south", "Tea", "sold_only", None, 1, 1),
    ],
}

# All built-in keywords by expected station, listed independently of the library's lookup table.
KEYWORDS = {
    BREAD: "naan, roti, paratha, chapati, puree, kulcha",
    RICE: "rice, pilau, biryani, fried rice",
    "Hot Kitchen": "curry, masala, korma, balti, madras, vindaloo, bhuna, jalfrezi, dupiaza, dansak, pathia, saag",
    "Grill Station": "tikka, kebab, tandoori, mixed grill, grill",
    "Fryer": "samosa, pakora, chips, fried, puri",
    "Drinks": "coke, lemonade, water, cobra, beer, bottle, diet, drink",
    "Condiments": "sauce, chutney, pickle, raitha, raita, salad, papadum, papadom, mint",
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("examples")
    for name, rows in INPUTS.items():
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name].names, row))
            for row in rows
        ]
        write_table(data_dir / f"{name}.parquet", row_dicts, TABLE_SCHEMAS[name])
    return str(data_dir)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, example_dir, name):
    result_df = QUERIES[name](spark, example_dir)
    assert_same_rows(
        result_df,
        [
            dict(zip(result_df.columns, row, strict=True))
            for row in EXPECTED_RESULTS[name]
        ],
    )


def test_slowest_station_is_order_bottleneck_unless_tied(spark):
    tied_order = [line(1, original_order_id="1"), rice(2, original_order_id="1")]
    slow_rice_order = [line(3, original_order_id="2"), rice(4, quantity=4)]
    bottlenecks_df = order_bottlenecks(
        make_df(spark, [*tied_order, *slow_rice_order, line(5)])
    )
    assert set(collect_sorted_tuples(bottlenecks_df)) == {
        ("north", BREAD, 2, 0, None, None),
        ("north", RICE, 2, 1, 180.0, 180),
    }


def test_every_keyword_maps_to_its_station(spark):
    expected = {
        f"My {word.title()}!": station
        for station, words in KEYWORDS.items()
        for word in words.split(", ")
    }
    assigned_df = assign_stations(
        make_df(spark, [line(0, item_name=name) for name in expected])
    )
    assert (
        dict(collect_sorted_tuples(assigned_df, "item_name", "kitchen_station"))
        == expected
    )
