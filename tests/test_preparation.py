"""Test order preparation: CSV parsing, header validation, price backfill, station assignment and the end-to-end job."""

import csv
import io
from decimal import Decimal
from pathlib import Path

import hypothesis
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import (
    assert_matches_sql,
    read_csv_rows,
    make_df,
    line,
    settings,
    collect_sorted_tuples,
)
from ticketrail import schemas
from ticketrail.errors import InvalidInputError
from ticketrail.jobs.prepare import DROPPED_LINES, REJECTED_FILES, prepare_orders
from ticketrail.operators import exports, pricing, stations
from ticketrail.plans.maintenance_sql import RECLASSIFY_STATIONS
from ticketrail.plans.preparation_sql import PREPARE_ORDERS, READ_ORDER_FILES
from ticketrail.sources.catalog import load
from ticketrail.sources.exports import read_exports

HEADER = "Order Number,Order Date,Item Name,Quantity,Product Price,Total Products"


def source_files(spark, *files):
    rows = [
        dict(zip(schemas.SOURCE_FILES.names, (index, *file)))
        for index, file in enumerate(files)
    ]
    return make_df(spark, rows, schemas.SOURCE_FILES)


@hypothesis.settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text(' ,"\r\n\\a£$\x00'), min_size=2, max_size=8),
        min_size=20,
    )
)
def test_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([HEADER.split(","), *records])
    lines_df = exports.read_order_lines(
        source_files(spark, ("north", "orders", buffer.getvalue()))
    )
    padded = [
        [field or None for field in (record + [""] * 6)[:6]] for record in records
    ]
    assert collect_sorted_tuples(lines_df) == [
        (0, index, "north", *fields) for index, fields in enumerate(padded, 1)
    ]


def test_long_files_and_fields_are_not_truncated(spark):
    long_field = 'a "long"\nnote, ' * 50_000
    content = (
        HEADER
        + '\n1,,12" pizza\n'
        + "2,,Tea\n" * 50_000
        + '3,,"'
        + long_field.replace('"', '""')
        + '"'
    )
    lines_df = exports.read_order_lines(
        source_files(spark, ("north", "orders", content))
    )
    assert collect_sorted_tuples(lines_df.groupBy("item_name").count()) == [
        ('12" pizza', 1),
        ("Tea", 50_000),
        (long_field, 1),
    ]


def test_only_large_files_are_split_across_partitions(
    spark, awkward_dir, monkeypatch, root
):
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 5_000)
    files_df = load(spark, awkward_dir, "source_files").repartition(
        spark.sparkContext.defaultParallelism
    )
    lines_df = exports.read_order_lines(files_df)
    assert_matches_sql(lines_df, awkward_dir, READ_ORDER_FILES)
    partition_counts_df = (
        lines_df.select("file_id", spark_partition_id())
        .distinct()
        .groupBy("file_id")
        .count()
    )
    assert set(collect_sorted_tuples(partition_counts_df, "count")) == {(1,), (8,)}
    assert_matches_sql(
        prepare_orders(files_df, root).orders, awkward_dir, PREPARE_ORDERS
    )


def test_oversized_file_is_split_on_record_boundaries(spark, tmp_path):
    names = ["Naan", 'Tea\r\n"hot",\n\nno milk', "Soup" + "\nnote" * 3_000]
    records = [
        (str(index), "1/5/2024", names[index % 2 + (index % 1_000 == 999)])
        for index in range(3_500)
    ]
    with (tmp_path / "a+b bar-orders.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows([HEADER.split(","), *records])
    (tmp_path / "small-orders.csv").write_text(f"{HEADER}\n1,,Tea")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        chunks_df = read_exports(spark, str(tmp_path), max_whole_bytes=1_000)
        columns = ["restaurant_id", "original_order_id", "order_date_raw", "item_name"]
        lines = collect_sorted_tuples(exports.read_order_lines(chunks_df), *columns)
        assert (chunks_df.count(), chunks_df.select("file_id").distinct().count()) == (
            5,
            2,
        )
    assert lines == sorted(("a+b bar", *record) for record in records) + [
        ("small", "1", None, "Tea")
    ]


def test_header_validation_reports_all_missing_and_ambiguous_columns(spark):
    files_df = source_files(
        spark,
        ("north", "orders", "\ufeff\r\n" + HEADER.upper()),
        (
            "north",
            "orders",
            "Order ID,Order Number,Item Name,Product Price,Total Products",
        ),
        ("north", "prices", "Priced item name,Price,Old price"),
        ("north", "prices", ""),
    )
    assert collect_sorted_tuples(
        exports.check_headers(files_df),
        "file_id",
        "missing_columns",
        "ambiguous_columns",
        "accepted",
    ) == [
        (0, "", "", True),
        (1, "order_date_raw,quantity", "original_order_id", False),
        (2, "", "lookup_product_price", False),
        (3, "item_name,lookup_product_price", "", False),
    ]


def test_backfill_only_replaces_zero_prices_with_positive_list_prices(spark):
    price_pairs = [
        ("0", "2.95"),
        ("3.50", "2.95"),
        ("-1", "2.95"),
        ("0", "-2"),
        ("0", "tbc"),
    ]
    lines = [
        line(i, item_name=str(i), product_price=Decimal(price))
        for i, (price, _) in enumerate(price_pairs)
    ]
    lines.append(
        line(9, restaurant_id="south", item_name="0", product_price=Decimal(0))
    )
    price_list = [
        line(i, item_name=str(i)) | {"product_price": price}
        for i, (_, price) in enumerate(price_pairs)
    ]
    prices_df = pricing.distinct_prices(
        make_df(spark, price_list * 2, schemas.PRICE_LISTS)
    )
    backfilled = collect_sorted_tuples(
        pricing.backfill_prices(make_df(spark, lines), prices_df),
        "event_id",
        "product_price",
    )
    assert [str(price) for _, price in backfilled] == [
        "2.95",
        "3.50",
        "-1.00",
        "0.00",
        "0.00",
        "0.00",
    ]


def test_assigns_station_by_first_matching_keyword(spark):
    expected = {
        "Prawn Puree": "Bread Station",
        "Tandoori Roti": "Bread Station",
        "GARLIC NAAN": "Bread Station",
        "Egg Fried Rice": "Rice Station",
        "Half Price Special": "Rice Station",
        "Chicken Tikka Masala": "Hot Kitchen",
        "Curry Sauce": "Hot Kitchen",
        "Chicken Tikka": "Grill Station",
        "Vegetable Samosa": "Fryer",
        "Watermelon Salad": "Drinks",
        "Mango Chutney": "Condiments",
        "Onion Bhaji": "General Kitchen",
        "Poppadom": "General Kitchen",
        None: "General Kitchen",
    }
    routed_df = stations.assign_stations(
        make_df(spark, [line(0, item_name=name) for name in expected])
    )
    assert (
        dict(collect_sorted_tuples(routed_df, "item_name", "kitchen_station"))
        == expected
    )


def test_apply_rules_matches_sql_above_inline_limit(spark, awkward_dir):
    lines_df = load(spark, awkward_dir, "order_items")
    rules_df = load(spark, awkward_dir, "station_rules")
    routed_df = stations.apply_rules(lines_df, rules_df, max_inline_rules=2).select(
        "event_id", "kitchen_station", "rule_id"
    )
    assert_matches_sql(
        routed_df,
        awkward_dir,
        f"SELECT event_id, kitchen_station, rule_id FROM ({RECLASSIFY_STATIONS})",
    )


@pytest.fixture
def delivery(spark):
    return source_files(
        spark,
        (
            "north",
            "orders",
            f"{HEADER}\n630,2/9/2015,Naan,2,,1\n631,junk,Naan,1,1,1\n632,31/2/2015,Tea,1,1,1",
        ),
        ("south", "orders", f"{HEADER}\n630,1/9/2015,Tea,1,1.10,1"),
        (
            "south",
            "orders",
            "Order ID,Item Name,Product Price,Total Products\n1,Tea,1,1",
        ),
        ("north", "prices", "Item Name,Price\nNaan,2.5\nNaan,2.50\nNaan,3"),
    )


def test_prepare_orders_reports_rejected_files_and_dropped_lines(delivery, root):
    result = prepare_orders(delivery, root)
    assert collect_sorted_tuples(
        result.orders, "event_id", "order_id", col("order_item_value").cast("string")
    ) == [
        (1, "south_630", "1.10"),
        (2, "north_630", "5.00"),
        (3, "north_630", "6.00"),
    ]
    assert (result.rejected_files, result.dropped_lines, *result.profile[:3]) == (
        1,
        2,
        3,
        2,
        2,
    )
    assert read_csv_rows(f"{root}/{DROPPED_LINES}") == [
        ["restaurant_id", "dropped_lines"],
        ["north", "2"],
    ]
    assert read_csv_rows(f"{root}/{REJECTED_FILES}")[1:] == [
        ["2", "south", "orders", "order_date_raw,quantity", ""]
    ]

    rerun_result = prepare_orders(delivery, root, one_price_per_item=True)
    assert collect_sorted_tuples(rerun_result.orders, "event_id", "product_price") == [
        (1, Decimal("1.10")),
        (2, 3),
    ]


def test_strict_mode_raises_on_rejected_order_file(delivery, root):
    with pytest.raises(
        InvalidInputError, match=r"file 2 of south: missing \[order_date_raw,quantity\]"
    ):
        prepare_orders(delivery, root, strict=True)
    assert not Path(root, "processed").exists()
