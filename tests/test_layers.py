"""Tests for the batch, speed and serving layers: hand-computed cases and the jobs that persist their results."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import read_csv_rows, make_df, line, collect_sorted_tuples
from ticketrail import schemas
from ticketrail.errors import InvalidInputError, MissingInputError
from ticketrail.jobs import layers
from ticketrail.jobs.publish_zones import publish_zones, read_result_tables
from ticketrail.operators.serving import serving_view
from ticketrail.operators.windows import build_speed_view
from ticketrail.sources import zones

# Serving layer example: persisted batch and speed layer outputs, and the expected serving view.
STORED_WORKLOAD = """kitchen_station,order_count,total_quantity,total_value
Hot Kitchen,41840,45206,373452.7
General Kitchen,40230,43010,287503.45
Rice Station,34476,42922,185494.9
Bread Station,32151,40896,114199.45
Condiments,27338,50170,37215.45
Grill Station,11984,12896,108044.2
Fryer,3847,4375,18346.25
Drinks,2135,2410,9359.9
"""
STORED_WINDOWS = """window_number,top_kitchen_station,top_station_count,total_value
1,Bread Station,13,324.6
2,Hot Kitchen,15,266.35
3,Bread Station,14,304.45
4,General Kitchen,15,293.8
5,Hot Kitchen,15,277.6
6,General Kitchen,12,273.8
7,Condiments,13,238.0
8,General Kitchen,10,284.25
9,Hot Kitchen,15,270.95
10,Bread Station,10,245.05
"""
EXPECTED_SERVING_CSV = """Hot Kitchen,41840,45206,373452.70,45,814.90,3,34.09,Overloaded
General Kitchen,40230,43010,287503.45,37,851.85,3,28.03,Overloaded
Bread Station,32151,40896,114199.45,37,874.10,3,28.03,Overloaded
Condiments,27338,50170,37215.45,13,238.00,1,9.85,Normal
Rice Station,34476,42922,185494.90,0,0.00,0,0.0,Normal
Grill Station,11984,12896,108044.20,0,0.00,0,0.0,Normal
Fryer,3847,4375,18346.25,0,0.00,0,0.0,Normal
Drinks,2135,2410,9359.90,0,0.00,0,0.0,Normal
"""


def write_csv_fixture(directory: Path, filename: str, content: str) -> str:
    (directory / filename).write_text(content)
    return str(directory / filename)


def compute_workload_statuses(spark, recent_counts: dict[str, int], stations: str):
    workload = [
        dict(zip(schemas.KITCHEN_WORKLOAD.names, (station, 1, 1, Decimal(1))))
        for station in stations
    ]
    windows = [
        {
            "window_number": number,
            "top_kitchen_station": station,
            "top_station_count": count,
            "total_value": Decimal(1),
        }
        for number, (station, count) in enumerate(recent_counts.items())
    ]
    serving_df = serving_view(
        make_df(spark, workload, schemas.KITCHEN_WORKLOAD),
        make_df(spark, windows, schemas.SPEED_VIEW),
    )
    return collect_sorted_tuples(
        serving_df, "kitchen_station", "recent_workload_percentage", "workload_status"
    )


def test_partial_window_contains_latest_lines(spark):
    speed_df = build_speed_view(
        make_df(spark, [line(id_, quantity=id_) for id_ in range(1, 131)]), limit=120
    )
    assert collect_sorted_tuples(
        speed_df, "window_number", "order_count", "total_quantity"
    ) == [
        (1, 50, sum(range(11, 61))),
        (2, 50, sum(range(61, 111))),
        (3, 20, sum(range(111, 131))),
    ]


def test_top_station_and_item_rank_by_line_count_then_first_occurrence(spark):
    lines = [
        ("B", "X", 9),
        ("A", "Y", 1),
        ("A", "Y", 1),
        ("B", None, 1),
        (None, None, 1),
    ]
    rows = [
        line(i, kitchen_station=station, item_name=item, quantity=n)
        for i, (station, item, n) in enumerate(lines)
    ]
    speed_df = build_speed_view(make_df(spark, rows), size=4)
    assert collect_sorted_tuples(
        speed_df,
        "top_kitchen_station",
        "top_station_count",
        "top_food_item",
        "top_item_count",
    ) == [
        ("B", 2, "Y", 2),
        ("Unknown", 0, "Unknown", 0),
    ]


def test_overload_alert_triggers_at_forty_lines(spark):
    rows = [
        line(i, kitchen_station=station)
        for i, station in enumerate("A" * 39 + "B" * 11 + "A" * 40 + "B" * 10)
    ]
    assert collect_sorted_tuples(
        build_speed_view(make_df(spark, rows)), "top_station_count", "overload_alert"
    ) == [(39, "NO"), (40, "YES")]


@pytest.mark.parametrize("setting", ["limit", "size"])
def test_speed_layer_rejects_limit_or_size_below_one(spark, setting):
    with pytest.raises(ValueError, match=setting):
        build_speed_view(make_df(spark, []), **{setting: 0})


def test_serving_layer_builds_view_from_stored_results(spark, tmp_path, root):
    workload_path = write_csv_fixture(tmp_path, "workload.csv", STORED_WORKLOAD)
    windows_path = write_csv_fixture(
        tmp_path, "windows.csv", STORED_WINDOWS.replace("\n", "\r\n")
    )
    layers.run_serving_layer(spark, root, workload_path, windows_path)
    expected = [schemas.SERVING_VIEW.names] + [
        row.split(",") for row in EXPECTED_SERVING_CSV.splitlines()
    ]
    assert read_csv_rows(zones.SERVING_VIEW.location(root)) == expected


def test_status_thresholds_are_inclusive(spark):
    rows = compute_workload_statuses(
        spark, dict(zip("abcde", [100, 60, 59, 30, 29])), "abcdef"
    )
    assert [status for *_, status in rows] == [
        "Overloaded",
        "Overloaded",
        "Busy",
        "Busy",
        "Normal",
        "Normal",
    ]


def test_percentages_round_half_even_and_exclude_stations_without_history(spark):
    assert compute_workload_statuses(
        spark, {"a": 1, "b": 31, "stranger": 50}, "ab"
    ) == [("a", 3.12, "Normal"), ("b", 96.88, "Overloaded")]


def test_status_is_normal_without_recent_load(spark):
    assert compute_workload_statuses(spark, {}, "a") == [("a", 0.0, "Normal")]


def test_serving_layer_reports_missing_inputs_and_all_missing_columns(
    spark, tmp_path, root
):
    with pytest.raises(MissingInputError, match="the station workload was not found"):
        layers.run_serving_layer(spark, root)
    workload_path = write_csv_fixture(
        tmp_path, "workload.csv", "kitchen_station,order_count\n"
    )
    windows_path = write_csv_fixture(
        tmp_path, "windows.csv", "window_number,total_value,top_kitchen_station\n"
    )
    with pytest.raises(
        InvalidInputError,
        match="total_quantity, total_value; the speed view .* top_station_count",
    ):
        layers.run_serving_layer(spark, root, workload_path, windows_path)


def test_batch_reports_are_stored_in_rank_order(spark, root):
    rows = [
        line(1, order_hour=10, quantity=9),
        *[line(i, order_hour=9, restaurant_id="south") for i in (2, 3)],
    ]
    layers.run_batch_layer(make_df(spark, rows), root)
    assert {
        name: read_csv_rows(table.location(root))
        for name, table in zones.BATCH_REPORTS.items()
    } == {
        "orders_by_restaurant": [
            ["restaurant_id", "order_count"],
            ["south", "2"],
            ["north", "1"],
        ],
        "orders_by_hour": [["order_hour", "order_count"], ["9", "2"], ["10", "1"]],
        "popular_items": [["item_name", "total_quantity"], ["Plain Naan", "11"]],
        "revenue_by_restaurant": [
            ["restaurant_id", "total_revenue"],
            ["north", "22.50"],
            ["south", "5.00"],
        ],
        "kitchen_workload": [
            schemas.KITCHEN_WORKLOAD.names,
            ["Bread Station", "3", "11", "27.50"],
        ],
    }


def test_batch_layer_failure_blocks_serving_but_not_speed_layer(spark, root):
    with pytest.raises(AnalysisException, match="order_hour"):
        layers.run_layers(make_df(spark, [line(1)]).drop("order_hour"), root)
    assert [zone_dir.name for zone_dir in Path(root).iterdir()] == [
        zones.SPEED_VIEW.zone
    ]


def test_publish_zones_skips_missing_tables_and_is_idempotent(spark, tmp_path, root):
    results_dir = str(tmp_path / "results")
    assert tuple(
        layers.run_speed_layer(make_df(spark, [line(1), line(2)]), results_dir, size=1)
    ) == (2, 2, 5, 0)
    for _ in range(2):
        manifest_df = publish_zones(spark, read_result_tables(spark, results_dir), root)
    summary_df = manifest_df.groupBy("status").agg(F.count("*"), F.sum("row_count"))
    assert collect_sorted_tuples(summary_df) == [
        ("published", 1, 2),
        ("skipped", 7, None),
    ]


def test_publish_zones_rejects_missing_root(spark, tmp_path):
    for missing_root in ["", str(tmp_path / "nowhere")]:
        with pytest.raises(MissingInputError, match="root folder"):
            publish_zones(spark, {}, missing_root)
