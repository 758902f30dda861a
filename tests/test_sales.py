"""Test that rollup subtotals count distinct orders exactly, even when orders span groups and partitions."""

import re
from datetime import timedelta

from tests.helpers import NOON, assert_same_rows, line, write_table
from ticketrail.operators import partitioning
from ticketrail.plans import sales
from ticketrail.schemas import ORDER_ITEMS


def expected_subtotals(rows: list[dict]) -> list[dict]:
    groups = {}
    for row in rows:
        key = (
            row["restaurant_id"],
            row["order_date"].replace(day=1),
            row["kitchen_station"],
        )
        for depth, level in enumerate(["all", "restaurant", "month", "station"]):
            groups.setdefault((level, *key[:depth], *[None] * (3 - depth)), []).append(
                row
            )
    return [
        dict(
            zip(
                ["rollup_level", "restaurant_id", "order_month", "kitchen_station"], key
            )
        )
        | {
            "order_count": len(group_rows),
            "unique_orders": len({row["order_id"] for row in group_rows} - {None}),
            "total_quantity": sum(row["quantity"] for row in group_rows),
            "total_value": float(sum(row["order_item_value"] for row in group_rows)),
        }
        for key, group_rows in groups.items()
    ]


def test_rollup_counts_distinct_orders_and_scales_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    rows = [
        line(
            index * 1000,
            order_id=(
                "dominant"
                if index % 3 == 0
                else None if index % 7 == 0 else str(index % 101)
            ),
            restaurant_id=["north", "south", "north", "North", None][index % 5],
            event_time=NOON + timedelta(days=index % 67),
            kitchen_station=["Bar", "Grill", "Bar", None][index % 4],
        )
        for index in range(1, 50 * num_partitions)
    ]
    rows.append(line(0, restaurant_id="no orders", order_id=None))
    write_table(tmp_path / "order_items.parquet", rows, ORDER_ITEMS)
    monkeypatch.setattr(partitioning, "MAX_GROUPED_ROWS", 50)

    result_df = sales.revenue_rollup(spark, str(tmp_path))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*order_id.*, (\d+)\), (\w+)", plan
    )
    assert set(shuffles) == {(str(num_partitions), "REPARTITION_BY_NUM")}
    assert_same_rows(result_df, expected_subtotals(rows))
