"""Test that range-sliced window functions match a plain sort and split skewed keys across slices."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import make_df, read_input_rows, line, collect_sorted_tuples
from ticketrail.operators.ordering import (
    SLICE,
    RangeSlices,
    with_preceding_max,
    with_row_number,
    with_previous,
)
from ticketrail.operators.ranking import get_earliest_lines, latest_lines
from ticketrail.operators.station_load import with_queue_waits
from ticketrail.schemas import LONG, TEXT, build_schema
from ticketrail.sources.catalog import load

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**15), 400)]
    keys = ["hot"] * 6 + [None] * 3 + ["", "a", "z"]
    return [
        {
            "key": rng.choice(keys),
            "id": id_,
            "value": rng.choice([None, rng.randrange(999)]),
        }
        for id_ in ids
    ]


def iter_with_preceding_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["id"]):
        yield row, list(groups[row["key"]])
        groups[row["key"]].append(row)


def table(spark, rows):
    return make_df(
        spark, rows, build_schema(key=TEXT, id=LONG, value=LONG)
    ).repartition(3)


def test_with_row_number(spark, rows):
    expected = [
        (row["id"], len(preceding) + 1)
        for row, preceding in iter_with_preceding_rows(rows)
    ]
    assert (
        collect_sorted_tuples(
            with_row_number(table(spark, rows), ["id"], ["key"]), "id", "position"
        )
        == expected
    )


def test_with_previous(spark, rows):
    pairs = iter_with_preceding_rows(rows)
    expected = [
        (row["id"], preceding[-1]["id"] if preceding else None)
        for row, preceding in pairs
    ]
    assert (
        collect_sorted_tuples(
            with_previous(table(spark, rows), "id", ["id"], ["key"]),
            "id",
            "previous.id",
        )
        == expected
    )


def test_with_preceding_max(spark, rows):
    expected = [
        (
            row["id"],
            max(
                (prev["value"] for prev in preceding if prev["value"] is not None),
                default=None,
            ),
        )
        for row, preceding in iter_with_preceding_rows(rows)
    ]
    assert (
        collect_sorted_tuples(
            with_preceding_max(table(spark, rows), ["id"], "value", "top", ["key"]),
            "id",
            "top",
        )
        == expected
    )


def test_skewed_key_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 101)
    )
    sizes = [
        size
        for _, size in RangeSlices(skewed_df, ["key"], ["id"])
        .rows.groupBy(SLICE)
        .count()
        .collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 1.25 * 60_000 / 8


def test_latest_and_earliest_lines_with_sparse_ids(spark):
    ids = [-(2**63), *range(100), 10**6, 10**12, 2**63 - 1]
    lines_df = make_df(spark, [line(id_) for id_ in ids])
    assert collect_sorted_tuples(
        latest_lines(lines_df, 5), "position", "event_id"
    ) == list(enumerate(ids[-5:], 1))
    assert collect_sorted_tuples(
        get_earliest_lines(lines_df, 3), "position", "event_id"
    ) == list(enumerate(ids[:3], 1))


def test_latest_lines_with_limit_large_enough_for_slicing(spark):
    lines_df = spark.range(6_000).select(
        col("id").alias("event_id"), (col("id") < 100).alias("small")
    )
    latest_df = latest_lines(lines_df, 2_000, ["small"])
    expected = [(True, id_ + 1, id_) for id_ in range(100)] + [
        (False, id_ - 3_999, id_) for id_ in range(4_000, 6_000)
    ]
    assert collect_sorted_tuples(latest_df, "small", "position", "event_id") == sorted(
        expected
    )


def test_queue_waits_match_sequential_simulation(spark, awkward_dir):
    def get_queue_key(row):
        return row["restaurant_id"], row["kitchen_station"]

    def get_arrival_time(row):
        return row["event_time"].replace(microsecond=0)

    expected = {}
    history = read_input_rows(awkward_dir, "order_items")
    history.sort(
        key=lambda row: (get_queue_key(row), get_arrival_time(row), row["event_id"])
    )
    for _, queue_rows in itertools.groupby(history, get_queue_key):
        free_at = None
        for row in queue_rows:
            start = max(get_arrival_time(row), free_at or get_arrival_time(row))
            expected[row["event_id"]] = (start - get_arrival_time(row)).total_seconds()
            free_at = start + timedelta(minutes=max(row["quantity"], 0))
    assert (
        dict(
            collect_sorted_tuples(
                with_queue_waits(load(spark, awkward_dir, "order_items")),
                "event_id",
                "wait_seconds",
            )
        )
        == expected
    )
