"""Test that approximate aggregates match the exact results within their stated error bounds."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import line, parametrize_tables, collect_dicts, run_sql, write_table
from ticketrail import schemas
from ticketrail.plans import live, predictions
from ticketrail.plans.shared_sql import EVENT_RECORDS, DEDUPLICATED_EVENTS


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_quantiles(
    estimates: list[float], probabilities: list[float], values: list[float]
) -> None:
    values, count = sorted(values), len(values)
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        min_rank = math.floor((probability - 0.005) * count)
        max_rank = math.ceil((probability + 0.005) * count) + 1
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )


def assert_popular_items(result, exact_counts: dict[tuple, int]) -> None:
    station_totals = Counter()
    for (station, _), count in exact_counts.items():
        station_totals[station] += count
    actual = {
        (row["kitchen_station"], row["item_name"]): row for row in collect_dicts(result)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * station_totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row["station_lines"] == station_totals[key[0]]
        assert (
            abs(row["approx_lines"] - exact_counts[key])
            <= 0.005 * station_totals[key[0]]
            <= exact_counts[key]
        )


@parametrize_tables("awkward", "large_sample", "empty")
def test_distinct_counts(spark, folders, tables):
    data_dir = folders[tables]
    estimates = {
        row[0]: row[1:]
        for row in predictions.approx_distinct_profile(spark, data_dir).collect()
    }
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT restaurant_id, count(*), count(DISTINCT order_id), count(DISTINCT item_name)
        FROM order_items GROUP BY ROLLUP (restaurant_id)""",
    )
    assert len(estimates) == len(exact_rows)
    for restaurant, line_count, *distinct_counts in exact_rows:
        assert estimates[restaurant][0] == line_count
        assert list(estimates[restaurant][1:]) == pytest.approx(
            distinct_counts, rel=0.04
        )


@parametrize_tables("awkward", "large_sample", "empty")
def test_order_value_quantiles(spark, folders, tables):
    data_dir = folders[tables]
    estimates = {
        row[0]: row[1:]
        for row in predictions.approx_order_value_quantiles(spark, data_dir).collect()
    }
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT restaurant_id, list(value) FROM (
            SELECT restaurant_id, order_id, sum(order_item_value)::DOUBLE AS value FROM order_items
            WHERE order_id IS NOT NULL GROUP BY ALL) GROUP BY ALL""",
    )
    assert len(estimates) == len(exact_rows)
    for restaurant, values in exact_rows:
        order_count, *quantiles = estimates[restaurant]
        assert order_count == len(values)
        assert_quantiles(quantiles, [0.5, 0.9, 0.99], values)


@parametrize_tables("awkward", "large_sample", "empty")
def test_delivery_lag(spark, folders, tables):
    data_dir = folders[tables]
    estimates = {
        row[:2]: row[2:]
        for row in predictions.approx_delivery_lag(spark, data_dir).collect()
    }
    exact_rows = query_exact_rows(
        data_dir,
        f"""SELECT shard_id, arrival_time::DATE, list((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000)
        FROM {EVENT_RECORDS} GROUP BY ALL""",
    )
    assert len(estimates) == len(exact_rows)
    for shard, day, lags in exact_rows:
        count, *quantiles, max_lag = estimates[shard, day]
        assert (count, max_lag) == (len(lags), max(lags))
        assert_quantiles(quantiles, [0.5, 0.95, 0.99], lags)


@parametrize_tables("awkward", "large_sample", "empty")
def test_popular_items(spark, folders, tables):
    data_dir = folders[tables]
    exact_rows = query_exact_rows(
        data_dir,
        f"SELECT kitchen_station, item_name, count(item_name) FROM {DEDUPLICATED_EVENTS} GROUP BY ALL",
    )
    exact_counts = {
        (station, item): count
        for station, item, count in exact_rows
        if item is not None
    }
    assert_popular_items(live.approx_popular_items(spark, data_dir), exact_counts)


def test_popular_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = (
        [f"rare {number}" for number in range(30_000)]
        + ["just in"] * 320
        + ["just out"] * 155
        + ["top"] * 1_500
    )
    random.Random(2).shuffle(names)
    events = [line(index, item_name=name) for index, name in enumerate(names)]
    write_table(tmp_path / "order_events.parquet", events, schemas.ORDER_EVENTS)
    exact_counts = Counter(("Bread Station", name) for name in names)
    assert_popular_items(live.approx_popular_items(spark, str(tmp_path)), exact_counts)
