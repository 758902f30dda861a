"""Evaluate the ML models on holdout data and check that they handle insufficient data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    NOON,
    assert_same_rows,
    make_df,
    read_input_rows,
    line,
    parametrize_tables,
    collect_dicts,
    collect_sorted_tuples,
    write_table,
)
from ticketrail.models import demand, load_shapes, overload_risk, routing
from ticketrail.plans import predictions
from ticketrail.schemas import ORDER_ITEMS
from ticketrail.sources.catalog import load

MODELS = [
    predictions.station_demand_forecast,
    predictions.next_week_demand,
    predictions.learned_station_classifier,
    predictions.restaurant_load_clusters,
    predictions.overload_risk_model,
]


@pytest.mark.concurrent
@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@parametrize_tables("sample", "large_sample")
def test_forecast_outperforms_weekday_mean_baseline(spark, folders, tables):
    rows = collect_dicts(predictions.station_demand_forecast(spark, folders[tables]))

    def compute_l2_error(column):
        return math.dist(
            [row[column] for row in rows], [row["actual_count"] for row in rows]
        )

    assert compute_l2_error("predicted_count") < compute_l2_error("baseline_count")


def test_actual_and_baseline_counts(spark, awkward_dir):
    history = read_input_rows(awkward_dir, "order_items")
    counts = Counter(
        (row["restaurant_id"], row["kitchen_station"], row["order_date"])
        for row in history
    )
    min_date = min(key[2] for key in counts)
    max_date = max(key[2] for key in counts)
    expected = []
    stations = {key[:2] for key in counts if (max_date - key[2]).days >= 7}
    for *station, day in [
        (*station, max_date - timedelta(lag))
        for station in stations
        for lag in range(7)
    ]:
        lagged_counts = [
            counts[(*station, day - timedelta(lag))]
            for lag in range(7, (day - min_date).days + 1, 7)
        ]
        expected.append(
            (
                *station,
                day,
                counts[(*station, day)],
                sum(lagged_counts) / len(lagged_counts),
            )
        )
    result_df = predictions.station_demand_forecast(spark, awkward_dir)
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in collect_sorted_tuples(result_df, "predicted_count")
    )
    assert_same_rows(
        result_df.drop("predicted_count"),
        [dict(zip(result_df.columns, row)) for row in expected],
    )


def test_forecast_on_truncated_history_matches_backtest(spark, sample_dir, tmp_path):
    history = read_input_rows(sample_dir, "order_items")
    max_date = max(row["order_date"] for row in history)
    train_rows = [row for row in history if (max_date - row["order_date"]).days >= 7]
    write_table(tmp_path / "order_items.parquet", train_rows, ORDER_ITEMS)
    backtest_rows = collect_dicts(
        predictions.station_demand_forecast(spark, sample_dir)
    )
    assert_same_rows(predictions.next_week_demand(spark, str(tmp_path)), backtest_rows)


def test_holdout_week_does_not_leak_into_predictions(spark):
    train_rows = [
        line(index, event_time=NOON + timedelta(days=index // 2)) for index in range(6)
    ]
    for holdout_days in ([9], [3, 3, 4, 9, 9]):
        rows = train_rows + [
            line(100 + n, event_time=NOON + timedelta(days=day))
            for n, day in enumerate(holdout_days)
        ]
        assert (
            collect_sorted_tuples(
                demand.backtest(make_df(spark, rows)), "predicted_count"
            )
            == [(2.0,)] * 7
        )


def test_forecast_follows_linear_trend(spark):
    days = [day for day in range(70) for _ in range(100 + day)]
    forecast_df = demand.forecast(
        make_df(spark, [line(0, event_time=NOON + timedelta(days=day)) for day in days])
    )
    predicted = [
        count
        for _, count in collect_sorted_tuples(
            forecast_df, "order_date", "predicted_count"
        )
    ]
    assert predicted == pytest.approx(list(range(170, 177)), rel=0.03)


def test_forecast_is_robust_to_demand_spike_and_outlier_date(spark):
    days = [-700] + [
        day for day in range(35) for _ in range(200 if day == 14 else 1 + day % 7)
    ]
    forecast_df = demand.forecast(
        make_df(
            spark, [line(0, event_time=NOON + timedelta(days=day)) for day in days]
        ),
        days=9,
    )
    predicted = [
        count
        for _, count in collect_sorted_tuples(
            forecast_df, "order_date", "predicted_count"
        )
    ]
    assert predicted == pytest.approx([1, 2, 3, 4, 5, 6, 7, 1, 2])


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample", 0.85), ("large_sample", 0.95)]
)
def test_station_classifier_holdout_accuracy(spark, folders, tables, accuracy):
    data_dir = folders[tables]
    station_counts = defaultdict(Counter)
    for row in read_input_rows(data_dir, "order_items"):
        station_counts[row["item_name"]][row["kitchen_station"]] += 1
    station_counts.pop(None, None)
    routed = collect_sorted_tuples(
        predictions.learned_station_classifier(spark, data_dir)
    )
    assert [row[:3] for row in routed] == sorted(
        (
            name,
            min(counts, key=lambda station: (-counts[station], station)),
            len(name) % 5 == 0,
        )
        for name, counts in station_counts.items()
    )
    assert (
        np.mean(
            [
                label == predicted
                for _, label, is_holdout, predicted in routed
                if is_holdout
            ]
        )
        >= accuracy
    )


def test_routing_ignores_case_and_holdout_labels(spark):
    labels = {
        "lamb stew": "Hot",
        "fish stew": "Hot",
        "lime soda": "Bar",
        "?!": "Bar",
        "OKRAS STEW": "Secret",
    }
    lines_df = make_df(
        spark,
        [
            line(0, item_name=name, kitchen_station=station)
            for name, station in labels.items()
        ],
    )
    routed = dict(
        collect_sorted_tuples(
            routing.evaluate_routing(lines_df), "item_name", "predicted_station"
        )
    )
    assert routed == labels | {"OKRAS STEW": "Hot"}

    for stations, fallback in [
        (["Secret"], "General Kitchen"),
        (["Secret", "Bar"], "Bar"),
    ]:
        fallback_df = routing.evaluate_routing(
            lines_df.where(col("kitchen_station").isin(stations))
        )
        assert set(collect_sorted_tuples(fallback_df, "predicted_station")) == {
            (fallback,)
        }


def test_classifier_uses_rare_terms_without_collecting_to_driver(spark, monkeypatch):
    # Dish names are synthetic. Each is a rare term and the only predictor of the station.
    dishes = {
        "".join(chars): "ABC"[index % 3]
        for index, chars in enumerate(product("bdgkaeiou", repeat=4))
    }
    rows = [
        line(0, item_name=f"small {dish}", kitchen_station=station)
        for dish, station in dishes.items()
    ]
    monkeypatch.setattr(routing, "COMMON_TERMS", 10)

    classifier = routing.StationClassifier.fit(
        routing.get_majority_stations(make_df(spark, rows))
    )
    assert classifier.model.stages[-1].numFeatures == 10
    expected = [
        (f"LARGE {dish.upper()}", station) for dish, station in dishes.items()
    ] * 2
    unseen_df = make_df(
        spark,
        [line(0, item_name=name) for name in [None, *(name for name, _ in expected)]],
    )
    routed = [
        tuple(row)
        for row in classifier.predict(unseen_df.select("item_name")).collect()
    ]
    assert (
        len(routed) == len(expected) + 1 and dict(routed)[None] in classifier.stations
    )
    assert (Counter(routed) & Counter(expected)).total() >= 0.99 * len(expected)


@parametrize_tables("awkward", "large_sample")
def test_restaurants_are_assigned_to_nearest_centroid(spark, folders, tables):
    data_dir = folders[tables]
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_input_rows(data_dir, "order_items"):
        hourly_counts[row["restaurant_id"]][row["event_time"].hour] += 1
    ids, totals, peak_hours, clusters, distances = zip(
        *collect_sorted_tuples(predictions.restaurant_load_clusters(spark, data_dir))
    )
    counts = np.array([hourly_counts[restaurant_id] for restaurant_id in ids])
    assert (sorted(hourly_counts), list(counts.sum(1)), list(counts.argmax(1))) == (
        list(ids),
        list(totals),
        list(peak_hours),
    )
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]

    profiles = counts / counts.sum(1, keepdims=True)
    labels = np.array(clusters) - 1
    centroids = np.array([profiles[labels == cluster].mean(0) for cluster in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )
    assert distances == pytest.approx(centroid_distances.min(1))


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    peak_hours = {"a": 20, "b": 12, "c": 20, "d": 12, "e": 20}
    rows = [
        line(0, restaurant_id=name, event_time=NOON.replace(hour=hour))
        for name, hour in peak_hours.items()
    ]
    lines_df = make_df(spark, rows)
    clusters = collect_sorted_tuples(
        load_shapes.cluster_restaurants(lines_df),
        "restaurant_id",
        "cluster_id",
        "centre_distance",
    )
    assert clusters == [("a", 1, 0), ("b", 2, 0), ("c", 1, 0), ("d", 2, 0), ("e", 1, 0)]


def test_empty_cluster_is_reseeded_from_farthest_profile(spark):
    rows = [
        line(0, restaurant_id=name, event_time=NOON.replace(hour=9 + (name > "c")))
        for name in "abcde"
    ]
    single_cluster_df = load_shapes.build_load_profiles(
        make_df(spark, rows)
    ).withColumn("cluster", lit(0))
    reseeded_df = load_shapes.reseed_empty_cluster(single_cluster_df, cluster=7)
    assert collect_sorted_tuples(reseeded_df, "restaurant_id", "cluster") == list(
        zip("abcde", [0, 0, 0, 7, 7])
    )


def test_overload_warning_precision_and_recall(spark, large_sample_dir):
    scored_df = predictions.overload_risk_model(spark, large_sample_dir)
    confusion = Counter(collect_sorted_tuples(scored_df, "warning", "overloaded_next"))
    true_pos = confusion[True, True]
    false_pos = confusion[True, False]
    false_neg = confusion[False, True]
    assert true_pos > 2 * false_pos and true_pos > 2 * false_neg


def test_window_features_do_not_leak_future_data(spark, awkward_dir, tiny_slices):
    history_df = load(spark, awkward_dir, "order_items")
    truncated_df = overload_risk.build_window_features(
        history_df.where("event_id < 1500")
    ).drop("overloaded_next")
    full_df = (
        overload_risk.build_window_features(history_df)
        .where("last_event_id < 1500")
        .drop("overloaded_next")
    )
    assert collect_sorted_tuples(truncated_df) == collect_sorted_tuples(full_df) != []


def test_overload_label_comes_from_next_window(spark):
    lines_df = make_df(
        spark,
        [
            line(index, kitchen_station=station)
            for index, station in enumerate("ABCAABBCDB")
        ],
    )
    features_df = overload_risk.build_window_features(lines_df, size=3, threshold=2)
    labels = [
        label
        for *_, label in collect_sorted_tuples(
            features_df, "window_number", "kitchen_station", "overloaded_next"
        )
    ]
    assert labels == [True, False, False, False, False, None, None, None]
