"""Predict, when a restaurant's window closes, whether a station will be overloaded in the next window.

Overloads come from large orders for one station. Such an order is often already in progress at window close,
and its ``total_products`` indicates how many lines remain. A logistic regression is fitted on these features.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from ticketrail.models import convergence
from ticketrail.operators.history import get_new_events
from ticketrail.operators.windows import OVERLOAD_THRESHOLD, WINDOW_SIZE, assign_windows
from ticketrail.sources.scratch import checkpoint, stage_to_parquet

RISK_THRESHOLD = 0.5

_LINE_COLUMNS = [
    "event_id",
    "restaurant_id",
    "order_id",
    "kitchen_station",
    "total_products",
]
_WINDOW_KEYS = ["restaurant_id", "window_number"]
_STATION_WINDOW_COLUMNS = [
    *_WINDOW_KEYS,
    "kitchen_station",
    "last_event_id",
    "station_lines",
]
_FEATURE_COLUMNS = [
    "window_share",
    "open_order_share",
    "announced_share",
    "expected_share",
]


def build_window_features(
    lines: DataFrame, size: int = WINDOW_SIZE, threshold: int = OVERLOAD_THRESHOLD
) -> DataFrame:
    """Build one row per restaurant, full window and station in that window, with features as of window close.

    The features are the station's share of the window, its share of the order open at window close, the share
    of the next window that this order's remaining lines would fill, and the product of the last two.
    ``overloaded_next`` is the label, and is null until the next window fills or the station is overloaded in it.
    """
    window = Window.partitionBy(*_WINDOW_KEYS)
    in_open_order = col("order_id").eqNullSafe(
        max_by("order_id", "event_id").over(window)
    )
    station_stats = (
        assign_windows(lines.select(_LINE_COLUMNS), size, ["restaurant_id"])
        .withColumn("in_open_order", in_open_order)
        .groupBy(*_WINDOW_KEYS, "kitchen_station")
        .agg(
            count("*").alias("station_lines"),
            count_if("in_open_order").alias("open_lines"),
            F.max(when(col("in_open_order"), col("total_products"))).alias("claimed"),
            F.max("event_id").alias("last_event_id"),
        )
    )
    open_lines = F.sum("open_lines").over(window)
    remaining_lines = least(
        greatest(F.max("claimed").over(window) - open_lines, lit(0)), lit(size)
    )
    features = station_stats.select(
        *_WINDOW_KEYS,
        "kitchen_station",
        "station_lines",
        F.max("last_event_id").over(window).alias("last_event_id"),
        (F.sum("station_lines").over(window) == size).alias("is_full"),
        (col("station_lines") / size).alias("window_share"),
        (col("open_lines") / open_lines).alias("open_order_share"),
        (remaining_lines / size).alias("announced_share"),
    )
    features = stage_to_parquet(
        features.withColumn(
            "expected_share", col("open_order_share") * col("announced_share")
        ),
        "signs",
    )

    # At most ``size / threshold`` stations can be overloaded in one window, which bounds the collected list.
    outcomes = features.groupBy(
        "restaurant_id", (col("window_number") - 1).alias("window_number")
    ).agg(
        collect_list(
            when(col("station_lines") >= threshold, col("kitchen_station"))
        ).alias("overloaded"),
        bool_or("is_full").alias("is_decided"),
    )
    label = when(array_contains("overloaded", col("kitchen_station")), True).when(
        col("is_decided"), False
    )
    full_windows = features.where("is_full").join(outcomes, _WINDOW_KEYS, "left")
    return full_windows.select(
        *_STATION_WINDOW_COLUMNS, *_FEATURE_COLUMNS, label.alias("overloaded_next")
    )


@dataclass(frozen=True)
class RiskModel:
    """Logistic model of overload risk. The log odds are ``intercept`` plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "RiskModel":
        """Fit the model on the labeled rows of :func:`build_window_features`.

        Features are ratios of small counts, so many rows are identical. Each distinct example is fitted once,
        weighted by its count, which makes an iteration far cheaper than a pass over all windows.
        """
        labeled = features.withColumn(
            "label", col("overloaded_next").cast("double")
        ).dropna(subset="label")
        weighted_examples = checkpoint(
            labeled.groupBy("label", *_FEATURE_COLUMNS).agg(count("*").alias("windows"))
        )
        class_counts = dict(
            weighted_examples.groupBy("label").agg(F.sum("windows")).collect()
        )
        if len(class_counts) < 2:
            # With fewer than two classes, fall back to the smoothed overload base rate.
            return cls(
                math.log(
                    (class_counts.get(1.0, 0) + 0.5) / (class_counts.get(0.0, 0) + 1)
                ),
                {},
            )
        train_df = weighted_examples.withColumn(
            "features", array_to_vector(array(*_FEATURE_COLUMNS))
        )
        estimator = LogisticRegression(weightCol="windows", regParam=1e-5, tol=1e-4)
        model = estimator.setMaxIter(convergence.MAX_ITERATIONS).fit(train_df)
        convergence.warn_if_not_converged(
            "the overload risk model", model.summary.totalIterations
        )
        return cls(
            model.intercept,
            dict(zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist())),
        )

    def risk(self) -> Column:
        """Return the probability that a feature row's station is overloaded in the next window."""
        log_odds = sum(
            (col(feature) * weight for feature, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def predict_overload_risk(
    history: DataFrame,
    events: DataFrame,
    size: int = WINDOW_SIZE,
    threshold: int = OVERLOAD_THRESHOLD,
    risk_threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Train on the history and score the overload risk after each full window of the feed's new events."""
    model = RiskModel.fit(build_window_features(history, size, threshold))
    new_events = stage_to_parquet(
        get_new_events(events.select(_LINE_COLUMNS), history), "new-events"
    )
    risk = model.risk()
    return build_window_features(new_events, size, threshold).select(
        *_STATION_WINDOW_COLUMNS,
        risk.alias("risk"),
        (risk >= risk_threshold).alias("warning"),
        "overloaded_next",
    )
