"""Forecast daily order line counts per station.

A station's weekday mean is based on a few noisy days, some of them holidays. The model excludes
chain-wide outlier days and shrinks each mean toward a pooled estimate based on the station's overall
level and the chain's weekly seasonality. The amount of shrinkage is estimated from the data (empirical
Bayes): a high-volume station keeps its own seasonality, while a low-volume one tends toward the
chain's. The result is then scaled by the chain's trend.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
)

from ticketrail.errors import require_positive
from ticketrail.operators.station_load import STATION_KEYS, date_bounds
from ticketrail.sources.scratch import checkpoint

DAYS_PER_WEEK = 7

# A day is an outlier if the chain's line count is over this many median absolute deviations from its weekday median.
_OUTLIER_DEVIATIONS = 6

# On a short history the pooled mean is noisy too, so the station mean always keeps some weight.
_MIN_CREDIBILITY_WEIGHT = 0.25


def daily_counts(lines: DataFrame) -> DataFrame:
    """Count order ``lines`` per station and ``order_date``. Days with no lines have no row."""
    return checkpoint(
        lines.groupBy(*STATION_KEYS, "order_date").agg(count("*").alias("lines"))
    )


def backtest(lines: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Hold out the last ``days`` days, forecast them from the earlier history, and return predictions with actuals.

    ``baseline_count`` is the simple weekday mean that the forecast should outperform.
    """
    require_positive(days=days)
    daily = daily_counts(lines)
    start_date, end_date = date_bounds(daily, col("order_date"))
    predictions = _predict(daily, start_date, date_sub(end_date, days), days)
    actuals = daily.withColumnRenamed("lines", "actual_count")
    joined = predictions.join(actuals, [*STATION_KEYS, "order_date"], "left").fillna(
        {"actual_count": 0}
    )
    return joined.select(
        *STATION_KEYS, "order_date", "actual_count", "baseline_count", "predicted_count"
    )


def forecast(lines: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Return each station's ``predicted_count`` for the ``days`` days after the end of the history."""
    require_positive(days=days)
    daily = daily_counts(lines)
    start_date, end_date = date_bounds(daily, col("order_date"))
    return _predict(daily, start_date, end_date, days).drop("baseline_count")


def _build_training_calendar(
    train_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per training day, with the chain-wide line count and an ``ordinary`` (non-outlier) flag.

    A whole week with no lines is treated as missing data. Its days are not ``ordinary`` and do not affect the
    outlier thresholds.
    """
    offsets = explode(
        when(start_date <= end_date, sequence(lit(0), datediff(end_date, start_date)))
    ).alias("offset")
    dates = train_df.sparkSession.range(1, numPartitions=1).select(offsets)
    chain_totals = train_df.groupBy("order_date").agg(
        F.sum("lines").alias("chain_lines")
    )
    by_weekday = Window.partitionBy("weekday")
    by_week = Window.partitionBy(
        floor(datediff(end_date, "order_date") / DAYS_PER_WEEK)
    )
    return (
        dates.select(date_add(start_date, "offset").alias("order_date"))
        .join(chain_totals, "order_date", "left")
        .fillna({"chain_lines": 0})
        .withColumn("weekday", weekday("order_date"))
        .withColumn(
            "recorded", when(F.sum("chain_lines").over(by_week) > 0, col("chain_lines"))
        )
        .withColumn(
            "deviation", F.abs(col("recorded") - median("recorded").over(by_weekday))
        )
        .withColumn(
            "ordinary",
            col("deviation")
            <= _OUTLIER_DEVIATIONS * median("deviation").over(by_weekday),
        )
    )


def _weekday_means(train_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the mean (``own``), variance and ``pooled`` mean per station and weekday, excluding outlier days."""
    is_inlier = col("ordinary")
    weekday_stats = calendar.groupBy("weekday").agg(
        count("*").alias("all_days"),
        count_if(is_inlier).alias("days"),
        avg(when(is_inlier, col("chain_lines"))).alias("rhythm"),
    )
    lines = when(is_inlier, col("lines").cast("double"))
    # Both broadcast tables are small: one row per calendar day and one per weekday.
    sums = (
        train_df.join(broadcast(calendar), "order_date")
        .groupBy(*STATION_KEYS, "weekday")
        .agg(
            F.sum("lines").alias("all_lines"),
            F.sum(lines).alias("total"),
            F.sum(lines * lines).alias("squares"),
        )
    )
    by_station = Window.partitionBy(*STATION_KEYS)
    station_share = try_divide(
        F.sum("total").over(by_station),
        F.sum(col("rhythm") * col("days")).over(by_station),
    )
    mean = try_divide("total", "days")
    return (
        train_df.select(STATION_KEYS)
        .distinct()
        .withColumn("weekday", explode(lit(list(range(DAYS_PER_WEEK)))))
        .join(sums, [*STATION_KEYS, "weekday"], "left")
        .fillna(0)
        .join(broadcast(weekday_stats), "weekday", "left")
        .withColumns(
            {
                "own": mean,
                "pooled": station_share * col("rhythm"),
                "variance": try_divide(
                    col("squares") - col("total") * mean, col("days") - 1
                ),
                "any_day": try_divide(
                    F.sum("total").over(by_station), F.sum("days").over(by_station)
                ),
            }
        )
    )


def _credibility_weight(means: DataFrame) -> Column:
    """Return the fraction of the gap between the station mean and the pooled mean that is signal rather than noise.

    Both variances are estimated across all stations by the method of moments: noise variance is proportional
    to the mean, and signal variance to its square.
    """
    station_mean = col("own")
    pooled_mean = col("pooled")
    excess_variance = (station_mean - pooled_mean) * (
        station_mean - pooled_mean
    ) - try_divide("variance", "days")
    dispersion, heterogeneity = means.agg(
        try_divide(F.sum("variance"), F.sum(pooled_mean)),
        try_divide(F.sum(excess_variance), F.sum(pooled_mean * pooled_mean)),
    ).first()
    signal = pooled_mean * max(heterogeneity or 0.0, 0.0)
    noise = try_divide(lit(dispersion or 0.0), "days")
    return greatest(try_divide(signal, signal + noise), lit(_MIN_CREDIBILITY_WEIGHT))


def _trend_factor(calendar: DataFrame, date: Column) -> Column:
    """Return the multiplier for the chain's linear trend on ``date``.

    A slope that could be explained by noise is damped toward zero, and the factor is clamped to [0.5, 2].
    """
    day = unix_date("order_date")
    level = try_divide(
        "chain_lines", avg("chain_lines").over(Window.partitionBy("weekday"))
    )
    daily_levels = calendar.where("ordinary").select(
        day.alias("day"), level.alias("level")
    )
    r_squared = regr_r2("level", "day")
    noise_to_signal = try_divide(
        1 - r_squared, r_squared * greatest(count("level") - DAYS_PER_WEEK - 1, lit(0))
    )
    damped_slope = regr_slope("level", "day") * greatest(1 - noise_to_signal, lit(0))
    slope, mean_day = daily_levels.agg(damped_slope, avg("day")).first()
    return least(
        greatest(1 + (slope or 0.0) * (unix_date(date) - (mean_day or 0.0)), lit(0.5)),
        lit(2.0),
    )


def _predict(
    daily: DataFrame, start_date: Column, end_date: Column, days: int
) -> DataFrame:
    """Train on ``start_date`` through ``end_date`` and predict the next ``days`` days."""
    train_df = daily.where(col("order_date") <= end_date)
    calendar = checkpoint(_build_training_calendar(train_df, start_date, end_date))
    means = checkpoint(_weekday_means(train_df, calendar))
    forecast_date = date_add(end_date, "offset")
    shrunk_mean = col("pooled") + _credibility_weight(means) * (
        col("own") - col("pooled")
    )
    predicted = shrunk_mean * _trend_factor(calendar, forecast_date)

    first_offset = pmod(col("weekday") - weekday(end_date) - 1, lit(DAYS_PER_WEEK)) + 1
    offsets = when(
        first_offset <= days, sequence(first_offset, lit(days), lit(DAYS_PER_WEEK))
    )
    return means.withColumn("offset", explode(offsets)).select(
        *STATION_KEYS,
        forecast_date.alias("order_date"),
        coalesce(col("all_lines") / col("all_days"), lit(0.0)).alias("baseline_count"),
        greatest(coalesce(predicted, "any_day"), lit(0.0)).alias("predicted_count"),
    )
