"""Week-ahead forecast of hourly transaction counts by type."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.clock import (
    HOUR,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables

FORECAST_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)

_TYPE = "transaction_type"
_HOURS_PER_WEEK = 168
_RECENT_WEEKS = 4
_PROFILE_WEEKS = 26
_ECHO_MONTHS = 6
# A count affects `profile` for 26 weeks, which affects `monthly_echo` for up to a year (not every month has a 31st).
_LOOKBACK_WEEKS = _PROFILE_WEEKS + 53

# Prior feature weights (used as is without training data) and the ridge penalty that shrinks the fit towards them.
_PRIOR_WEIGHTS = {
    "last_week_count": 0.0,
    "recent": 0.0,
    "profile": 1.0,
    "monthly_echo": 0.0,
}
_RIDGE_PENALTY = 50.0


def _hourly_counts(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return zero-filled hourly counts through the forecast week for each type seen before `cutoff` (`hour` 0).

    Long after a type was last seen, its counts and features are all zero and do not affect the fit. Those weeks
    are skipped, so an outlier timestamp in another century adds few rows.
    """
    hour = floor_div(micros_between(F.lit(cutoff), "timestamp"), to_micros(HOUR))
    counts = materialize(transactions.groupBy(_TYPE, hour.alias("hour")).count())
    week = F.col("week")
    hours_of_week = F.sequence(
        F.greatest("first", week * _HOURS_PER_WEEK), (week + 1) * _HOURS_PER_WEEK - 1
    )
    grid = (
        counts.filter(F.col("hour") < 0)
        .groupBy(_TYPE, floor_div(F.col("hour"), _HOURS_PER_WEEK).alias("week"))
        .agg(F.min("hour").alias("first"))
        .withColumn(
            "week",
            F.explode(
                F.array_append(
                    F.sequence(week, F.least(week + _LOOKBACK_WEEKS, F.lit(0))), 0
                )
            ),
        )
        .groupBy(_TYPE, "week")
        .agg(F.min("first").alias("first"))
        .select(_TYPE, F.explode(hours_of_week).alias("hour"))
    )
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(cutoff)) + F.col("hour") * to_micros(HOUR)
    )
    return join_null_safe(grid, counts, [_TYPE, "hour"], "left").select(
        _TYPE,
        "hour",
        hour_start.alias("hour_start"),
        F.zeroifnull("count").alias("actual_count"),
    )


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add lag and rolling-average features that only use data from at least a week before each hour."""
    count = F.col("actual_count")
    weekly_window = Window.partitionBy(
        _TYPE, F.pmod("hour", F.lit(_HOURS_PER_WEEK))
    ).orderBy("hour")
    monthly_window = Window.partitionBy(
        _TYPE, F.dayofmonth(utc_date("hour_start")), utc_hour("hour_start")
    ).orderBy("hour")
    monthly_residual = F.avg(count - F.col("profile")).over(
        monthly_window.rowsBetween(-_ECHO_MONTHS, -1)
    )
    return (
        hourly_df.withColumns(
            {
                "weeks_known": F.row_number().over(weekly_window) - 1,
                "last_week_count": F.lag(count, 1, 0).over(weekly_window),
                "recent": F.avg(count).over(
                    weekly_window.rowsBetween(-_RECENT_WEEKS, -1)
                ),
                "profile": F.avg(count).over(
                    weekly_window.rowsBetween(-_PROFILE_WEEKS, -1)
                ),
            }
        )
        .withColumn("monthly_echo", monthly_residual)
        .fillna(0, ["recent", "profile", "monthly_echo"])
    )


def _fit_ridge_blend(train_df: DataFrame) -> Column:
    """Fit a ridge regression on the lag features, shrunk towards `profile`, and return the prediction expression."""
    features = list(_PRIOR_WEIGHTS)
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    products = (
        F.col(left).cast("double") * F.col(right)
        for left in features
        for right in (*features, "actual_count")
    )
    sums = train_df.filter(F.col("weeks_known") >= _RECENT_WEEKS).agg(
        *(F.zeroifnull(F.sum(expr)) for expr in products)
    )
    moments = np.reshape(sums.first(), (len(features), -1))
    correction = np.linalg.pinv(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features))
    ) @ (moments @ np.append(-prior, 1))
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, prior + correction, strict=True)
    )


def hourly_flow_forecast(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each type's forecast, actual and previous-week counts for the 168 hours from `cutoff`.

    The regression combines weekly seasonality (the same hour in earlier weeks) with past residuals for the same day
    of the month, which capture recurring payments such as salaries and standing orders.
    """
    hourly_df = materialize(_with_lag_features(_hourly_counts(transactions, cutoff)))
    forecast = F.greatest(
        _fit_ridge_blend(hourly_df.filter(F.col("hour") < 0)), F.lit(0.0)
    )
    return hourly_df.filter(F.col("hour") >= 0).select(
        _TYPE,
        "hour_start",
        "actual_count",
        "last_week_count",
        forecast.alias("forecast_count"),
    )


def run_hourly_flow_forecast(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the hourly number of transactions of each type for the week from `cutoff`."""
    return hourly_flow_forecast(Tables(spark, inputs).transactions, cutoff)
