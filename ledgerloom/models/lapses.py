"""Churn (lapse) prediction for active customers."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import DAILY_COUNT, compute_daily_totals
from ledgerloom.insights.owners import inner_join_owner
from ledgerloom.models.classifier import LogisticModel
from ledgerloom.sources.scratch import materialize, supersede
from ledgerloom.sources.tables import Inputs, Tables

LAPSE_CUTOFF = datetime(2024, 2, 17, tzinfo=UTC)

# Interval between training snapshots, counting back from the latest date whose outcome is known.
_SNAPSHOT_EVERY_DAYS = 15


def customer_lapse_model(
    transactions: DataFrame,
    accounts: DataFrame,
    cutoff: date,
    lookback_days: int = 60,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict inactivity over `horizon_days` for each customer active in the `lookback_days` before `cutoff`.

    `lapsed` is the observed outcome; `lapse_probability` uses no data from `cutoff` onwards. Training snapshots go
    back through the full history, stopping at the first whose lookback window includes the earliest transaction date.
    """
    daily_counts = materialize(
        inner_join_owner(compute_daily_totals(transactions), accounts)
        .groupBy("customer_id", "transaction_date")
        .agg(F.sum(DAILY_COUNT).alias("rows"))
    )
    latest_snapshot = F.lit(cutoff - timedelta(days=horizon_days))

    def to_snapshot_index(day: Column) -> Column:
        return F.greatest(
            F.ceil(F.date_diff(latest_snapshot, day) / _SNAPSHOT_EVERY_DAYS).cast(
                "int"
            ),
            F.lit(0),
        )

    def to_snapshot_date(index: Column) -> Column:
        return F.date_sub(latest_snapshot, index * _SNAPSHOT_EVERY_DAYS)

    day = F.col("transaction_date")
    age = F.col("age")
    transaction_count = F.col("rows")
    snapshot_indices = F.sequence(
        to_snapshot_index(day + lookback_days), to_snapshot_index(day - horizon_days)
    )
    earliest_snapshot = daily_counts.agg(
        to_snapshot_date(to_snapshot_index(F.min(day) + lookback_days))
    ).scalar()
    in_lookback = age > 0
    snapshots = supersede(
        daily_counts,
        daily_counts.withColumn(
            "as_of",
            F.explode(
                F.array_append(F.transform(snapshot_indices, to_snapshot_date), cutoff)
            ),
        )
        .withColumn("age", F.date_diff("as_of", day))
        .filter(
            age.between(1 - horizon_days, lookback_days)
            & (F.col("as_of") >= earliest_snapshot)
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.sum(F.when(in_lookback, transaction_count)).alias("recent_transactions"),
            F.bool_and(in_lookback).alias("lapsed"),
            F.min(F.when(in_lookback, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.count_if(in_lookback).alias("active_days"),
            F.count_if(age.between(1, lookback_days // 2)).alias("later_active_days"),
        )
        .filter(F.col("active_days") > 0),
    )
    activity_rate = F.col("active_days") / (lookback_days + 1 - F.col("idle_days"))
    features = {
        "volume": F.log("recent_transactions"),
        "regularity": F.log("active_days"),
        "later_regularity": F.log1p("later_active_days"),
        "silence": F.col("idle_days") / lookback_days,
        "log_silence": F.log("idle_days"),
        "visits_missed": F.log1p(activity_rate * (F.col("idle_days") - 1)),
        "tenure": F.col("known_days") / lookback_days,
    }
    features_df = snapshots.withColumns(features)
    model = LogisticModel.fit(
        features_df.filter(F.col("as_of") < cutoff), list(features), "lapsed"
    )
    return features_df.filter(F.col("as_of") == cutoff).select(
        "customer_id",
        "recent_transactions",
        "lapsed",
        model.probability().alias("lapse_probability"),
    )


def run_customer_lapse_model(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = LAPSE_CUTOFF
) -> DataFrame:
    """Predict which active customers will make no transactions in the 30 days starting on the `cutoff` date."""
    tables = Tables(spark, inputs)
    return customer_lapse_model(
        tables.transactions, tables.accounts, cutoff.astimezone(UTC).date()
    )
