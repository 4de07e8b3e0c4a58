"""Unsupervised anomaly detection on daily account activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.fraud.evaluation import filter_confirmed_fraud
from ledgerloom.functions.clock import floor_div, utc_date, utc_hour
from ledgerloom.functions.money import is_credit, total
from ledgerloom.models.habits import habit_uses, with_habits
from ledgerloom.schema import ACCOUNT_DAY, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables

# Weight of the bank-wide prior in each account's baseline, in days of the account's own activity.
_PRIOR_DAYS = 5

_ACTIVITY_METRICS = ("busyness", "spending")


def _count_unique_attributes(transactions: DataFrame) -> DataFrame:
    """Count each account-day's attributes (device, location, 6-hour bucket) with a value unique to that day."""
    attributes_df = with_habits(transactions).withColumn(
        "day_part", floor_div(utc_hour(), 6).cast("string")
    )
    return (
        habit_uses(attributes_df, ["device", "place", "day_part"])
        .filter("first_day = last_day")
        .groupBy(SENDER, F.col("first_day").alias("transaction_date"))
        .agg(F.count_distinct("habit").alias("unique_traits"))
    )


def _mean_and_variance(name: str) -> Column:
    return F.struct(F.zeroifnull(F.avg(name)), F.zeroifnull(F.var_pop(name))).alias(
        name
    )


def _positive_z_score(value: Column, mean: Column, variance: Column) -> Column:
    return F.greatest(
        (value - mean) / F.sqrt(F.greatest(variance, F.lit(1e-6))), F.lit(0.0)
    )


def account_day_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Compute an anomaly score for each account-day relative to the account's other days.

    A device, location or 6-hour bucket seen on none of the other n - 1 days adds log n. Transaction count and spending
    each add their positive z-score against the account's baseline, and spending also adds its positive bank-wide
    z-score. Windows run over one row per day, so partition size is bounded by the number of days.
    """
    account_days = materialize(
        transactions.groupBy(SENDER, utc_date().alias("transaction_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.log(F.count("*")).alias("busyness"),
            F.log1p(total(F.when(is_credit(), 0).otherwise(F.abs("amount")))).alias(
                "spending"
            ),
        )
        .join(_count_unique_attributes(transactions), ACCOUNT_DAY, "left")
    )
    global_stats = account_days.agg(*map(_mean_and_variance, _ACTIVITY_METRICS)).first()

    account_window = Window.partitionBy(SENDER)
    active_days = F.count("*").over(account_window)

    def compute_account_z_score(name: str) -> Column:
        mean, variance = global_stats[name]
        offset = F.col(name) - mean
        weight = active_days - 1 + _PRIOR_DAYS
        baseline = (F.sum(offset).over(account_window) - offset) / weight
        mean_square = (
            F.sum(offset * offset).over(account_window)
            - offset * offset
            + _PRIOR_DAYS * variance
        ) / weight
        return _positive_z_score(offset, baseline, mean_square - baseline * baseline)

    global_z_score = _positive_z_score(
        F.col("spending"), *map(F.lit, global_stats["spending"])
    )
    score = sum(
        map(compute_account_z_score, _ACTIVITY_METRICS),
        global_z_score + F.zeroifnull("unique_traits") * F.log(active_days),
    )
    return account_days.select(
        *ACCOUNT_DAY, "transaction_count", score.alias("anomaly_score")
    )


def with_confirmed_fraud(
    account_days: DataFrame, transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Add a `has_confirmed_fraud` label to each account-day for evaluating scores."""
    fraud_days = (
        filter_confirmed_fraud(transactions, verdicts)
        .select(
            SENDER,
            utc_date().alias("transaction_date"),
            F.lit(True).alias("has_confirmed_fraud"),
        )
        .distinct()
    )
    return account_days.join(fraud_days, ACCOUNT_DAY, "left").fillna(
        {"has_confirmed_fraud": False}
    )


def run_account_day_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each account-day's anomaly score and whether analysts confirmed fraud on it."""
    tables = Tables(spark, inputs)
    scores = account_day_anomaly_scores(tables.transactions)
    return with_confirmed_fraud(scores, tables.transactions, tables.verdicts).select(
        *ACCOUNT_DAY, "transaction_count", "has_confirmed_fraud", "anomaly_score"
    )
