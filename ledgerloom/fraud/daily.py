"""Compute daily totals per account and find the first transaction each day that exceeds a limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.clock import utc_date
from ledgerloom.functions.money import total
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.schema import ACCOUNT_DAY, MONEY_TOTAL, SENDER
from ledgerloom.sources.tables import Inputs, Tables

DAILY_COUNT = "daily_transaction_count"
DAILY_AMOUNT = "daily_transaction_amount"


def compute_daily_totals(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, total amount and any `extra_aggs` per account and UTC day."""
    return transactions.groupBy(SENDER, utc_date().alias("transaction_date")).agg(
        F.count("*").alias(DAILY_COUNT), total().alias(DAILY_AMOUNT), *extra_aggs
    )


def with_fraud_flag(totals: DataFrame, limits: FraudLimits) -> DataFrame:
    """Add `is_fraud` to daily totals."""
    return totals.withColumn(
        "is_fraud", limits.passed_by(F.col(DAILY_COUNT), F.col(DAILY_AMOUNT))
    )


def daily_activity_flags(
    transactions: DataFrame, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each account-day's totals and whether they exceed a limit. Supports batch and streaming DataFrames."""
    return with_fraud_flag(compute_daily_totals(transactions), limits)


def find_first_crossings(
    df: DataFrame,
    order_by: Sequence[str],
    limits: FraudLimits,
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Return the first row per account-day, sorted by `order_by`, at which the running totals exceed a limit.

    The totals are added as `daily_count` and `daily_amount`. If `prior_totals` is given, only its
    account-days are searched, starting from its `earlier_count` and `earlier_amount`.

    Row `limits.count + 1` always exceeds the count limit, so later rows are never shuffled, even on high-volume days.
    """
    running_window = (
        Window.partitionBy(ACCOUNT_DAY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count = F.col("daily_count")
    amount = F.col("daily_amount")
    running_totals = {
        "daily_count": F.row_number().over(running_window),
        "daily_amount": F.sum("amount").over(running_window),
    }
    candidates = df.withColumns(running_totals).filter(count <= limits.count + 1)
    if prior_totals is not None:
        combined_totals = {
            "daily_count": count + F.col("earlier_count"),
            "daily_amount": amount + F.col("earlier_amount"),
        }
        candidates = candidates.join(prior_totals, ACCOUNT_DAY).withColumns(
            combined_totals
        )
    crossings = top_n_per_group(
        candidates.filter(limits.passed_by(count, amount)), ACCOUNT_DAY, [count]
    )
    return crossings.select(*df.columns, count.cast("long"), amount.cast(MONEY_TOTAL))


def find_fraud_first_crossing(
    transactions: DataFrame, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the transaction at which each account-day first exceeded a limit, with its running totals."""
    order_by = ["timestamp", "transaction_id", "amount"]
    df = transactions.select(SENDER, utc_date().alias("transaction_date"), *order_by)
    return find_first_crossings(df, order_by, limits).select(
        *ACCOUNT_DAY,
        "transaction_id",
        F.col("timestamp").alias("detected_at"),
        "daily_count",
        "daily_amount"
    )


def run_daily_activity_flags(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Recompute daily totals and fraud flags over all landed transactions."""
    return daily_activity_flags(Tables(spark, inputs).transactions, limits)


def run_fraud_first_crossing(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find the landed transactions at which accounts first exceeded a daily limit."""
    return find_fraud_first_crossing(Tables(spark, inputs).transactions, limits)
