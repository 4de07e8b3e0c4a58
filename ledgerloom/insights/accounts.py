"""Account reports: monthly activity, device usage, time-of-day patterns and dormancy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_date
from ledgerloom.functions.money import (
    mean_from_sum,
    coalesce_zero,
    signed_amount,
    total,
)
from ledgerloom.insights.senders import to_partial_aggregates, summarize_senders
from ledgerloom.operators.ranking import most_frequent
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

MONTHLY_TABLE = "account_monthly_activity"
DEVICE_TABLE = "device_usage_analysis"
TIME_OF_DAY_TABLE = "time_based_analysis"

ACCOUNT_MONTH = [SENDER, "year", "month"]


def compute_monthly_aggregates(transactions: DataFrame) -> DataFrame:
    """Aggregate each account and month by device type and, separately, by transaction type.

    `rows` and `amount` are populated for the device grouping set and null for the transaction type grouping set.
    """
    is_device_group = F.grouping("device_type") == 0
    dimensions = ["device_type", "transaction_type"]
    return (
        to_partial_aggregates(transactions)
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        .groupingSets(
            [[*ACCOUNT_MONTH, dimension] for dimension in dimensions],
            *ACCOUNT_MONTH,
            *dimensions
        )
        .agg(
            F.when(is_device_group, F.sum("rows")).alias("rows"),
            F.when(is_device_group, total()).alias("amount"),
        )
        .filter(F.col("rows").isNotNull() | F.col("transaction_type").isNotNull())
    )


def summarize_months(monthly_aggregates: DataFrame) -> DataFrame:
    """Roll up the output of `compute_monthly_aggregates` into the `account_monthly` report."""
    return monthly_aggregates.groupBy(ACCOUNT_MONTH).agg(
        F.sum("rows").alias("monthly_transactions"),
        total().alias("monthly_volume"),
        F.count("transaction_type").alias("transaction_type_diversity"),
        most_frequent("device_type", "rows").alias("primary_device"),
        F.sum(F.nvl2("device_type", "rows", F.lit(0))).alias("device_usage_count"),
    )


def account_monthly(transactions: DataFrame) -> DataFrame:
    """Compute volume, distinct transaction type count and most used device per account and calendar month."""
    return summarize_months(compute_monthly_aggregates(transactions))


def device_usage(transactions: DataFrame) -> DataFrame:
    """Aggregate usage by account and device type. Null device types form their own group."""
    return (
        to_partial_aggregates(transactions)
        .groupBy(SENDER, "device_type")
        .agg(
            F.sum("rows").alias("transactions_count"),
            total().alias("total_amount"),
            F.max("latest").alias("last_used"),
        )
    )


def time_based(transactions: DataFrame) -> DataFrame:
    """Split each account's mean amount into three time-of-day contributions that sum to the overall mean."""

    def contribution_to_mean(band: str) -> Column:
        return mean_from_sum(coalesce_zero(band), F.col("rows"))

    return summarize_senders(transactions).select(
        SENDER,
        contribution_to_mean("business").alias("avg_business_hour_amount"),
        contribution_to_mean("evening").alias("avg_evening_amount"),
        contribution_to_mean("early_morning").alias("avg_early_morning_amount"),
        F.col("latest").alias("last_transaction_time"),
    )


def find_dormant_accounts(
    transactions: DataFrame, accounts: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return accounts that have never sent a transaction, or have sent none for at least `idle_days` days.

    Inactivity is measured as of the latest transaction date in the table.
    """
    is_sender = F.col("is_sender")
    parties = F.stack(F.lit(2), SENDER, F.lit(True), RECEIVER, F.lit(False)).alias(
        "account_id", "is_sender"
    )
    activity = materialize(
        transactions.select("*", parties)
        .groupBy("account_id")
        .agg(
            F.max(F.when(is_sender, F.col("timestamp"))).alias("last_sent_at"),
            total(F.when(is_sender, signed_amount())).alias("balance"),
            F.max(F.when(~is_sender, F.col("timestamp"))).alias("last_received_at"),
        )
    )
    as_of_date = activity.agg(utc_date(F.max("last_sent_at"))).scalar()
    return (
        accounts.join(activity, "account_id", "left")
        .select(
            "account_id",
            "customer_id",
            "last_sent_at",
            F.date_diff(as_of_date, utc_date("last_sent_at")).alias("idle_days"),
            coalesce_zero("balance").alias("balance"),
            "last_received_at",
        )
        .filter(F.col("last_sent_at").isNull() | (F.col("idle_days") >= idle_days))
    )


def run_account_monthly(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the monthly account activity table."""
    return publish(
        account_monthly(Tables(spark, inputs).transactions), MONTHLY_TABLE, output
    )


def run_device_usage(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the device usage table."""
    return publish(
        device_usage(Tables(spark, inputs).transactions), DEVICE_TABLE, output
    )


def run_time_based(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the time-of-day analysis table."""
    return publish(
        time_based(Tables(spark, inputs).transactions), TIME_OF_DAY_TABLE, output
    )


def run_dormant_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List accounts that have sent no transactions for at least 90 days."""
    tables = Tables(spark, inputs)
    return find_dormant_accounts(tables.transactions, tables.accounts)
