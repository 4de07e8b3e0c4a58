"""Detect sender accounts with no matching customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.insights.senders import summarize_senders
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import SENDER
from ledgerloom.sources.tables import Inputs, Tables


def find_orphan_senders(
    transactions_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return each sender that the insights can't attribute to a known customer, with the reason and its volume."""
    reason = (
        F.when(F.col("account_id").isNull(), "unknown_account")
        .when(F.col("customer_id").isNull(), "no_owner")
        .otherwise("unlisted_customer")
    )
    senders_df = summarize_senders(transactions_df).join(
        accounts_df, F.col(SENDER) == F.col("account_id"), "left"
    )
    customer_ids_df = customers_df.select(F.col("id").alias("customer_id"))
    return lookup(
        senders_df,
        customer_ids_df,
        ["customer_id"],
        "left_anti",
        skew_sample(accounts_df),
    ).select(
        SENDER,
        reason.alias("problem"),
        "customer_id",
        F.col("rows").alias("transaction_count"),
        F.col("amount").alias("total_amount"),
        F.col("earliest").alias("first_seen"),
        F.col("latest").alias("last_seen"),
    )


def run_orphan_senders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the sender accounts with no matching customer."""
    tables = Tables(spark, inputs)
    return find_orphan_senders(tables.transactions, tables.accounts, tables.customers)
