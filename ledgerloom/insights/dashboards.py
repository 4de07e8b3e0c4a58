"""Dashboard tables: denormalized transactions, subtotals and exact quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.bands import time_band
from ledgerloom.functions.clock import utc_hour, utc_month, utc_weekday
from ledgerloom.functions.money import signed_amount, total
from ledgerloom.insights.owners import (
    enrich_with_customer,
    with_customer_details,
    with_owner,
)
from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.schema import SENDER
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

ENRICHED_TABLE = "enriched_transactions"
_SEGMENT_COLUMNS = ["customer_segment", "income_category"]


def enriched_transactions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each transaction with customer details, income band, signed amount and time attributes."""
    return enrich_with_customer(transactions, accounts, customers).select(
        "transaction_id",
        "timestamp",
        "transaction_type",
        SENDER,
        "amount",
        "customer_id",
        "full_name",
        *_SEGMENT_COLUMNS,
        signed_amount().alias("signed_amount"),
        utc_hour().alias("hour"),
        utc_weekday().alias("day_of_week"),
        time_band(utc_hour()).alias("time_band"),
    )


def compute_segment_dashboard_totals(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute a cube of totals over segment, income band and month.

    `total_level` is a bitmask of the rolled-up dimensions: segment (4), income band (2) and month (1). Each customer
    has one segment and one band, so after rolling up months per customer, a plain count gives distinct customers.
    """
    per_sender = transactions.groupBy(SENDER, utc_month().alias("month_start")).agg(
        F.count("*").alias("transaction_count"), total().alias("total_amount")
    )
    agg_exprs = [
        F.sum("transaction_count").alias("transaction_count"),
        total("total_amount").alias("total_amount"),
    ]
    per_customer = (
        with_owner(per_sender, accounts)
        .groupingSets(
            [["customer_id", "month_start"], ["customer_id"]],
            "customer_id",
            "month_start",
        )
        .agg(F.grouping("month_start").alias("all_months"), *agg_exprs)
    )
    month_keys = ["all_months", "month_start"]
    segment_totals = (
        with_customer_details(per_customer, customers)
        .groupBy(*month_keys, *_SEGMENT_COLUMNS)
        .agg(*agg_exprs, F.count("customer_id").alias("active_customers"))
    )
    grouping_sets = [_SEGMENT_COLUMNS, ["customer_segment"], ["income_category"], []]
    grouping_id = (
        4 * F.grouping("customer_segment")
        + 2 * F.grouping("income_category")
        + F.col("all_months")
    )
    return (
        segment_totals.groupingSets(
            [[*month_keys, *keys] for keys in grouping_sets],
            *month_keys,
            *_SEGMENT_COLUMNS,
        )
        .agg(
            grouping_id.alias("total_level"),
            *agg_exprs,
            F.sum("active_customers").alias("active_customers"),
        )
        .select(
            "total_level",
            *_SEGMENT_COLUMNS,
            "month_start",
            "transaction_count",
            "total_amount",
            "active_customers",
        )
    )


def compute_exact_amount_quantiles(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile amounts by segment and income band."""
    enriched = enrich_with_customer(transactions, accounts, customers)
    percentiles = {"median_amount": 50, "p90_amount": 90, "p99_amount": 99}
    quantiles = exact_percentiles(enriched, _SEGMENT_COLUMNS, "amount", percentiles)
    return quantiles.withColumnRenamed("row_count", "transaction_count")


def run_enriched_transactions(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the enriched transactions table."""
    tables = Tables(spark, inputs)
    enriched = enriched_transactions(
        tables.transactions, tables.accounts, tables.customers
    )
    return publish(enriched, ENRICHED_TABLE, output)


def run_segment_dashboard_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Precompute totals and subtotals by segment, income band and month."""
    tables = Tables(spark, inputs)
    return compute_segment_dashboard_totals(
        tables.transactions, tables.accounts, tables.customers
    )


def run_exact_amount_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report exact median, p90 and p99 amounts by segment and income band."""
    tables = Tables(spark, inputs)
    return compute_exact_amount_quantiles(
        tables.transactions, tables.accounts, tables.customers
    )
