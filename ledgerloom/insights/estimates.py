"""Approximate metrics from mergeable sketches, trading a small error for a much smaller shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import DAILY_AMOUNT, DAILY_COUNT, compute_daily_totals
from ledgerloom.functions.clock import utc_date
from ledgerloom.insights.owners import with_segment
from ledgerloom.insights.products import filter_purchases
from ledgerloom.schema import SENDER
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

DAILY_SKETCH_TABLE = "daily_account_sketches"

# 2^14 registers: at most about 8 KB per sketch, with a standard error near 0.8%.
_REGISTER_BITS = 14


def _sender_sketch() -> Column:
    """Build a HyperLogLog sketch of sender IDs, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(SENDER), _REGISTER_BITS).alias("senders")


def _estimate_distinct_senders(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build a bounded-size summary per day: the transaction count and a HyperLogLog sketch of senders."""
    return transactions.groupBy(utc_date().alias("transaction_date")).agg(
        F.count("*").alias("transaction_count"), _sender_sketch()
    )


def approx_active_accounts(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate active accounts per date over each trailing window in `window_days`, using only daily sketches."""
    day_offset = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("transaction_date", day_offset).alias("transaction_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            *(
                _estimate_distinct_senders(
                    F.when(day_offset < days, F.col("senders"))
                ).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .filter(F.col("transaction_count").isNotNull())
    )


def approx_product_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct purchasing accounts over a cube of product and location.

    `total_level` is the grouping ID: product and location (0), product (1), location (2) or grand total (3).
    """
    return (
        filter_purchases(transactions)
        .groupBy("product_name", "location")
        .agg(F.count("*").alias("rows"), _sender_sketch())
        .cube("product_name", "location")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("rows").alias("transaction_count"),
            _estimate_distinct_senders(F.col("senders")).alias("approx_accounts"),
        )
        .select(
            "total_level",
            "product_name",
            "location",
            "transaction_count",
            "approx_accounts",
        )
    )


def approx_daily_limit_quantiles(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate quantiles of daily account amounts and counts by segment, within a relative rank error of 1/10,000."""
    amount_quantiles = F.percentile_approx(DAILY_AMOUNT, [0.5, 0.95, 0.99])
    return (
        with_segment(compute_daily_totals(transactions), accounts, customers)
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("account_days"),
            amount_quantiles[0].alias("amount_p50"),
            amount_quantiles[1].alias("amount_p95"),
            amount_quantiles[2].alias("amount_p99"),
            F.percentile_approx(DAILY_COUNT, 0.99).alias("count_p99"),
        )
    )


def run_approx_active_accounts(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and monthly active accounts."""
    sketches = daily_account_sketches(Tables(spark, inputs).transactions)
    return approx_active_accounts(publish(sketches, DAILY_SKETCH_TABLE, output))


def run_approx_product_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct accounts that purchased each product."""
    return approx_product_reach(Tables(spark, inputs).transactions)


def run_approx_daily_limit_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate daily count and amount quantiles per segment as a baseline for fraud limits."""
    tables = Tables(spark, inputs)
    return approx_daily_limit_quantiles(
        tables.transactions, tables.accounts, tables.customers
    )
