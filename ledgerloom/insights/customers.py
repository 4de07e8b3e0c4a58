"""Customer reports: segmentation, activity, overview and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.bands import frequency_band
from ledgerloom.functions.clock import SECOND, period, utc_date, utc_month
from ledgerloom.functions.money import (
    mean_from_sum,
    coalesce_zero,
    signed_amount,
    total,
)
from ledgerloom.insights.owners import (
    inner_join_owner,
    enrich_with_owner,
    with_customer_details,
    with_owner,
)
from ledgerloom.insights.senders import summarize_senders
from ledgerloom.operators.ranking import most_frequent
from ledgerloom.schema import SENDER
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

SEGMENTS_TABLE = "customer_segments_analysis"
ACTIVITY_TABLE = "customer_activity_patterns"

# The approximate median has a relative rank error of at most 1 / accuracy, and is exact for groups below this size.
_MEDIAN_ACCURACY = 20_000


def customer_segments(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's income band, segment, volume, median amount and frequency band.

    The median comes from a mergeable, bounded-size sketch and is always one of the customer's actual amounts.
    Pass an existing `skew_sample` of the transactions as `sample` to avoid resampling.
    """
    per_customer = (
        enrich_with_owner(transactions, accounts, sample)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_transactions"),
            total().alias("total_amount"),
            F.percentile_approx("amount", 0.5, _MEDIAN_ACCURACY).alias(
                "median_transaction_amount"
            ),
        )
    )
    transaction_count = F.col("total_transactions")
    return with_customer_details(per_customer, customers).select(
        "customer_id",
        "full_name",
        "income_category",
        "customer_segment",
        transaction_count,
        "total_amount",
        mean_from_sum(F.col("total_amount"), transaction_count).alias(
            "avg_transaction_amount"
        ),
        "median_transaction_amount",
        frequency_band(transaction_count).alias("transaction_frequency"),
    )


def customer_activity(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize transaction timing and frequency for each customer.

    The intervals between consecutive transactions sum to the time from the first to the last, so the mean
    interval can be computed without a sort. Intervals are measured in whole seconds.
    """
    earliest = F.min("earliest")
    latest = F.max("latest")
    transaction_count = F.sum("rows")
    measures = {
        "avg_activity_hour": mean_from_sum(F.sum("hours"), transaction_count),
        "avg_time_between_transactions": F.try_divide(
            period(latest, SECOND) - period(earliest, SECOND), transaction_count - 1
        ),
        "first_transaction_time": earliest,
        "last_transaction_time": latest,
        "total_transactions": transaction_count,
        "total_amount": total(),
    }
    per_customer = (
        with_owner(summarize_senders(transactions), accounts)
        .groupBy("customer_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return with_customer_details(per_customer, customers).select(
        "customer_id", "full_name", *measures
    )


def build_customer_overview(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the account count, volume, balance, flagged days and primary device for each row in `customers`."""
    daily_totals = transactions.groupBy(SENDER, utc_date()).agg(
        F.count("*").alias("rows"),
        total().alias("amount"),
        total(signed_amount()).alias("net"),
        F.max("timestamp").alias("latest"),
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("rows", "flagged")),
        *(total(name).alias(name) for name in ("amount", "net")),
        F.max("latest").alias("latest"),
    ]
    flagged = limits.passed_by(F.col("rows"), F.col("amount")).cast("long")
    per_sender = (
        daily_totals.withColumn("flagged", flagged).groupBy(SENDER).agg(*agg_exprs)
    )
    customer_totals = (
        accounts.join(per_sender, F.col("account_id") == F.col(SENDER), "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("accounts"), *agg_exprs)
    )
    device_counts = (
        transactions.filter(F.col("device_type").isNotNull())
        .groupBy(SENDER, "device_type")
        .count()
    )
    primary_devices = (
        inner_join_owner(device_counts, accounts)
        .groupBy("customer_id", "device_type")
        .agg(F.sum("count").alias("uses"))
        .groupBy("customer_id")
        .agg(most_frequent("device_type", "uses").alias("primary_device"))
    )
    return (
        customers.withColumnRenamed("id", "customer_id")
        .join(customer_totals, "customer_id", "left")
        .join(primary_devices, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            F.zeroifnull("accounts").alias("account_count"),
            F.zeroifnull("rows").alias("total_transactions"),
            coalesce_zero("amount").alias("total_amount"),
            coalesce_zero("net").alias("net_balance"),
            F.zeroifnull("flagged").alias("flagged_days"),
            "primary_device",
            F.col("latest").alias("last_transaction_time"),
        )
    )


def compute_cohort_retention(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first transaction month."""
    active_months = transactions.select(SENDER, utc_month().alias("month")).distinct()
    customer_months = (
        inner_join_owner(active_months, accounts)
        .groupBy("customer_id")
        .agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def run_customer_segments(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the customer segments table."""
    tables = Tables(spark, inputs)
    report = customer_segments(tables.transactions, tables.accounts, tables.customers)
    return publish(report, SEGMENTS_TABLE, output)


def run_customer_activity(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the customer activity table."""
    tables = Tables(spark, inputs)
    report = customer_activity(tables.transactions, tables.accounts, tables.customers)
    return publish(report, ACTIVITY_TABLE, output)


def run_customer_overview(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one summary row per customer."""
    tables = Tables(spark, inputs)
    return build_customer_overview(
        tables.transactions, tables.accounts, tables.customers, limits
    )


def run_cohort_retention(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report customer retention by monthly cohort."""
    tables = Tables(spark, inputs)
    return compute_cohort_retention(tables.transactions, tables.accounts)
