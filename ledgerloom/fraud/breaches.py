"""Detect large amounts that the daily limit misses: split across days or accounts, or outliers below the limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import DAILY_AMOUNT, DAILY_COUNT, compute_daily_totals
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.clock import DAY, shift_timestamp, utc_date
from ledgerloom.functions.money import total
from ledgerloom.insights.owners import inner_join_owner
from ledgerloom.operators.history import History
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import ACCOUNT_DAY, MONEY_TOTAL, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables


def _build_window_events(transactions: DataFrame) -> DataFrame:
    """Emit two events per row: window entry at its timestamp (`step` 1) and window exit 24 hours later (-1)."""
    entry_and_exit = F.stack(
        F.lit(2), "timestamp", F.lit(1), shift_timestamp("timestamp", DAY), F.lit(-1)
    ).alias("at", "step")
    return transactions.select(SENDER, "amount", entry_and_exit).withColumn(
        "transaction_date", utc_date("at")
    )


def find_rolling_day_breaches(
    transactions: DataFrame, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each transaction timestamp at which a sender's rolling 24-hour total exceeds the amount limit.

    Each day starts with all of the previous day's rows in the window. A running sum over entry and exit
    events then gives every rolling total. Days are pruned if their positive amounts plus the previous day's
    are within the limit, since they cannot contain a breach.
    """
    events = _build_window_events(transactions)
    amount = F.col("amount")
    is_entry = F.col("step") > 0
    candidate_days = (
        events.groupBy(ACCOUNT_DAY)
        .agg(
            F.count_if(~is_entry).alias("opening_count"),
            F.sum(F.when(~is_entry, amount)).alias("opening_amount"),
            (
                F.bool_or(is_entry)
                & (F.sum(F.greatest(amount, F.lit(0))) > limits.amount)
            ).alias("at_risk"),
        )
        .filter("at_risk")
        .drop("at_risk")
    )
    candidate_events = lookup(events, materialize(candidate_days), ACCOUNT_DAY, "inner")
    running_totals = History.of(
        candidate_events,
        ACCOUNT_DAY,
        ["at"],
        _build_window_events(skew_sample(transactions)),
    ).running_sum(
        count_change=F.col("step"),
        amount_change=F.when(is_entry, amount).otherwise(-amount),
        day_amount=F.when(is_entry, amount),
    )
    return (
        running_totals.rows.filter(is_entry)
        .select(
            SENDER,
            F.col("at").alias("breached_at"),
            (F.col("opening_count") + F.col("count_change")).alias("trailing_count"),
            (F.zeroifnull("opening_amount") + F.col("amount_change"))
            .cast(MONEY_TOTAL)
            .alias("trailing_amount"),
            "day_amount",
            (F.col("day_amount") <= limits.amount).alias("missed_by_daily_limit"),
        )
        .filter(F.col("trailing_amount") > limits.amount)
        .distinct()
    )


def find_customer_split_breaches(
    transactions: DataFrame, accounts: DataFrame, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the days on which a customer's combined total exceeds the amount limit but no single account does."""
    return (
        inner_join_owner(compute_daily_totals(transactions), accounts)
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("account_count"),
            F.sum(DAILY_COUNT).alias("transaction_count"),
            total(DAILY_AMOUNT).alias("total_amount"),
            F.max(DAILY_AMOUNT).alias("largest_account_amount"),
        )
        .filter(
            (F.col("total_amount") > limits.amount)
            & (F.col("largest_account_amount") <= limits.amount)
        )
    )


def find_unusual_daily_amounts(
    transactions: DataFrame,
    lookback_days: int = 90,
    min_days: int = 10,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Return the account-days whose total has a high z-score relative to the account's recent active days.

    The window runs over daily totals, so each partition holds at most one row per calendar day.
    """
    baseline_window = (
        Window.partitionBy(SENDER)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-lookback_days, -1)
    )
    amount = F.col("daily_amount").cast("double")
    return (
        compute_daily_totals(transactions)
        .select(*ACCOUNT_DAY, F.col(DAILY_AMOUNT).alias("daily_amount"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_mean": F.avg(amount).over(baseline_window),
                "baseline_stddev": F.stddev_samp(amount).over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            F.try_divide(amount - F.col("baseline_mean"), F.col("baseline_stddev")),
        )
        .filter((F.col("baseline_days") >= min_days) & (F.col("z_score") > max_z_score))
    )


def run_rolling_day_breaches(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply the amount limit over a rolling 24-hour window."""
    return find_rolling_day_breaches(Tables(spark, inputs).transactions, limits)


def run_customer_split_breaches(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find customers who split an over-limit daily amount across several accounts."""
    tables = Tables(spark, inputs)
    return find_customer_split_breaches(tables.transactions, tables.accounts, limits)


def run_unusual_daily_amounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag daily totals that are unusually large for their account."""
    return find_unusual_daily_amounts(Tables(spark, inputs).transactions)
