"""Balance history reports. Balances start at zero, and transactions with the same timestamp are applied together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_date, utc_month
from ledgerloom.functions.money import (
    is_credit,
    mean_from_sum,
    coalesce_zero,
    signed_amount,
)
from ledgerloom.operators.history import History
from ledgerloom.operators.levels import summarize_running_sums
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import MONEY_TOTAL, SENDER
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

BALANCE_TABLE = "account_balance_trends"


def compute_running_balances(transactions: DataFrame) -> DataFrame:
    """Compute the sender's running balance after each transaction."""
    entries = transactions.select(
        SENDER, "transaction_id", "timestamp", signed_amount().alias("signed_amount")
    )
    history = History.of(entries, [SENDER], ["timestamp"]).running_sum(
        running_balance=F.col("signed_amount")
    )
    return history.rows


def to_balance_changes(
    transactions: DataFrame, accounts: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Convert each transaction to a signed balance `change`. Senders not in `accounts` get a null `account_id`."""
    account_keys = accounts.select("account_id", F.col("account_id").alias(SENDER))
    joined = lookup(transactions, account_keys, [SENDER], sample=sample)
    return joined.select("account_id", "timestamp", signed_amount().alias("change"))


def build_balance_report(summaries: DataFrame) -> DataFrame:
    """Build the balance report from the output of `summarize_running_sums` over `to_balance_changes`."""
    return summaries.select(
        "account_id",
        F.col("opening").alias("opening_balance"),
        F.col("closing").alias("current_balance"),
        F.col("highest").alias("highest_balance"),
        F.col("lowest").alias("lowest_balance"),
        mean_from_sum(F.col("level_sum"), F.col("rows")).alias("avg_balance"),
        F.col("until").alias("last_updated"),
    )


def account_balance(
    transactions: DataFrame, accounts: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Compute each account's opening, current, highest, lowest and mean running balance.

    Pass an existing `skew_sample` of the transactions as `sample` to avoid resampling.
    """
    sample = skew_sample(transactions) if sample is None else sample
    changes = to_balance_changes(transactions, accounts, sample)
    sampled_changes = to_balance_changes(sample, accounts)
    return build_balance_report(
        summarize_running_sums(
            changes, ["account_id"], "timestamp", "change", sampled_changes
        )
    )


def find_negative_balance_periods(transactions: DataFrame) -> DataFrame:
    """Find contiguous periods in which a sender's balance, evaluated once per timestamp, was negative.

    Uses gaps-and-islands grouping: each island of negative or non-negative balances is keyed by the last timestamp
    of the preceding island. That timestamp also links each negative period to the non-negative island that ends it.
    """
    is_negative = F.col("balance") < 0
    timestamp = F.col("timestamp")
    entries = transactions.select(SENDER, "timestamp", signed_amount().alias("change"))
    balances = (
        History.of(entries, [SENDER], ["timestamp"])
        .running_sum(balance=F.col("change"))
        .running_max(
            last_below=F.when(is_negative, timestamp),
            last_covered=F.when(~is_negative, timestamp),
        )
        .rows
    )
    previous_island_end = F.when(is_negative, F.col("last_covered")).otherwise(
        F.col("last_below")
    )
    islands = balances.groupBy(
        SENDER, is_negative.alias("is_spell"), previous_island_end.alias("follows")
    ).agg(
        F.min(timestamp).alias("first"),
        F.max(timestamp).alias("last"),
        F.min("balance").alias("lowest"),
        F.count("*").alias("rows"),
    )
    is_negative_period = F.col("is_spell")
    return (
        islands.groupBy(
            SENDER,
            F.when(is_negative_period, F.col("last"))
            .otherwise(F.col("follows"))
            .alias("spell"),
        )
        .agg(
            F.min("first").alias("started_at"),
            F.min(F.when(~is_negative_period, F.col("first"))).alias("ended_at"),
            F.min("lowest").alias("lowest_balance"),
            F.sum(F.when(is_negative_period, F.col("rows"))).alias("transaction_count"),
        )
        .filter(F.col("spell").isNotNull())
        .drop("spell")
    )


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Build monthly statements from each sender's first to last transaction, including inactive months.

    A transaction contributes to the end-of-day balance on every remaining day of its month, so the average daily
    balance is a weighted sum and needs no daily date spine. The window then processes one row per sender and month.
    """
    days_remaining = F.date_diff(F.last_day(utc_date()), utc_date()) + 1
    measures = {
        "credits": F.when(is_credit(), F.col("amount")),
        "debits": F.when(~is_credit(), F.col("amount")),
        "fees": F.col("transaction_fee"),
        "amount_days": signed_amount() * days_remaining.cast("tinyint"),
        "transaction_count": F.lit(1),
    }
    sender_window = Window.partitionBy(SENDER).orderBy("month")
    net_change = coalesce_zero("credits") - coalesce_zero("debits")
    months_to_next = F.coalesce(
        F.months_between(F.lead("month").over(sender_window), "month"), F.lit(1)
    )
    monthly_totals = (
        transactions.groupBy(SENDER, utc_month().alias("month"))
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(
            {
                "closing_balance": F.sum(net_change).over(sender_window),
                "span": months_to_next.cast("int"),
            }
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .withColumn("month_start", F.add_months("month", F.col("ahead")))
        .withColumns(
            {
                name: F.when(F.col("ahead") == 0, F.col(name)).otherwise(0)
                for name in measures
            }
        )
    )
    opening_balance = (F.col("closing_balance") - net_change).cast(MONEY_TOTAL)
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return monthly_totals.select(
        SENDER,
        "month_start",
        opening_balance.alias("opening_balance"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("credits", "debits", "fees", "closing_balance")
        ),
        "transaction_count",
        mean_from_sum(
            opening_balance * days_in_month + F.col("amount_days"), days_in_month
        ).alias("avg_daily_balance"),
    )


def run_account_balance(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the account balance summary table."""
    tables = Tables(spark, inputs)
    return publish(
        account_balance(tables.transactions, tables.accounts), BALANCE_TABLE, output
    )


def run_running_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every transaction with its running balance."""
    return compute_running_balances(Tables(spark, inputs).transactions)


def run_negative_balance_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the periods in which accounts were overdrawn."""
    return find_negative_balance_periods(Tables(spark, inputs).transactions)


def run_monthly_statements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Produce monthly account statements."""
    return build_monthly_statements(Tables(spark, inputs).transactions)
