"""Evaluate the fraud limits with a backtest against analyst verdicts and an audit sample for manual review."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import (
    DAILY_AMOUNT,
    DAILY_COUNT,
    daily_activity_flags,
    compute_daily_totals,
)
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import lookup
from ledgerloom.schema import ACCOUNT_DAY, SENDER
from ledgerloom.sources.tables import Inputs, Tables


def with_verdict(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `confirmed_fraud`, which is null for transactions with no analyst verdict."""
    return lookup(
        transactions,
        verdicts.select("transaction_id", "confirmed_fraud"),
        ["transaction_id"],
    )


def filter_confirmed_fraud(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the transactions that an analyst has confirmed as fraud."""
    confirmed_ids = verdicts.filter("confirmed_fraud").select("transaction_id")
    return lookup(transactions, confirmed_ids, ["transaction_id"], "left_semi")


def _highest_exceeded_limit(
    column_name: str, limits: Sequence[int | Decimal]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(column_name) > limit, limit)
            for limit in sorted(limits, reverse=True)
        )
    )


def backtest_fraud_limits(
    transactions: DataFrame,
    verdicts: DataFrame,
    count_limits: Sequence[int] = (1, 2, 3, 5, 10),
    amount_limits: Sequence[int | Decimal] = (1_000, 5_000, 10_000, 50_000),
) -> DataFrame:
    """Compute flagged-day counts, precision and recall against the verdicts for each pair of limits.

    A day is labeled fraud if any of its transactions is confirmed, and legitimate if it has only negative verdicts.
    Days are pre-aggregated by the highest limits they exceed, so the grid is evaluated on only a few dozen rows.
    """
    account_days = compute_daily_totals(
        with_verdict(transactions, verdicts),
        F.max("confirmed_fraud").alias("is_confirmed"),
    )
    bucket_counts = account_days.groupBy(
        _highest_exceeded_limit(DAILY_COUNT, count_limits).alias("count_passed"),
        _highest_exceeded_limit(DAILY_AMOUNT, amount_limits).alias("amount_passed"),
        "is_confirmed",
    ).count()
    zero_count_row = transactions.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("count")
    )
    grid = [
        F.struct(F.lit(count).alias("count_limit"), F.lit(amount).alias("amount_limit"))
        for count, amount in product(count_limits, amount_limits)
    ]
    is_flagged = (
        (F.col("count_passed") >= F.col("count_limit"))
        | (F.col("amount_passed") >= F.col("amount_limit"))
    ).eqNullSafe(True)

    def count_days_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_confirmed = F.col("is_confirmed")
    true_positives = F.col("caught_days")
    return (
        bucket_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .select("*", F.inline(F.array(grid)))
        .groupBy("count_limit", "amount_limit")
        .agg(
            count_days_where(is_flagged).alias("flagged_days"),
            count_days_where(is_flagged & is_confirmed).alias("caught_days"),
            count_days_where(is_flagged & ~is_confirmed).alias("false_days"),
            count_days_where(~is_flagged & is_confirmed).alias("missed_days"),
        )
        .withColumn(
            "precision_rate",
            F.try_divide(true_positives, true_positives + F.col("false_days")),
        )
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("missed_days")),
        )
    )


def draw_audit_sample(
    transactions: DataFrame, size: int = 25, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Draw a stratified sample of `size` flagged and `size` unflagged account-days per month.

    The days with the lowest SHA-256 of `audit|<account>|<date>` are selected, so the sample is reproducible.
    """
    sample_hash = F.sha2(
        F.concat_ws(
            "|", F.lit("audit"), SENDER, F.col("transaction_date").cast("string")
        ),
        256,
    )
    account_days = daily_activity_flags(transactions, limits).withColumn(
        "month", F.trunc("transaction_date", "month")
    )
    stratum_keys = ["month", "is_fraud"]
    stratum_sizes = account_days.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        top_n_per_group(account_days, stratum_keys, [sample_hash], size)
        .join(stratum_sizes, stratum_keys)
        .select(*ACCOUNT_DAY, "is_fraud", DAILY_COUNT, DAILY_AMOUNT, "stratum_size")
    )


def run_fraud_limit_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest twenty pairs of daily limits against analyst verdicts."""
    tables = Tables(spark, inputs)
    return backtest_fraud_limits(tables.transactions, tables.verdicts)


def run_audit_sample(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Draw a reproducible monthly sample of account-days."""
    return draw_audit_sample(Tables(spark, inputs).transactions, limits=limits)
