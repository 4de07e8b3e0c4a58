"""Detection of recurring monthly payments, such as rent, bills and subscriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_date
from ledgerloom.functions.money import is_credit
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.tables import Inputs, Tables

_SHORTEST_MONTH, _LONGEST_MONTH = 28, 31


def find_recurring_payments(transactions: DataFrame, min_days: int = 3) -> DataFrame:
    """Find series of at least `min_days` payment dates, a month apart, with the same sender, receiver and amount.

    A series is marked `stopped` when the data extends more than a month past its last payment. Payments are
    deduplicated by date before the shuffle, so the date range bounds the rows per task even for a hot account pair.
    """
    payment_keys = [SENDER, RECEIVER, "amount"]
    window = Window.partitionBy(payment_keys).orderBy("day")
    continues_series = F.date_diff("day", F.lag("day").over(window)).between(
        _SHORTEST_MONTH, _LONGEST_MONTH
    )
    latest_day = transactions.agg(utc_date(F.max("timestamp"))).scalar()
    return (
        transactions.filter(
            (F.col("amount") > 0) & (F.col(RECEIVER) != F.col(SENDER)) & ~is_credit()
        )
        .select(*payment_keys, utc_date().alias("day"))
        .distinct()
        .withColumn("opens", F.when(~continues_series.eqNullSafe(True), F.col("day")))
        .withColumn("first_date", F.max("opens").over(window))
        .groupBy(*payment_keys, "first_date")
        .agg(F.max("day").alias("last_date"), F.count("*").alias("payment_days"))
        .filter(F.col("payment_days") >= min_days)
        .withColumn("next_due_date", F.add_months("last_date", 1))
        .withColumn("stopped", F.date_diff(latest_day, "last_date") > _LONGEST_MONTH)
    )


def run_recurring_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find monthly payments, with their next due date and whether they have stopped."""
    return find_recurring_payments(Tables(spark, inputs).transactions)
