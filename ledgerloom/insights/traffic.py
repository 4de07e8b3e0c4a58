"""Transaction timing reports: weekly traffic patterns and gaps between consecutive transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import SECOND, period, utc_hour, utc_weekday
from ledgerloom.functions.money import total
from ledgerloom.insights.owners import enrich_with_owner
from ledgerloom.operators.history import with_previous
from ledgerloom.operators.skew import skew_sample
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

FLOW_TABLE = "transaction_flow_patterns"


def transaction_flow(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by hour, weekday and type. `last_analyzed` is the latest event time, not the run time."""
    time_keys = [utc_hour().alias("hour"), utc_weekday().alias("day_of_week")]
    flow = transactions.groupBy(*time_keys, "transaction_type").agg(
        F.count("*").alias("transaction_count"),
        total().alias("total_amount"),
        F.max("timestamp").alias("last_analyzed"),
    )
    return flow.sortWithinPartitions("day_of_week", "hour")


def compute_transaction_gaps(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each transaction with the id of the customer's previous transaction and the gap in whole seconds."""
    enriched = enrich_with_owner(transactions, accounts)
    sample = enrich_with_owner(skew_sample(transactions), accounts)
    return with_previous(
        enriched, ["customer_id"], ["timestamp", "transaction_id"], sample
    ).select(
        "customer_id",
        "transaction_id",
        "timestamp",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        (period("timestamp", SECOND) - period("previous.timestamp", SECOND)).alias(
            "gap_seconds"
        ),
    )


def run_transaction_flow(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Aggregate transactions by hour, weekday and type, and overwrite the output table."""
    return publish(
        transaction_flow(Tables(spark, inputs).transactions), FLOW_TABLE, output
    )


def run_transaction_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the time between each transaction and the same customer's previous one."""
    tables = Tables(spark, inputs)
    return compute_transaction_gaps(tables.transactions, tables.accounts)
