"""Tracing of confirmed fraud through the transfer network."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.evaluation import filter_confirmed_fraud
from ledgerloom.functions.clock import HOUR, period, shift_timestamp
from ledgerloom.network.transfers import transfer_links, transfers
from ledgerloom.operators.graph.distances import nearest_origins
from ledgerloom.operators.skew import lookup
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables


def fraud_hop_distance(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each reachable account's hop distance to the nearest receiver of a confirmed fraudulent transfer."""
    suspects = (
        filter_confirmed_fraud(transfers(transactions), verdicts)
        .select(F.col(RECEIVER).alias("node"))
        .distinct()
    )
    return nearest_origins(transfer_links(transactions), suspects).toDF(
        "account_id", "hops", "nearest_suspect"
    )


def _onward_transfers(
    transfers_df: DataFrame, incoming: DataFrame, within: timedelta
) -> DataFrame:
    """Return the transfers that an account sends `within` the given time after receiving an `incoming` transfer.

    Time is bucketed into periods of that length. Only the first incoming transfer of the same period and the last
    of the previous period matter, so each transfer joins to at most one row.
    """
    time_bucket = period("timestamp", within)
    window_starts = incoming.select(
        RECEIVER, time_bucket.alias("period"), F.col("timestamp").alias("after")
    )
    window_ends = incoming.select(
        RECEIVER,
        (time_bucket + 1).alias("period"),
        shift_timestamp("timestamp", within).alias("until"),
    )
    windows = materialize(
        window_starts.unionByName(window_ends, allowMissingColumns=True)
        .groupBy(F.col(RECEIVER).alias(SENDER), "period")
        .agg(F.min("after").alias("after"), F.max("until").alias("until"))
    )
    return (
        lookup(
            transfers_df.withColumn("period", time_bucket),
            windows,
            [SENDER, "period"],
            "inner",
        )
        .filter(
            (F.col("timestamp") > F.col("after"))
            | (F.col("timestamp") <= F.col("until"))
        )
        .select(transfers_df.columns)
    )


def trace_fraud_funds(
    transactions: DataFrame,
    verdicts: DataFrame,
    max_hops: int = 5,
    within: timedelta = 48 * HOUR,
) -> DataFrame:
    """Return the accounts reached by a path of transfers that starts with confirmed fraud.

    Each transfer on a path is sent by the receiver of the previous one, strictly later and `within` the given time.
    """
    transfers_df = materialize(transfers(transactions))
    hop_dfs = [filter_confirmed_fraud(transfers_df, verdicts)]
    while len(hop_dfs) < max_hops:
        hop_dfs.append(_onward_transfers(transfers_df, hop_dfs[-1], within))
    traced = reduce(
        DataFrame.unionByName,
        (df.withColumn("hops", F.lit(hop)) for hop, df in enumerate(hop_dfs, 1)),
    )
    return traced.groupBy(F.col(RECEIVER).alias("account_id")).agg(
        F.min("hops").alias("hops"),
        F.min("timestamp").alias("first_reached_at"),
        F.count_distinct("transaction_id").alias("reaching_transfers"),
    )


def run_fraud_hop_distance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each account's hop distance to the nearest receiver of fraudulent funds."""
    tables = Tables(spark, inputs)
    return fraud_hop_distance(tables.transactions, tables.verdicts)


def run_trace_fraud_funds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Trace fraudulent transfers forward in time."""
    tables = Tables(spark, inputs)
    return trace_fraud_funds(tables.transactions, tables.verdicts)
