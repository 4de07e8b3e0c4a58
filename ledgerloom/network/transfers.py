"""Shared definitions of transfers and the edges they form between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import RECEIVER, SENDER

# Minimum amount for a transfer to be traced through other accounts.
LARGE_TRANSFER = 1_000


def transfers(transactions: DataFrame) -> DataFrame:
    """Return the `TRANSFER` transactions that move a positive amount to another account."""
    return transactions.filter(
        (F.col("transaction_type") == "TRANSFER")
        & (F.col("amount") > 0)
        & (F.col(RECEIVER) != F.col(SENDER))
    ).select("transaction_id", "timestamp", SENDER, RECEIVER, "amount")


def transfer_links(transactions: DataFrame) -> DataFrame:
    """Return one undirected edge, with `src` < `dst`, per pair of accounts with a transfer in either direction."""
    endpoints = F.least(SENDER, RECEIVER).alias("src"), F.greatest(
        SENDER, RECEIVER
    ).alias("dst")
    return transfers(transactions).select(*endpoints).distinct()
