"""Per-sender aggregates shared by most customer reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bands import TIME_BANDS, in_time_band
from ledgerloom.functions.clock import utc_hour, utc_month
from ledgerloom.functions.money import total
from ledgerloom.schema import SENDER


def to_partial_aggregates(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a single-row partial aggregate.

    The output of `compute_usage_aggregates` is returned unchanged, so it can be used in place of raw transactions.
    """
    if "earliest" in transactions.columns:
        return transactions
    hour, ts = F.col("hours"), F.col("timestamp")
    base_cols = {
        "rows": F.lit(1),
        "earliest": ts,
        "latest": ts,
        "hours": utc_hour(),
        "month_start": utc_month(),
    }
    band_amounts = {
        band: F.when(in_time_band(hour, band), F.col("amount")) for band in TIME_BANDS
    }
    return transactions.withColumns(base_cols).withColumns(band_amounts)


def compute_usage_aggregates(transactions: DataFrame) -> DataFrame:
    """Compute the `summarize_senders` metrics by month, device and type. This grain covers all per-account reports."""
    return _merge_aggregates(
        to_partial_aggregates(transactions),
        [SENDER, "month_start", "device_type", "transaction_type"],
    )


def summarize_senders(transactions: DataFrame) -> DataFrame:
    """Aggregate by sender: `rows`, `amount`, `earliest`, `latest`, the sum of `hours`, and the amount per time band.

    Spark prunes any aggregates that are not used downstream.
    """
    return _merge_aggregates(to_partial_aggregates(transactions), [SENDER])


def _merge_aggregates(partial_aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partial_aggregates.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        total().alias("amount"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.sum("hours").alias("hours"),
        *(total(band).alias(band) for band in TIME_BANDS),
    )
