"""Detect suspicious patterns within an account: new device and location, impossible travel and double charges."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.bands import normalize_label
from ledgerloom.functions.clock import (
    MINUTE,
    TICK,
    to_micros,
    micros_between,
    shift_timestamp,
)
from ledgerloom.insights.products import filter_purchases
from ledgerloom.operators.history import totals_as_of, with_previous
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables


def _previous_columns(*names: str) -> list[Column]:
    return [F.col(f"previous.{name}").alias(f"previous_{name}") for name in names]


def _follows_within(max_gap: timedelta) -> Column:
    return micros_between("previous.timestamp", "timestamp") <= to_micros(max_gap)


def _find_joint_first_uses(df: DataFrame) -> DataFrame:
    """Find timestamps at which both `device` and `place` are new to a sender, excluding its earliest timestamp."""
    first_seen = F.min("timestamp").alias("timestamp")
    pairs = materialize(df.groupBy(SENDER, "device", "place").agg(first_seen))
    first_uses = pairs.join(
        pairs.groupBy(SENDER).agg(first_seen), [SENDER, "timestamp"], "left_anti"
    )
    for column_name in ("device", "place"):
        first_uses = first_uses.join(
            pairs.groupBy(SENDER, column_name).agg(first_seen),
            [SENDER, column_name, "timestamp"],
            "left_semi",
        )
    return first_uses


def find_new_device_and_location(
    transactions: DataFrame, min_history: int = 10
) -> DataFrame:
    """Return transactions from a new device and location, for accounts with at least `min_history` prior transactions.

    A device or location is new only at the timestamp of its first use, ignoring case and surrounding spaces. Prior
    transactions are counted only for the few senders that use a new device and a new location together.
    """
    if min_history < 1:
        raise ValueError("nothing is new to an account without a history")
    normalized = transactions.withColumns(
        {"device": normalize_label("device_type"), "place": normalize_label("location")}
    )
    first_uses = materialize(_find_joint_first_uses(normalized))
    count_increments = lookup(
        transactions, first_uses.select(SENDER).distinct(), [SENDER], "left_semi"
    ).select(
        SENDER,
        shift_timestamp("timestamp", TICK).alias("timestamp"),
        F.lit(1).alias("earlier_transactions"),
    )
    with_prior_counts = totals_as_of(
        first_uses, count_increments, [SENDER], "timestamp", skew_sample(transactions)
    )
    eligible_first_uses = materialize(
        with_prior_counts.filter(F.col("earlier_transactions") >= min_history)
    )
    return lookup(normalized, eligible_first_uses, first_uses.columns, "inner").select(
        SENDER,
        "transaction_id",
        "timestamp",
        "amount",
        "device_type",
        "location",
        "earlier_transactions",
    )


def find_rapid_location_changes(
    transactions: DataFrame, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return transactions that change location too soon after the sender's previous transaction with a location."""
    with_location = transactions.filter(F.trim("location") != "")
    output_columns = ["transaction_id", "timestamp", "location"]
    return (
        with_previous(
            with_location, [SENDER], ["timestamp", "transaction_id", "location"]
        )
        .filter(
            _follows_within(within)
            & (normalize_label("location") != normalize_label("previous.location"))
        )
        .select(SENDER, *output_columns, *_previous_columns(*output_columns))
    )


def find_suspected_double_charges(
    transactions: DataFrame, within: timedelta = MINUTE
) -> DataFrame:
    """Return purchases that repeat a recent one under a different ID. Replays of the same ID are deduplicated first."""
    charge_keys = [SENDER, RECEIVER, "product_name", "amount"]
    purchases = filter_purchases(transactions).filter(F.col("amount") > 0)
    unique_charges = purchases.groupBy(*charge_keys, "transaction_id").agg(
        F.min("timestamp").alias("timestamp")
    )
    return (
        with_previous(
            unique_charges,
            charge_keys,
            ["timestamp", "transaction_id"],
            skew_sample(purchases),
        )
        .filter(_follows_within(within))
        .select(
            *charge_keys,
            "transaction_id",
            "timestamp",
            *_previous_columns("transaction_id", "timestamp"),
        )
    )


def run_new_device_and_location(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag transactions whose device and location are both new to the account."""
    return find_new_device_and_location(Tables(spark, inputs).transactions)


def run_rapid_location_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag accounts that transact in two locations within 30 minutes."""
    return find_rapid_location_changes(Tables(spark, inputs).transactions)


def run_suspected_double_charges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find purchases charged again within a minute."""
    return find_suspected_double_charges(Tables(spark, inputs).transactions)
