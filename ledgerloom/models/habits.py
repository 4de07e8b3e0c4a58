"""Account habits: the devices, locations and receivers each account has used, with first-use dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bands import normalize_label
from ledgerloom.functions.clock import utc_date
from ledgerloom.operators.lookups import KeyedTable, lookup_all
from ledgerloom.schema import RECEIVER, SENDER

HABITS = ("device", "place", "receiver")


def log_amount() -> Column:
    """Return the log-scaled transaction amount, log(1 + |amount|)."""
    return F.log1p(F.abs(F.col("amount").cast("double")))


def with_habits(transactions: DataFrame) -> DataFrame:
    """Add the `device`, `place` and `receiver` habit columns. Missing values are null."""
    habit_cols = {
        "device": normalize_label("device_type"),
        "place": normalize_label("location"),
        "receiver": F.col(RECEIVER),
    }
    return transactions.withColumns(habit_cols)


def habit_uses(df: DataFrame, habits: Sequence[str] = HABITS) -> DataFrame:
    """Aggregate `with_habits` output to the `first_day` and `last_day` of use per sender, `habit` and `value`."""
    return (
        df.withColumn("day", utc_date())
        .unpivot([SENDER, "day"], list(habits), "habit", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(SENDER, "habit", "value")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def with_first_uses(
    df: DataFrame, habit_usage: DataFrame, sample: DataFrame, *extra_lookups: KeyedTable
) -> DataFrame:
    """Add each `<habit>_since` first-use date from materialized `habit_uses`, or null for an unseen value.

    `sample` is used to estimate skew in `df`. `extra_lookups` are other sender-keyed tables joined in the same shuffle.
    """
    lookups = list(extra_lookups)
    for habit in HABITS:
        first_uses = habit_usage.filter(F.col("habit") == habit).select(
            SENDER, "value", "first_day"
        )
        lookups.append(
            (first_uses.toDF(SENDER, habit, f"{habit}_since"), [SENDER, habit])
        )
    return lookup_all(df, lookups, SENDER, sample)
