"""Fraud model features: transaction attributes and deviations from the sender's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.clock import DAY, period_start, utc_date, utc_hour
from ledgerloom.functions.money import is_credit
from ledgerloom.models.habits import HABITS, log_amount, with_first_uses
from ledgerloom.schema import SENDER
from ledgerloom.sources.scratch import materialize

_NIGHT_END_HOUR = 6

# With this many prior transactions, a first-seen value gets half the weight it would on a long-standing account.
_SHRINKAGE_ROWS = 10


def sender_pasts(transactions: DataFrame) -> DataFrame:
    """Materialize each sender's running totals before each active `day`. The row with a null day has the final totals.

    The totals are the transaction count and the sum of log amounts. The window runs over one row per day, so partition
    size is bounded by the number of days.
    """
    sender_window = Window.partitionBy(SENDER).orderBy("active_on")
    return materialize(
        transactions.groupBy(SENDER, utc_date().alias("active_on"))
        .agg(F.count("*").alias("past_rows"), F.sum(log_amount()).alias("past_size"))
        .select(
            SENDER,
            F.lead("active_on").over(sender_window).alias("day"),
            *(
                F.sum(name).over(sender_window).alias(name)
                for name in ("past_rows", "past_size")
            ),
        )
    )


def with_prior_day_history(
    df: DataFrame, sender_history: DataFrame, habit_usage: DataFrame, sample: DataFrame
) -> DataFrame:
    """Add each sender's history as of the day before the transaction.

    `df` is a subset of the rows used to build `sender_history` and `habit_usage`. `sample` is drawn from all of them.
    """
    day = utc_date().alias("day")
    enriched_df = with_first_uses(
        df.select("*", day),
        habit_usage,
        sample.select("*", day),
        (sender_history, [SENDER, "day"]),
    )
    prior_first_uses = {
        f"{habit}_since": F.nullif(f"{habit}_since", "day") for habit in HABITS
    }
    return enriched_df.withColumns(prior_first_uses)


def fraud_features() -> dict[str, Column]:
    """Return non-null feature expressions for `with_habits` rows enriched with sender history and first-use dates."""
    prior_count = F.col("past_rows")
    history_weight = prior_count / (prior_count + _SHRINKAGE_ROWS)
    amount_deviation = F.zeroifnull(log_amount() - F.col("past_size") / prior_count)
    is_scheduled = F.col("timestamp") == period_start("timestamp", DAY)
    features = {
        "size": log_amount(),
        "size_over_usual": amount_deviation,
        "size_far_over_usual": F.greatest(amount_deviation - 1, F.lit(0)),
        "has_past": prior_count.isNotNull(),
        "past_length": F.log1p(F.zeroifnull(prior_count)),
        "is_scheduled": is_scheduled,
        "at_night": (utc_hour() < _NIGHT_END_HOUR) & ~is_scheduled,
        "is_credit": is_credit(),
        "is_transfer": F.col("transaction_type").eqNullSafe("TRANSFER"),
        "is_purchase": F.col("product_name").isNotNull(),
    }
    for habit in HABITS:
        is_new = F.isnotnull(habit) & F.isnull(f"{habit}_since")
        features |= {
            f"no_{habit}": F.isnull(habit),
            f"new_{habit}": F.zeroifnull(F.when(is_new, history_weight)),
        }
    return {name: feature.cast("double") for name, feature in features.items()}
