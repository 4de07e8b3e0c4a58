"""Money arithmetic. Sums stay exact decimals; only means become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import MONEY_TOTAL


def is_credit() -> Column:
    """Return whether the transaction credits the sender's balance. The type must match `CREDIT` exactly."""
    return F.col("transaction_type").eqNullSafe("CREDIT")


def signed_amount() -> Column:
    """Return the change to the sender's balance: `amount` for credits, otherwise `-amount`."""
    return F.when(is_credit(), F.col("amount")).otherwise(-F.col("amount"))


def total(amount: Column | str = "amount") -> Column:
    """Sum amounts or partial sums, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null total with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def mean_from_sum(total_amount: Column, count: Column) -> Column:
    """Compute an unrounded mean from an exact sum; `avg` over decimals would round to six places."""
    return total_amount.cast("double") / count


def null_if_zero(column_name: str) -> Column:
    """Return the amount in the given column, or null if it is zero."""
    return F.when(F.col(column_name) != 0, F.col(column_name))
