"""Partition pruning helpers: collect the dates in one DataFrame to read only those dates from another table.

Dates are passed as Spark-formatted strings, because a valid message can fall just outside Python's supported
range of years 1 to 9999.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_dates(
    df: DataFrame, column: Column | str = "transaction_date"
) -> list[str]:
    """Collect the sorted distinct dates in `column`. The result size is bounded by the number of calendar days."""
    dates = df.select(column).toDF("day").distinct().select(F.col("day").cast("string"))
    return sorted(day for (day,) in dates.collect())


def dates_between(df: DataFrame, start_date: Column, end_date: Column) -> list[str]:
    """Collect the dates covered by any row's range from `start_date` to `end_date`, inclusive."""
    date_ranges = df.select(
        F.unix_date(start_date).alias("first"), F.unix_date(end_date).alias("last")
    ).distinct()
    return distinct_dates(
        date_ranges.select(F.explode(F.sequence("first", "last"))),
        F.date_from_unix_date("col"),
    )


def on_dates(dates: Sequence[str], column: str = "transaction_date") -> Column:
    """Build a predicate that matches `column` to `dates` and allows partition pruning and row group skipping."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column} IN ({date_literals})") if dates else F.lit(False)
