"""Skew-tolerant summary statistics of a running sum (the `level` column) over ordered groups.

Each contiguous range of rows is summarized by these columns, with its running sum starting from zero:

    opening, closing    running sum at the first and last sort key
    highest, lowest     maximum and minimum of the running sum
    level_sum, rows     total of the per-row running sums, and the row count; tied rows have the same running sum
    until               last sort key

The summaries are mergeable, so a hot group is summarized slice by slice in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.slices import (
    SALT,
    SLICE,
    slice_hot_groups,
    is_boundary_slice,
    with_salt,
)

RUNNING_SUM_STATS = ("opening", "closing", "highest", "lowest")


def summarize_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    delta_col: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Summarize each group's running sum of `delta_col`, ordered by `order_col`. See `slice_hot_groups` for `sample`."""
    sliced_df = slice_hot_groups(df, keys, [order_col], sample)
    if sliced_df is None:
        return _summarize(df, keys, keys, order_col, delta_col)
    partials_df = _summarize(
        with_salt(sliced_df), [*keys, SLICE, SALT], [*keys, SLICE], order_col, delta_col
    )
    # Salting spreads a boundary slice over many window partitions, but its rows are tied and share its closing value.
    closing = F.col("closing")
    boundary_stats = dict.fromkeys(RUNNING_SUM_STATS, closing) | {
        "level_sum": closing * F.col("rows")
    }
    corrected = {
        name: F.when(is_boundary_slice(), expr).otherwise(F.col(name))
        for name, expr in boundary_stats.items()
    }
    return merge_summaries(partials_df.withColumns(corrected), keys)


def merge_summaries(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries of consecutive ranges into one per group. Expects few ranges per group."""
    dtype = partials_df.schema["closing"].dataType
    offset = F.col("start")
    running_total = F.sum("closing").over(Window.partitionBy(*keys).orderBy("until"))
    return (
        partials_df.withColumn("start", (running_total - F.col("closing")).cast(dtype))
        .groupBy(*keys)
        .agg(
            F.min_by("opening", "until").alias("opening"),
            F.sum("closing").cast(dtype).alias("closing"),
            F.max(offset + F.col("highest")).cast(dtype).alias("highest"),
            F.min(offset + F.col("lowest")).cast(dtype).alias("lowest"),
            F.sum(offset * F.col("rows") + F.col("level_sum")).alias("level_sum"),
            F.sum("rows").alias("rows"),
            F.max("until").alias("until"),
        )
    )


def _summarize(
    df: DataFrame,
    window_keys: Sequence[str],
    keys: Sequence[str],
    order_col: str,
    delta_col: str,
) -> DataFrame:
    return (
        df.withColumn(
            "level",
            F.sum(delta_col).over(Window.partitionBy(*window_keys).orderBy(order_col)),
        )
        .groupBy(*keys)
        .agg(
            F.min_by("level", order_col).alias("opening"),
            F.sum(delta_col).alias("closing"),
            F.max("level").alias("highest"),
            F.min("level").alias("lowest"),
            F.sum("level").alias("level_sum"),
            F.count("*").alias("rows"),
            F.max(order_col).alias("until"),
        )
    )
