"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.history import History
from ledgerloom.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `row_count` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    Spark's exact `percentile` holds all of a group's distinct values in one task's memory. This function instead
    counts each value and finds the ranks with a cumulative count over slices.
    """
    value_counts_df = materialize(df.groupBy(*keys, value_col).count())
    cumulative_df = (
        History.of(value_counts_df, keys, [value_col])
        .running_sum(reached=F.col("count"))
        .group_sum("row_count", F.col("count"))
        .rows
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max("row_count").alias("row_count"),
        *(
            F.min(
                F.when(
                    F.col("reached") * 100 >= F.col("row_count") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
