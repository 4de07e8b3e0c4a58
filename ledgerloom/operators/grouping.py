"""Aggregation on high-cardinality keys with bounded memory per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import HotKeys, skew_sample
from ledgerloom.session import tasks_for


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `agg_func`, an aggregation on nearly unique `keys`, to `df`, which should be materialized.

    Map-side aggregation would hold a task's entire input in memory and barely reduce the shuffle, so the rows are
    first repartitioned into partitions of bounded size. Only hot keys are aggregated map-side.
    """
    num_partitions = tasks_for(df.sparkSession, df.count())
    key_hash = F.xxhash64(*keys).alias("_digest")
    hot_keys = HotKeys.find(skew_sample(df).select(key_hash), ["_digest"])
    if hot_keys is None:
        return agg_func(df.repartition(num_partitions, *keys))
    hashed_df = df.select("*", key_hash)
    non_hot_df = hot_keys.without(hashed_df).drop("_digest")
    hot_df = hot_keys.only(hashed_df).drop("_digest")
    return agg_func(non_hot_df.repartition(num_partitions, *keys)).unionByName(
        agg_func(hot_df)
    )
