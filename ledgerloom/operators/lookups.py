"""Joins against multiple large lookup tables without a separate shuffle for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.bloom import bloom_filter
from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.operators.skew import HotKeys, lookup
from ledgerloom.session import tasks_for

KeyedTable = tuple[DataFrame, Sequence[str]]
"""A materialized lookup table and its join keys, with one row per key."""

# Prefiltering is worthwhile when a lookup table has this many times more rows than the probe side.
_PREFILTER_RATIO = 4


def lookup_all(
    df: DataFrame, tables: Sequence[KeyedTable], partition_key: str, sample: DataFrame
) -> DataFrame:
    """Left join `df` to each of `tables`, whose join keys must all include `partition_key`.

    Tables too large to broadcast share a single shuffle on `partition_key`. Only rows with a hot partition key are
    joined to them one table at a time. `sample` is a sample of `df` used to detect hot keys.
    """
    small_tables = [(table, keys) for table, keys in tables if fits_broadcast(table)]
    if large_tables := [
        (table, keys) for table, keys in tables if not fits_broadcast(table)
    ]:
        df = _lookup_with_shuffle(df, large_tables, partition_key, sample)
    return _lookup_sequentially(df, small_tables, sample)


def _lookup_with_shuffle(
    df: DataFrame, tables: Sequence[KeyedTable], partition_key: str, sample: DataFrame
) -> DataFrame:
    row_count = df.count()
    table_counts = [table.count() for table, _ in tables]
    threshold = _PREFILTER_RATIO * row_count
    tables = [
        (_prefilter_table(table, keys, df) if count > threshold else table, keys)
        for (table, keys), count in zip(tables, table_counts, strict=True)
    ]
    num_partitions = tasks_for(
        df.sparkSession,
        row_count + sum(min(count, threshold) for count in table_counts),
    )
    hot_keys = HotKeys.find(sample, [partition_key])
    if hot_keys is None:
        return _lookup_in_single_shuffle(df, tables, partition_key, num_partitions)
    non_hot_df = _lookup_in_single_shuffle(
        hot_keys.without(df),
        [(hot_keys.without(table), keys) for table, keys in tables],
        partition_key,
        num_partitions,
    )
    hot_df = _lookup_sequentially(
        hot_keys.only(df),
        [(hot_keys.only(table), keys) for table, keys in tables],
        sample,
    )
    return non_hot_df.unionByName(hot_df)


def _prefilter_table(
    table: DataFrame, keys: Sequence[str], probe_df: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop most rows of `table` that have no match in `probe_df`."""
    key_hash = F.xxhash64(*keys).alias("_digest")
    return bloom_filter(
        table.select("*", key_hash), probe_df.select(key_hash), "_digest"
    ).drop("_digest")


def _lookup_sequentially(
    df: DataFrame, tables: Sequence[KeyedTable], sample: DataFrame
) -> DataFrame:
    for table, keys in tables:
        df = lookup(df, table, keys, sample=sample)
    return df


def _lookup_in_single_shuffle(
    df: DataFrame, tables: Sequence[KeyedTable], partition_key: str, num_partitions: int
) -> DataFrame:
    """Perform the lookups with windows over a union. Unlike a join, a window can reuse partitioning on one of its keys."""
    union_df = df.withColumn("_table", F.lit(-1))
    for index, (table, keys) in enumerate(tables):
        non_null_df = table.filter(
            ~F.array_contains(F.array(*map(F.isnull, keys)), True)
        )
        union_df = union_df.unionByName(
            non_null_df.withColumn("_table", F.lit(index)), allowMissingColumns=True
        )
    union_df = union_df.repartition(num_partitions, partition_key)
    for index, (table, keys) in enumerate(tables):
        key_window = Window.partitionBy(*keys)
        values = {
            name: F.first(name, ignorenulls=True).over(key_window)
            for name in table.columns
            if name not in keys
        }
        union_df = union_df.withColumns(values).filter(F.col("_table") != index)
    return union_df.drop("_table")
