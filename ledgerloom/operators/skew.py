"""Hot key detection and salted joins for skewed data.

A hot key has too many rows for one task. Hot keys are detected by sampling, as in range partitioning. The sample
only affects how rows are partitioned: all rows are processed and the result is the same for any sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import fits_broadcast, join_null_safe
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.session import hot_group_rows, shuffle_partitions

GROUP = "_hot_group"
CUTS = "_cuts"
SHARD = "_shard"

_SAMPLES_PER_CUT = 32
_CUTS_PER_PARTITION = 8


def skew_sample(df: DataFrame) -> DataFrame:
    """Sample `df` for hot key detection. Sampling upstream of a join or aggregation avoids computing it for the sample."""
    rows_per_boundary = hot_group_rows(df.sparkSession)
    return df.sample(
        min(_SAMPLES_PER_CUT, rows_per_boundary) / rows_per_boundary, seed=1
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys`, each with a group ID (`GROUP`) and the range boundaries that split its rows (`CUTS`).

    The total number of boundaries is capped at eight per shuffle partition, so `table` can be broadcast at any data size.
    """

    keys: Sequence[str]
    table: DataFrame
    most_cuts: int

    @classmethod
    def find(
        cls, sample: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> "HotKeys | None":
        """Detect hot keys and their `order_by` range boundaries in a `skew_sample`. Return None if no key is hot."""
        spark = sample.sparkSession
        stride = min(_SAMPLES_PER_CUT, hot_group_rows(spark))
        bucketed_df = sample.withColumn("_lot", F.rand(2)).withColumn(
            "_urn", F.floor(F.rand(3) * shuffle_partitions(spark))
        )
        boundary_indices = F.sequence(F.lit(stride), F.size("_drawn"), F.lit(stride))
        arrow_table = (
            top_n_per_group(
                bucketed_df, ["_urn"], ["_lot"], stride * _CUTS_PER_PARTITION
            )
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct(*(order_by or keys)))).alias(
                    "_drawn"
                )
            )
            .filter(F.size("_drawn") >= stride)
            .select(
                *keys,
                F.monotonically_increasing_id().alias(GROUP),
                F.transform(
                    boundary_indices, lambda index: F.element_at("_drawn", index)
                ).alias(CUTS),
            )
            .toArrow()
        )
        if not arrow_table.num_rows:
            return None
        return cls(
            keys,
            spark.createDataFrame(arrow_table),
            pc.max(pc.list_value_length(arrow_table[CUTS])).as_py(),
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the `GROUP` and `CUTS` columns, both null for non-hot keys."""
        return join_null_safe(df, F.broadcast(self.table), self.keys, "left")

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return join_null_safe(df, F.broadcast(self.table), self.keys, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-hot key."""
        return join_null_safe(df, F.broadcast(self.table), self.keys, "left_anti")

    def scatter(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add a `SHARD` column that distributes each hot key's rows by `salt`."""
        return self.mark(df).select(
            *df.columns, F.pmod(salt, _last_shard() + 1).alias(SHARD)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add a `SHARD` column, replicating each hot key's rows to every shard that `scatter` can assign."""
        return self.mark(df).select(
            *df.columns, F.explode(F.sequence(F.lit(0), _last_shard())).alias(SHARD)
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key. Supports inner, left, semi and anti joins.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, and the keys that are hot
    in `sample`, by default `skew_sample(df)`, are salted.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = HotKeys.find(skew_sample(df) if sample is None else sample, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    return (
        hot_keys.scatter(df, F.spark_partition_id())
        .join(hot_keys.replicate(lookup_df), [*keys, SHARD], how)
        .drop(SHARD)
    )


def _last_shard() -> Column:
    return F.zeroifnull(F.array_size(CUTS))
