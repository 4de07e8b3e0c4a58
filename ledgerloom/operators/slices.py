"""Range partitioning of hot groups into slices small enough for one task.

A plain window sends a whole group to one task, and one account can hold a third of the table. Slices are contiguous
ranges of the group's sort order, so a window can run within each and only small summaries need to pass from
one to the next. Non-hot groups are not split.

A very frequent sort key will be sampled as a range boundary, and the rows equal to a boundary form their own
boundary slice. These rows are all tied, so they need no sorting and can stay distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.barrier import pushdown_barrier
from ledgerloom.operators.skew import CUTS, GROUP, HotKeys, skew_sample

SLICE, SALT = "_slice", "_salt"


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame | None:
    """Add `GROUP` and `SLICE`, both null for non-hot groups, or return None if no group is hot. Triggers a small job.

    Keys may be null; the `order_by` columns must not be. `sample` defaults to `skew_sample(df)`.
    """
    hot_keys = HotKeys.find(
        skew_sample(df) if sample is None else sample, keys, order_by
    )
    if hot_keys is None:
        return None
    # Binary search for the number of boundaries below the row's sort key.
    sort_key = F.struct(*order_by)
    boundary_index = F.col("_passed")
    indexed_df = hot_keys.mark(df).withColumn(
        "_passed", F.when(F.col(GROUP).isNotNull(), 0)
    )
    for stride in (2**bit for bit in reversed(range(hot_keys.most_cuts.bit_length()))):
        is_past_boundary = F.get(CUTS, boundary_index + (stride - 1)) < sort_key
        indexed_df = indexed_df.withColumn(
            "_passed", boundary_index + F.when(is_past_boundary, stride).otherwise(0)
        )
    is_boundary = F.get(CUTS, boundary_index).eqNullSafe(sort_key)
    return indexed_df.select(
        *df.columns,
        GROUP,
        pushdown_barrier(2 * boundary_index + is_boundary.cast("int")).alias(SLICE)
    )


def is_boundary_slice() -> Column:
    """Return whether the row's `SLICE` is a boundary slice, in which all rows have the same sort key."""
    return F.col(SLICE).bitwiseAND(1).eqNullSafe(1)


def with_salt(sliced_df: DataFrame) -> DataFrame:
    """Add `SALT`, set to the current partition ID for rows in boundary slices so that they stay distributed."""
    return sliced_df.withColumn(
        SALT, F.when(is_boundary_slice(), F.spark_partition_id())
    )
