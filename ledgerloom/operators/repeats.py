"""Row replication driven by a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.clock import floor_div
from ledgerloom.session import hot_group_rows, shuffle_partitions


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Counts are split into blocks and repartitioned first, so no single task has to expand a very large count.
    """
    block_size = hot_group_rows(df.sparkSession)
    output_cols = [name for name in df.columns if name != count_col]
    blocks_df = df.filter(F.col(count_col) > 0).withColumn(
        "_block",
        F.explode(F.sequence(F.lit(0), floor_div(F.col(count_col) - 1, block_size))),
    )
    copies_in_block = F.least(
        F.lit(block_size), F.col(count_col) - F.col("_block") * block_size
    ).cast("int")
    return (
        blocks_df.repartition(
            shuffle_partitions(df.sparkSession), *output_cols, "_block"
        )
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies_in_block)))
        .select(output_cols)
    )
