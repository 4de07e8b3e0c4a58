"""Top-N queries, overall or per group, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark applies the limit within each task before the shuffle (for `n` below
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot group shuffles only `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows sorted ascending by `order_by`, with a 1-based `rank` column."""
    entry = F.struct(
        F.struct(*order_by).alias("position"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked_df = top_df.select(F.posexplode("entries").alias("index", "entry"))
    return ranked_df.select("entry.row.*", (F.col("index") + 1).alias("rank"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the mode of pre-counted values, ignoring nulls. Ties resolve to the smallest value."""
    candidate = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]
