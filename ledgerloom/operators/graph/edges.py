"""Edge table utilities: symmetrization, contraction and caching for iterative joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import SHARD, HotKeys, lookup, skew_sample
from ledgerloom.session import CODEGEN_REUSE_SETTINGS, shuffle_partitions, with_defaults
from ledgerloom.sources.scratch import cached, materialize, release, supersede


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst"),
        *attribute_cols,
    )


def lot(node_col: str, level: int) -> Column:
    """Hash the node and level into a deterministic pseudorandom number."""
    return F.xxhash64(F.lit(level), node_col)


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, attribute: str
) -> DataFrame:
    """Join a column of `nodes` to `edges` as `src_<attribute>` and `dst_<attribute>`. Expects materialized inputs."""
    sample = skew_sample(edges)
    for end in ("src", "dst"):
        edges = lookup(
            edges,
            nodes.select("node", attribute).toDF(end, f"{end}_{attribute}"),
            [end],
            "inner",
            sample,
        )
    return edges


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint `node` with its `group`, ordered as `src` < `dst`, and drop intra-group edges."""
    return (
        with_endpoint_attribute(edges, groups, "group")
        .filter(F.col("src_group") != F.col("dst_group"))
        .withColumns(
            {
                "src": F.least("src_group", "dst_group"),
                "dst": F.greatest("src_group", "dst_group"),
            }
        )
        .drop("src_group", "dst_group")
    )


def resolve_group_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level node's final group through the (node, group) tables of successive contractions.

    In the result, `group` is the smallest node in the final group and `size` is its node count. The materialized
    `levels` are released.
    """
    members = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup(
            level, members.select("node", "group").toDF("group", "top"), ["group"]
        )
        members = supersede(
            members, joined.withColumn("group", F.coalesce("top", "group")).drop("top")
        )
        release(level)
    members = members.withColumnRenamed("group", "top")
    labels = materialize(
        members.groupBy("top").agg(
            F.min("node").alias("group"), F.count("*").alias("size")
        )
    )
    return lookup(members, labels, ["top"]).drop("top")


@contextmanager
def resident(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition, sort and cache materialized edges once, and yield a function that joins a DataFrame to them on `src`.

    Only that DataFrame is shuffled in each iteration. Hot keys are salted to spread their edges across partitions.
    """
    spark = edges.sparkSession
    hot_keys = HotKeys.find(skew_sample(edges), ["src"])
    join_keys = ["src", SHARD] if hot_keys else ["src"]
    salted = hot_keys.scatter(edges, F.hash("dst")) if hot_keys else edges
    partitioned = salted.repartition(
        shuffle_partitions(spark), *join_keys
    ).sortWithinPartitions(join_keys)
    with cached(partitioned), with_defaults(spark, CODEGEN_REUSE_SETTINGS):
        yield lambda df: partitioned.join(
            hot_keys.replicate(df) if hot_keys else df, join_keys
        )
