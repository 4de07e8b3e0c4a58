"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.edges import (
    symmetrize_edges,
    contract_edges,
    lot,
    resolve_group_labels,
)
from ledgerloom.operators.skew import lookup
from ledgerloom.sources.scratch import materialize, release, supersede


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its component's smallest node (`group`) and `size`.

    Each iteration contracts nearby nodes into groups, which become the nodes of a smaller graph. This takes a
    logarithmic number of iterations even on a long chain, and a single iteration on a star graph.
    """
    edges = materialize(edges)
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        levels.append(_group_neighbors(edges, len(levels)))
        edges = supersede(edges, contract_edges(edges, levels[-1]).distinct())
    release(edges)
    return resolve_group_labels(levels)


def _group_neighbors(edges: DataFrame, level: int) -> DataFrame:
    """Label each node with its parent (lowest-hash neighbour) or its grandparent, whichever has the lower hash."""
    neighbor = F.struct(lot("dst", level).alias("lot"), F.col("dst").alias("name"))
    parents = materialize(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(neighbor).alias("pick"))
    )
    joined = lookup(
        parents.withColumn("picked", F.col("pick.name")),
        parents.toDF("picked", "next_pick"),
        ["picked"],
    )
    return supersede(
        parents,
        joined.select("node", F.least("pick", "next_pick")["name"].alias("group")),
    )
