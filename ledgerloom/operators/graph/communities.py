"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.edges import (
    symmetrize_edges,
    contract_edges,
    lot,
    resolve_group_labels,
    with_endpoint_attribute,
)
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.sources.scratch import materialize, release, supersede


def modularity_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each `node` with its `degree` and its community's `group` and `size`, given distinct undirected edges.

    At each level, nodes are first paired, then each moves to the neighbouring group with the highest modularity
    gain, and the groups become the nodes of the next level. Iteration stops when a level gains less than
    `min_gain`. Groups only grow along edges, and all ties are broken by hash, so the result is deterministic.
    """
    edges = materialize(edges.withColumn("weight", F.lit(1).cast("long")))
    nodes = materialize(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("degree"))
    )
    total_degree = max(2 * edges.count(), 1)
    levels: list[DataFrame] = []
    modularity = float("-inf")
    while True:
        symmetric_edges = symmetrize_edges(edges)
        paired = materialize(
            _pair_nodes(symmetric_edges, nodes, total_degree, len(levels))
        )
        groups = _move_to_best_community(
            symmetric_edges, paired, total_degree, len(levels)
        )
        edges = supersede(
            edges,
            contract_edges(edges, groups)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight")),
        )
        nodes = supersede(
            nodes,
            groups.groupBy(F.col("group").alias("node")).agg(
                F.sum("degree").alias("degree")
            ),
        )
        release(paired)
        previous_modularity = modularity
        modularity = _modularity(edges, nodes, total_degree)
        if modularity > previous_modularity:
            levels.append(groups)
        if modularity - previous_modularity < min_gain:
            release(edges, nodes)
            return resolve_group_labels(levels)


def _best_target_by_gain(
    target: str, volume: Column, total_degree: int, level: int
) -> Column:
    """Aggregate to the `target` whose edge weight to the node most exceeds the weight expected from its `volume`."""
    gain = F.col("weight") - F.col("degree") / total_degree * volume
    return F.max(
        F.struct(
            gain.alias("gain"),
            F.bitwise_not(lot(target, level)),
            F.col(target).alias("target"),
        )
    )


def _pair_nodes(
    edges: DataFrame, nodes: DataFrame, total_degree: int, level: int
) -> DataFrame:
    """Assign each node its best neighbour's label if the gain is positive and the neighbour has a lower hash.

    The hash ordering prevents two nodes from swapping labels.
    """
    best_neighbor = _best_target_by_gain(
        "dst", F.col("dst_degree"), total_degree, level
    )
    should_merge = (F.col("best.gain") > 0) & (
        lot("best.target", level) < lot("src", level)
    )
    return (
        with_endpoint_attribute(edges, nodes, "degree")
        .withColumnRenamed("src_degree", "degree")
        .groupBy("src", "degree")
        .agg(best_neighbor.alias("best"))
        .select(
            "src",
            "degree",
            F.when(should_merge, F.col("best.target")).otherwise(F.col("src")),
        )
        .toDF("node", "degree", "group")
    )


def _move_to_best_community(
    edges: DataFrame, groups: DataFrame, total_degree: int, level: int
) -> DataFrame:
    """Assign each node to the current or neighbouring group with the highest gain. The result is materialized."""
    volumes = materialize(groups.groupBy("group").agg(F.sum("degree").alias("volume")))
    group_weights = materialize(
        lookup(edges, groups.withColumnRenamed("node", "dst"), ["dst"], "inner")
        .select("src", "group", "weight")
        .union(groups.select("node", "group", F.lit(0)))
        .groupBy("src", "group")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = lookup(group_weights, volumes, ["group"])
    candidates = lookup(
        candidates,
        groups.toDF("src", "degree", "own"),
        ["src"],
        sample=skew_sample(group_weights),
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("group") == F.col("own"), F.col("degree")
    ).otherwise(0)
    best_group = _best_target_by_gain(
        "group", volume_without_node, total_degree, level
    )["target"].alias("group")
    assignments = materialize(
        candidates.groupBy(F.col("src").alias("node"), "degree").agg(best_group)
    )
    release(volumes, group_weights)
    return assignments


def _modularity(edges: DataFrame, nodes: DataFrame, total_degree: int) -> float:
    """Compute modularity with `nodes` as the communities, rounded to mask floating-point summation order effects."""
    terms = edges.select(2 * F.col("weight") / total_degree).union(
        nodes.select((F.col("degree") / total_degree) ** 2)
    )
    return round(
        1 - terms.toDF("penalty").agg(F.zeroifnull(F.sum("penalty"))).first()[0], 9
    )
