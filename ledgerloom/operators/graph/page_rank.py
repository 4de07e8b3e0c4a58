"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.edges import resident
from ledgerloom.operators.skew import lookup
from ledgerloom.sources.scratch import materialize, supersede

_ITERATIONS_PER_CHECKPOINT = 5

# Prefix node IDs to reserve the empty string for the virtual pool node.
_PREFIX, _POOL = ":", ""


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s `score` after exactly `iterations` passes over distinct edges with a positive `weight`.

    Uniformly distributed rank (the teleport mass and the mass of dangling nodes) is held in one virtual node, the
    pool, whose transition probabilities are the average over all nodes. Each iteration is then one join and
    one aggregation, with no total to collect to the driver in between.
    """
    edges = materialize(
        edges.withColumns(
            {end: F.concat(F.lit(_PREFIX), end) for end in ("src", "dst")}
        )
    )
    endpoints = edges.select("src", "weight").unionByName(
        edges.select(F.col("dst").alias("src")), True
    )
    nodes = materialize(
        endpoints.groupBy("src").agg(F.sum("weight").cast("double").alias("sent"))
    )
    num_nodes = max(nodes.count(), 1)

    transition_prob = damping * F.col("weight") / F.col("sent")
    edge_transitions = lookup(edges, nodes, ["src"]).select(
        "src", "dst", transition_prob.alias("share")
    )
    teleport_transitions = nodes.select(
        "src", F.lit(_POOL), F.nvl2("sent", F.lit(1 - damping), F.lit(1.0))
    )
    node_transitions = edge_transitions.union(teleport_transitions)
    pool_transitions = node_transitions.groupBy(F.lit(_POOL), "dst").agg(
        F.sum("share") / num_nodes
    )

    ranks = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(_POOL).alias("src"), F.lit(1.0).alias("mass")
    )
    with resident(materialize(node_transitions.union(pool_transitions))) as join_edges:
        checkpoint = edges
        for iteration in range(1, iterations + 1):
            incoming_mass = F.sum(F.col("mass") * F.col("share"))
            ranks = (
                join_edges(ranks).groupBy("dst").agg(incoming_mass).toDF("src", "mass")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint = supersede(checkpoint, ranks)

    pool_mass = ranks.filter(F.col("src") == _POOL).agg(F.sum("mass")).scalar()
    return nodes.join(ranks, "src", "left").select(
        F.substr("src", F.lit(len(_PREFIX) + 1)).alias("node"),
        (F.zeroifnull("mass") + pool_mass / num_nodes).alias("score"),
    )
