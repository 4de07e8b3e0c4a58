"""Multi-source shortest path distances."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.edges import symmetrize_edges, resident
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import lookup
from ledgerloom.sources.scratch import materialize, release, supersede

# Most graphs converge in fewer iterations than this; only deeper ones incur the cost of building shortcuts.
_PASSES_WITHOUT_SHORTCUTS = 8
_CHANGES_PER_MERGE = 16


def nearest_origins(undirected_edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from the distinct `origins`, with the `hops` to its nearest `origin`.

    Ties go to the smallest origin. Each iteration propagates the improved distances to neighbouring nodes and stores
    only the improvements. Along chains, distances also propagate over shortcuts that double in length each iteration.
    """
    edges = materialize(
        symmetrize_edges(undirected_edges).withColumn("length", F.lit(1))
    )
    updates = [
        materialize(
            origins.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
            )
        )
    ]
    shortcuts: list[DataFrame] = []
    with resident(edges) as join_edges:
        for iteration in count(1):
            frontier = updates[-1].withColumnRenamed("node", "src")
            expansions = (
                join_edges(frontier),
                *(df.join(frontier, "src") for df in shortcuts),
            )
            distances = (
                df.select("dst", F.col("hops") + F.col("length"), "origin")
                for df in expansions
            )
            candidates = materialize(
                _min_distances(
                    reduce(DataFrame.union, distances).toDF("node", "hops", "origin")
                )
            )
            updates.append(
                supersede(
                    candidates,
                    _improved_distances(candidates, reduce(DataFrame.union, updates)),
                )
            )
            has_converged = updates[-1].isEmpty()
            if has_converged or len(updates) == _CHANGES_PER_MERGE:
                *earlier, latest = updates
                updates = [
                    materialize(_min_distances(reduce(DataFrame.union, earlier))),
                    latest,
                ]
                release(*earlier)
            if has_converged:
                break
            if (
                iteration >= _PASSES_WITHOUT_SHORTCUTS
                and 2 ** len(shortcuts) < (shortcuts or [edges])[-1].count()
            ):
                shortcuts.append(
                    _double_shortcuts(shortcuts[-1])
                    if shortcuts
                    else _two_hop_shortcuts(edges)
                )
    release(edges, updates[-1], *shortcuts)
    return updates[0]


def _min_distances(distances: DataFrame) -> DataFrame:
    sort_key = F.struct(*distances.columns[1:])
    return (
        distances.groupBy("node")
        .agg(F.min(sort_key).alias("answer"))
        .select("node", "answer.*")
    )


def _improved_distances(candidates: DataFrame, known_distances: DataFrame) -> DataFrame:
    """Filter the materialized `candidates` to those that improve on all `known_distances` for their node.

    When there are few candidates, the known distances are not shuffled.
    """
    known = known_distances.join(candidates, "node", "left_semi").withColumn(
        "is_offer", F.lit(False)
    )
    return (
        _min_distances(known.union(candidates.withColumn("is_offer", F.lit(True))))
        .filter("is_offer")
        .drop("is_offer")
    )


def _two_hop_shortcuts(edges: DataFrame) -> DataFrame:
    """Build two-hop shortcuts along chains. `via` is the first node after `src`, and `onward` the next after `dst`.

    Each node selects its two highest-degree neighbours, which favours non-leaf nodes, and mutual selections form the
    chains. No node has more than two chain edges, so the joins that build longer shortcuts have no hot keys.
    """
    degrees = materialize(edges.groupBy("dst").count())
    top_neighbors = top_n_per_group(
        lookup(edges, degrees, ["dst"]), ["src"], [F.desc("count"), "dst"], 2
    )
    pairs = top_neighbors.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).count()
    neighbors = F.col("ends")
    chain_edges = supersede(
        degrees,
        symmetrize_edges(pairs.filter("count = 2"))
        .groupBy("dst")
        .agg(F.collect_list("src").alias("ends"))
        .select("*", F.posexplode(neighbors).alias("side", "src"))
        .select(
            "src",
            F.col("dst").alias("via"),
            "dst",
            F.get(neighbors, 1 - F.col("side")).alias("onward"),
        )
        .withColumn("length", F.lit(1)),
    )
    shortcuts = _double_shortcuts(chain_edges)
    release(chain_edges)
    return shortcuts


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Double the length of each shortcut by joining it to its unique successor (pointer jumping)."""
    first = shortcuts.toDF("src", "via", "middle", "next", "first_length")
    second = shortcuts.toDF("middle", "next", "dst", "onward", "second_length")
    length = (F.col("first_length") + F.col("second_length")).alias("length")
    return materialize(
        first.join(second, ["middle", "next"]).select(
            "src", "via", "dst", "onward", length
        )
    )
