"""Tests for the graph algorithms on difficult topologies: long chains, hubs and many small components."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerloom.network.structure import run_transfer_communities
from ledgerloom.operators.graph import edges as graph_edges
from ledgerloom.operators.graph.communities import modularity_communities
from ledgerloom.operators.graph.components import connected_components
from ledgerloom.operators.graph.distances import nearest_origins
from ledgerloom.sources.scratch import materialize, supersede
from ledgerloom.statements import load_statement
from tests.compare import run_sql, assert_rows_equal, collect_rows
from tests.made_up import frame
from tests.test_operators import largest_partition_share


@pytest.fixture(scope="module")
def links():
    rng = random.Random(5)
    chain = list(pairwise(f"chain {i}" for i in range(300)))
    star = [("hub", f"leaf {i}") for i in range(200)]
    random_edges = {
        tuple(sorted(rng.sample([f"knot {i}" for i in range(120)], 2)))
        for _ in range(100)
    }
    return [*chain, *star, *sorted(random_edges), ("", "\U0001f600")]


def edges(spark, edge_list):
    return frame(spark, "src string, dst string", edge_list)


def reference_nearest_origins(edge_list, origins) -> dict[str, tuple[int, str]]:
    """Map each reachable node to (hop count, nearest origin) using multi-source BFS."""
    neighbours = defaultdict(set)
    for src, dst in edge_list:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {origin: (0, origin) for origin in sorted(origins)}
    queue = list(visited)
    for node in queue:
        hops, origin = visited[node]
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = hops + 1, origin
            queue.append(neighbour)
    return visited


def reference_component_labels(edge_list) -> dict[str, str]:
    labels: dict[str, str] = {}
    for node in sorted({endpoint for edge in edge_list for endpoint in edge}):
        if node not in labels:
            labels |= dict.fromkeys(reference_nearest_origins(edge_list, [node]), node)
    return labels


def modularity(edge_list, labels) -> float:
    volumes = Counter(labels[node] for edge in edge_list for node in edge)
    internal_edge_count = sum(labels[src] == labels[dst] for src, dst in edge_list)
    return internal_edge_count / len(edge_list) - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def test_connected_components_match_reference(spark, links):
    labels = reference_component_labels(links)
    sizes = Counter(labels.values())
    actual = connected_components(edges(spark, links)).select("node", "group", "size")
    assert_rows_equal(
        actual, [(node, label, sizes[label]) for node, label in labels.items()]
    )


def test_nearest_origins_match_reference(spark, links):
    origins = ["chain 0", "chain 100", "leaf 7", "leaf 3", links[-2][0]]
    actual = nearest_origins(
        edges(spark, links),
        frame(spark, "node string", [(origin,) for origin in origins]),
    )
    assert_rows_equal(
        actual,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(links, origins).items()
        ],
    )


def test_nearest_origins_shortcuts_chain_with_leaves_and_materializes_only_deltas(
    spark, stored_sizes
):
    chain = [f"chain {i}" for i in range(120)]
    edge_list = [*pairwise(chain), *((node, f"leaf of {node}") for node in chain)]
    edge_list += [(chain[0], f"neighbour {i}") for i in range(2000)]
    actual = nearest_origins(
        edges(spark, edge_list), frame(spark, "node string", [(chain[0],)])
    )
    assert_rows_equal(
        actual,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_origins(edge_list, chain[:1]).items()
        ],
    )
    assert len(stored_sizes) < 50 and sum(size > 2000 for size in stored_sizes) <= 6


@pytest.mark.usefixtures("as_if_large")
def test_resolve_group_labels_spreads_hub_group_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    shares = []

    def supersede_spy(table, df):
        shares.append(largest_partition_share(df))
        return supersede(table, df)

    monkeypatch.setattr(graph_edges, "supersede", supersede_spy)
    leaves = spark.range(4000, numPartitions=24).select(
        F.col("id").alias("node"), F.lit(0).cast("long").alias("group")
    )
    resolved = graph_edges.resolve_group_labels(
        [materialize(leaves), materialize(frame(spark, leaves.schema, [(0, 7)]))]
    )
    assert_rows_equal(resolved.select("group", "size").distinct(), [(0, 4000)])
    assert shares[0] < 0.5 and largest_partition_share(resolved) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_bridged_cliques_form_separate_communities(spark):
    cliques = [[f"{letter}{i}" for i in range(7)] for letter in "abcd"]
    bridges = [(left[1], right[2]) for left, right in pairwise(cliques)]
    internal_edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    actual = modularity_communities(edges(spark, internal_edges + bridges)).select(
        "node", "group", "size"
    )
    assert_rows_equal(
        actual, [(node, clique[0], 7) for clique in cliques for node in clique]
    )


def test_transfer_communities_have_high_modularity_and_are_deterministic(
    spark, configure, small_bank
):
    edge_list = [
        edge
        for edge in collect_rows(run_sql(small_bank, load_statement("transfer_links")))
        if edge[0] < edge[1]
    ]
    rows = collect_rows(run_transfer_communities(spark, small_bank))
    community_by_account = {account: community for account, _, community, _ in rows}
    degrees = Counter(node for edge in edge_list for node in edge)
    sizes = Counter(community_by_account.values())
    components = reference_component_labels(edge_list)

    assert len(rows) == len(degrees)
    for account, degree, community, size in rows:
        assert (degree, size) == (degrees[account], sizes[community])
        assert community_by_account[community] == community <= account
        assert components[community] == components[account]
    assert modularity(edge_list, community_by_account) > max(
        0.7, modularity(edge_list, components)
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(run_transfer_communities(spark, small_bank), rows)
