"""Detection of directed three-node cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.edges import symmetrize_edges
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.sources.scratch import materialize


def three_cycles(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return each cycle a → b → c → a once per graph, as identified by `graph_col`.

    Each cycle is enumerated only from its lowest-degree node (Suri and Vassilvitskii, WWW 2011), so the
    neighbours of a hub are never paired with each other. `edges` must be distinct and should be materialized.
    """
    degrees = materialize(symmetrize_edges(edges).groupBy(graph_col, "src").count())
    ranked = edges
    for end in ("src", "dst"):
        ranked = lookup(
            ranked,
            degrees.toDF(graph_col, end, f"{end}_degree"),
            [graph_col, end],
            "inner",
            skew_sample(edges),
        )
    is_ascending = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    outgoing = (
        ranked.filter(is_ascending)
        .select(graph_col, "src", "dst")
        .toDF(graph_col, "a", "b")
    )
    incoming = (
        ranked.filter(~is_ascending)
        .select(graph_col, "src", "dst")
        .toDF(graph_col, "c", "a")
    )
    closing = edges.select(graph_col, "src", "dst").toDF(graph_col, "b", "c")
    return outgoing.join(incoming, [graph_col, "a"]).join(
        closing, [graph_col, "b", "c"], "left_semi"
    )
