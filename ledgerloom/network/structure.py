"""Transfer network structure: connected components, communities and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.network.transfers import transfer_links, transfers
from ledgerloom.operators.graph.communities import modularity_communities
from ledgerloom.operators.graph.components import connected_components
from ledgerloom.operators.graph.page_rank import page_rank
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.tables import Inputs, Tables


def transfer_components(transactions: DataFrame) -> DataFrame:
    """Assign each account to its connected component, identified by the component's smallest account ID."""
    components = connected_components(transfer_links(transactions))
    return components.select("node", "group", "size").toDF(
        "account_id", "component_id", "component_size"
    )


def transfer_communities(transactions: DataFrame) -> DataFrame:
    """Assign each account to a densely connected community, identified by the community's smallest account ID."""
    communities = modularity_communities(transfer_links(transactions)).select(
        "node", "degree", "group", "size"
    )
    return communities.toDF(
        "account_id", "link_count", "community_id", "community_size"
    )


def transfer_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighted by the amounts transferred. The scores sum to 1."""
    flows = transfers(transactions).groupBy(
        F.col(SENDER).alias("src"), F.col(RECEIVER).alias("dst")
    )
    return page_rank(flows.agg(total().alias("weight")), iterations, damping).toDF(
        "account_id", "score"
    )


def run_transfer_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group accounts into the connected components of the transfer network."""
    return transfer_components(Tables(spark, inputs).transactions)


def run_transfer_communities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect communities in the transfer network."""
    return transfer_communities(Tables(spark, inputs).transactions)


def run_transfer_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score accounts with PageRank to show where transferred money tends to accumulate."""
    return transfer_rank(Tables(spark, inputs).transactions)
