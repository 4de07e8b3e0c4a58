"""Item-to-item recommendations of products that each account has not bought yet."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.insights.products import build_baskets
from ledgerloom.operators.baskets import top_new_items, item_cooccurrence_counts
from ledgerloom.schema import SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables

RECOMMENDATION_CUTOFF = datetime(2024, 2, 17, tzinfo=UTC)

# Added to each product's buyer count to down-weight co-occurrences with low support.
_SHRINKAGE_BUYERS = 10


def _item_weights(basket_items: DataFrame) -> DataFrame:
    """Compute how much buying `item` raises the purchase rate of `other` above the rate expected by chance.

    The weight of an item paired with itself is its share of total sales.
    """
    companion_counts = basket_items.groupBy("basket").agg(
        (F.count("*") - 1).alias("companions")
    )
    product_stats = materialize(
        basket_items.join(companion_counts, "basket")
        .groupBy("item")
        .agg(F.count("*").alias("buyers"), F.sum("companions").alias("exposure"))
    )
    total_sales, total_exposure = product_stats.agg(
        F.sum("buyers"), F.sum("exposure")
    ).first()
    expected_count = F.col("exposure") / (total_exposure or 1) * F.col("other_exposure")
    lift = (F.col("shared") - expected_count) / (F.col("buyers") + _SHRINKAGE_BUYERS)
    return (
        item_cooccurrence_counts(basket_items)
        .join(
            product_stats.select("item", "exposure").toDF("other", "other_exposure"),
            "other",
        )
        .join(product_stats, "item")
        .select("item", "other", lift.alias("weight"))
        .filter(F.col("weight") > 0)
        .union(
            product_stats.select(
                "item",
                F.col("item").alias("other"),
                F.col("buyers") / (total_sales or 1),
            )
        )
    )


def product_recommendations(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each buying account's `top_n` highest-scoring products that only other accounts have bought.

    This is an item-to-item model: a product's score is its share of total sales plus the lift from each product
    that the account has bought. Only products with positive lift and the bestsellers need to be scored.
    """
    basket_items = materialize(build_baskets(transactions))
    top_items = top_new_items(
        basket_items, materialize(_item_weights(basket_items)), top_n
    )
    return top_items.select(
        F.col("basket").alias(SENDER),
        "rank",
        F.col("item").alias("product_name"),
        "score",
    )


def run_product_recommendations(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend five new products to each account based on purchases before `cutoff`."""
    return product_recommendations(
        Tables(spark, inputs).transactions.filter(F.col("timestamp") < cutoff)
    )
