"""Product reports: sales by location and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import mean_from_sum, total
from ledgerloom.operators.baskets import item_cooccurrence_counts
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.schema import SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

PRODUCT_TABLE = "product_location_analysis"


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null `product_name`."""
    return transactions.filter(F.col("product_name").isNotNull())


def build_baskets(transactions: DataFrame) -> DataFrame:
    """Return distinct pairs of account (`basket`) and purchased product (`item`)."""
    basket_items = filter_purchases(transactions).select(
        F.col(SENDER).alias("basket"), F.col("product_name").alias("item")
    )
    return basket_items.distinct()


def product_location(transactions: DataFrame) -> DataFrame:
    """Aggregate sales by product and location. `unique_customers` counts distinct accounts, not their owners."""
    return (
        filter_purchases(transactions)
        .groupBy("product_name", "location")
        .agg(
            F.count("*").alias("transaction_count"),
            total().alias("total_amount"),
            mean_from_sum(total(), F.count("*")).alias("avg_amount"),
            F.count_distinct(SENDER).alias("unique_customers"),
            F.max("timestamp").alias("last_transaction_time"),
        )
    )


def compute_product_affinity(
    transactions: DataFrame, top_n: int = 5, min_shared_accounts: int = 2
) -> DataFrame:
    """Return each product's `top_n` co-purchased products and their lift, ranked by shared account count."""
    basket_items = materialize(build_baskets(transactions))
    pairs = item_cooccurrence_counts(basket_items).filter(
        F.col("shared") >= min_shared_accounts
    )
    buyer_counts = basket_items.groupBy("item").agg(
        F.count("*").cast("double").alias("item_buyers")
    )
    total_buyers = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    return (
        top_n_per_group(pairs, ["item"], [F.desc("shared"), "other"], top_n)
        .join(buyer_counts, "item")
        .join(buyer_counts.toDF("other", "other_buyers"), "other")
        .select(
            F.col("item").alias("product_name"),
            "rank",
            F.col("other").alias("related_product"),
            F.col("shared").alias("shared_accounts"),
            (
                F.col("shared")
                * total_buyers
                / (F.col("item_buyers") * F.col("other_buyers"))
            ).alias("lift"),
        )
    )


def run_product_location(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Overwrite the table of product sales by location."""
    return publish(
        product_location(Tables(spark, inputs).transactions), PRODUCT_TABLE, output
    )


def run_product_affinity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each product, find the top five other products purchased by the same accounts."""
    return compute_product_affinity(Tables(spark, inputs).transactions)
