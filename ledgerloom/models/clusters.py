"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.bands import in_time_band
from ledgerloom.functions.clock import utc_hour
from ledgerloom.functions.money import mean_from_sum, total
from ledgerloom.insights.owners import inner_join_owner
from ledgerloom.schema import SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables

_TIME_OF_DAY_SHARES = {
    "early_share": "early_morning",
    "business_share": "business",
    "evening_share": "evening",
}


def behavior_profiles(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each customer's transaction count, mean absolute amount and share of transactions per time band."""
    sender_totals = transactions.groupBy(SENDER).agg(
        F.count("*").alias("rows"),
        total(F.abs("amount")).alias("amount"),
        *(
            F.count_if(in_time_band(utc_hour(), band)).alias(band)
            for band in _TIME_OF_DAY_SHARES.values()
        ),
    )
    return (
        inner_join_owner(sender_totals, accounts)
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("total_transactions"),
            mean_from_sum(total(), F.sum("rows")).alias("mean_size"),
            *(
                mean_from_sum(F.sum(band), F.sum("rows")).alias(share)
                for share, band in _TIME_OF_DAY_SHARES.items()
            ),
        )
    )


def customer_behavior_clusters(
    transactions: DataFrame,
    accounts: DataFrame,
    num_clusters: int = 5,
    num_runs: int = 2,
) -> DataFrame:
    """Return each customer's profile and k-means `cluster`, using the best of `num_runs` seeded runs.

    Transaction count and mean amount are log-transformed, and all five features are standardised across customers.
    """
    profiles = materialize(behavior_profiles(transactions, accounts))
    features = [
        F.log("total_transactions"),
        F.log1p("mean_size"),
        *map(F.col, _TIME_OF_DAY_SHARES),
    ]
    stats = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("cluster", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    models = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster"
        ).fit(features_df)
        for seed in range(num_runs)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def run_customer_behavior_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster customers into five segments by transaction frequency, amount and time of day."""
    tables = Tables(spark, inputs)
    return customer_behavior_clusters(tables.transactions, tables.accounts)
