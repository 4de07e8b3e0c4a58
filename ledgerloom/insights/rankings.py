"""Customer rankings by transaction amount, and RFM value scores."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_month
from ledgerloom.functions.money import total
from ledgerloom.insights.owners import inner_join_owner, with_owner
from ledgerloom.insights.senders import summarize_senders
from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.operators.ranking import top_n, top_n_per_group
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stores import StoreTarget, publish
from ledgerloom.sources.tables import Inputs, Tables

TOP_CUSTOMERS_TABLE = "insight_top_customers"


def compute_customer_totals(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute `total_amount` per customer. Unknown and ownerless accounts are grouped under a null `customer_id`."""
    per_sender = with_owner(summarize_senders(transactions), accounts)
    return per_sender.groupBy("customer_id").agg(total().alias("total_amount"))


def leaderboard(totals: DataFrame, customers: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` customer totals with name and rank. Ties are broken by ascending id, nulls last.

    Only the top totals and their customer names are broadcast: `size` rows each.
    """
    order_by = [
        -F.col("total_amount"),
        F.col("customer_id").isNull(),
        F.col("customer_id"),
    ]
    top_totals = top_n(totals, order_by, size)
    customer_names = customers.select(
        F.col("id").alias("customer_id"), "full_name"
    ).join(F.broadcast(top_totals), "customer_id", "left_semi")
    amount_cols = [name for name in totals.columns if name != "customer_id"]
    return top_totals.join(F.broadcast(customer_names), "customer_id", "left").select(
        "customer_id", "full_name", *amount_cols, "rank"
    )


def top_customers(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top customers by total amount, including transactions of any type or sign."""
    return leaderboard(compute_customer_totals(transactions, accounts), customers, size)


def rank_top_customers_by_segment_month(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top `size` of `customers` per segment and month, with their rank in the previous month."""
    per_sender = transactions.groupBy(SENDER, utc_month().alias("month_start")).agg(
        total().alias("amount")
    )
    customer_dim = customers.withColumnRenamed("id", "customer_id")
    totals = materialize(
        lookup(
            inner_join_owner(per_sender, accounts),
            customer_dim,
            ["customer_id"],
            "inner",
            skew_sample(accounts),
        )
        .groupBy("month_start", "customer_segment", "customer_id", "full_name")
        .agg(total().alias("total_amount"))
    )
    group_cols = ["month_start", "customer_segment"]
    top_totals = materialize(
        top_n_per_group(
            totals, group_cols, [F.desc("total_amount"), "customer_id"], size
        )
    )

    # The previous rank can fall anywhere in a very large segment, so compute it by counting rather than sorting.
    # Each total is compared with those of at most `size` top customers.
    previous_month = totals.select(
        F.struct(
            F.add_months("month_start", 1).alias("month_start"), "customer_segment"
        ).alias("league"),
        F.struct((-F.col("total_amount")).alias("deficit"), "customer_id").alias(
            "standing"
        ),
    )
    with_join_keys = previous_month.select(
        "*", "league.month_start", "standing.customer_id"
    )
    totals_to_rank = materialize(
        with_join_keys.join(top_totals, ["month_start", "customer_id"], "left_semi")
    )
    previous_ranks = (
        lookup(
            previous_month.toDF("league", "rival"), totals_to_rank, ["league"], "inner"
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("month_start", "customer_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_totals.join(
        previous_ranks, ["month_start", "customer_id"], "left"
    ).select(
        *group_cols, "rank", "customer_id", "full_name", "total_amount", "previous_rank"
    )


def compute_customer_value_scores(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Score each active customer from 1 to 5 on recency, frequency and volume.

    A score is 1 + floor(5k / N), where k of the N customers have a strictly lower value. That equals one plus the
    number of quintile boundaries the value exceeds, so twelve exact boundaries replace three global sorts.
    """
    per_customer = materialize(
        inner_join_owner(summarize_senders(transactions), accounts)
        .groupBy("customer_id")
        .agg(
            F.max("latest").alias("last_transaction_time"),
            F.sum("rows").alias("total_transactions"),
            total().alias("total_amount"),
        )
    )
    metrics = {
        "recency_score": F.unix_micros("last_transaction_time"),
        "frequency_score": F.col("total_transactions"),
        "volume_score": F.col("total_amount"),
    }
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    values = per_customer.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    boundaries = {
        row.score: row
        for row in exact_percentiles(values, ["score"], "value", quintiles).collect()
    }

    def compute_score(name: str) -> Column:
        thresholds = (
            [boundaries[name][quintile] for quintile in quintiles] if boundaries else []
        )
        return reduce(
            add,
            ((metrics[name] > threshold).cast("int") for threshold in thresholds),
            F.lit(1),
        )

    return per_customer.withColumns({name: compute_score(name) for name in metrics})


def run_top_customers(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Compute the top ten customers and overwrite the output table."""
    tables = Tables(spark, inputs)
    result = top_customers(tables.transactions, tables.accounts, tables.customers)
    return publish(result, TOP_CUSTOMERS_TABLE, output)


def run_top_customers_by_segment_month(
    spark: SparkSession, inputs: Inputs
) -> DataFrame:
    """Rank the top ten customers per segment and month."""
    tables = Tables(spark, inputs)
    return rank_top_customers_by_segment_month(
        tables.transactions, tables.accounts, tables.customers
    )


def run_customer_value_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every active customer on recency, frequency and volume."""
    tables = Tables(spark, inputs)
    return compute_customer_value_scores(tables.transactions, tables.accounts)
