"""Live dashboard tables: hourly totals per segment, the customer leaderboard and heavy-hitter receivers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.clock import HOUR, period_start
from ledgerloom.functions.money import coalesce_zero, total
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.insights.owners import with_segment
from ledgerloom.insights.rankings import compute_customer_totals, leaderboard
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.schema import RECEIVER, SENDER
from ledgerloom.sources.batch_tables import SEED_BATCH_ID, KeyedTable, SnapshotTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import cached, folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

_CUSTOMER_TOTALS_SCHEMA = "total_amount decimal(20,2), streamed_amount decimal(20,2)"


class SegmentHourlyTotals(StreamJob):
    """Maintains the transaction count, total amount and maximum amount per hour and customer segment.

    Each batch is pre-aggregated by sender before the lookup joins, which reduces a hot sender to one row per hour.
    """

    def __init__(self, folder: Folder, accounts: DataFrame, customers: DataFrame):
        super().__init__(folder)
        self._lookups = accounts, customers
        self.table = KeyedTable(
            folder / "hours",
            "hour_start timestamp, customer_segment string, transaction_count long, "
            "total_amount decimal(20,2), max_amount decimal(10,2)",
            ["hour_start", "customer_segment"],
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        transactions = parse_valid_transactions(topic.stream()).select(
            SENDER,
            period_start("timestamp", HOUR).alias("hour_start"),
            F.lit(1).alias("transaction_count"),
            F.col("amount").alias("total_amount"),
            F.col("amount").alias("max_amount"),
        )
        return [self._per_batch(transactions, self._add)]

    def result(self) -> DataFrame:
        return self.table.read()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        aggs = [
            F.sum("transaction_count").alias("transaction_count"),
            total("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
        ]
        per_sender = batch.groupBy(SENDER, "hour_start").agg(*aggs)
        with cached(
            with_segment(per_sender, *self._lookups).groupBy(self.table.keys).agg(*aggs)
        ) as hourly_totals:
            stored = self.table.matching(hourly_totals, before=batch_id)
            self.table.upsert(
                hourly_totals.unionByName(stored).groupBy(self.table.keys).agg(*aggs),
                batch_id,
            )


class TopCustomers(StreamJob):
    """Updates the leaderboard incrementally between daily runs, seeded with the landed totals.

    Unless a top customer's total decreases, only customers in the batch can enter the leaderboard. All totals
    are re-ranked only after such a decrease.
    """

    def __init__(
        self,
        folder: Folder,
        landed: DataFrame,
        accounts: DataFrame,
        customers: DataFrame,
        size: int = 10,
    ):
        super().__init__(folder)
        self._landed = landed
        self._accounts = accounts
        self._customers = customers
        self._size = size
        self.totals = KeyedTable(
            folder / "totals",
            f"customer_id long, {_CUSTOMER_TOTALS_SCHEMA}",
            ["customer_id"],
        )
        self.board = SnapshotTable(
            folder / "board",
            f"customer_id long, full_name string, {_CUSTOMER_TOTALS_SCHEMA}, rank int",
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        if not self.board.batches():
            landed_totals = compute_customer_totals(self._landed, self._accounts)
            self.totals.upsert(
                landed_totals.withColumn("streamed_amount", coalesce_zero(F.lit(0))),
                SEED_BATCH_ID,
            )
            self.board.replace(
                leaderboard(self.totals.read(), self._customers, self._size),
                SEED_BATCH_ID,
            )
        transactions = parse_valid_transactions(topic.stream()).select(
            SENDER, "timestamp", "amount"
        )
        return [self._per_batch(transactions, self._add)]

    def result(self) -> DataFrame:
        return self.board.read()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        with cached(compute_customer_totals(batch, self._accounts)) as deltas:
            updated = (
                deltas.withColumn("streamed_amount", F.col("total_amount"))
                .unionByName(self.totals.matching(deltas, before=batch_id))
                .groupBy("customer_id")
                .agg(
                    *(
                        total(name).alias(name)
                        for name in ("total_amount", "streamed_amount")
                    )
                )
            )
            self.totals.upsert(updated, batch_id)
            leaders = self.board.read(before=batch_id).select("customer_id")
            negative_deltas = deltas.filter(F.col("total_amount") < 0)
            if join_null_safe(
                negative_deltas, leaders, ["customer_id"], "left_semi"
            ).isEmpty():
                candidates = self.totals.matching(
                    leaders.union(deltas.select("customer_id"))
                )
            else:
                candidates = self.totals.read()
            self.board.replace(
                leaderboard(candidates, self._customers, self._size), batch_id
            )


class HeavyHitterReceivers(StreamJob):
    """Finds the receivers of at least `min_share` of all messages, using one fixed-size sketch as its only state.

    The sketch is a mergeable Misra-Gries summary. It never undercounts, and overcounts by less than a tenth of
    `min_share`, so there are no false negatives and no receiver far below the threshold is reported.
    """

    def __init__(self, folder: Folder, min_share: float = 0.01):
        super().__init__(folder)
        self._share = min_share
        self.table = SnapshotTable(
            folder / "receivers",
            f"{RECEIVER} string, approx_count long, total_messages long",
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        top_k, max_items_tracked = (
            F.lit(math.ceil(factor / self._share)) for factor in (2, 30)
        )
        heavy_hitters = (
            parse_valid_transactions(topic.stream())
            .filter(F.col(RECEIVER).isNotNull())
            .agg(
                F.call_function(
                    "approx_top_k", F.col(RECEIVER), top_k, max_items_tracked
                ).alias("largest"),
                F.count("*").alias("total_messages"),
            )
            .select(
                F.inline("largest").alias(RECEIVER, "approx_count"), "total_messages"
            )
            .filter(F.col("approx_count") / F.col("total_messages") >= self._share)
        )
        return [
            self._per_unwritten_batch(
                heavy_hitters, self.table, self.table.replace
            ).outputMode("complete")
        ]

    def result(self) -> DataFrame:
        return self.table.read()


def run_stream_segment_hourly_totals(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages into hourly totals per customer segment."""
    tables = Tables(spark, inputs)
    job = SegmentHourlyTotals(
        folder_or_scratch(spark, output, "hours"), tables.accounts, tables.customers
    )
    return replay(job, tables)


def run_stream_top_customers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Seed the top-ten leaderboard from the landed totals, then update it by streaming the stored messages."""
    tables = Tables(spark, inputs)
    folder = folder_or_scratch(spark, output, "leaderboard")
    return replay(
        TopCustomers(folder, tables.transactions, tables.accounts, tables.customers),
        tables,
    )


def run_stream_heavy_receivers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages and report the receivers of at least 1% of them."""
    return replay(
        HeavyHitterReceivers(folder_or_scratch(spark, output, "receivers")),
        Tables(spark, inputs),
    )
