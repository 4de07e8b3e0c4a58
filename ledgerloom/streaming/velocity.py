"""Streaming velocity checks: bursts that exceed a transaction count or amount limit in a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.fraud.limits import FraudLimits
from ledgerloom.functions.money import total
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.schema import SENDER
from ledgerloom.sources.batch_tables import KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

HOURLY_LIMITS = FraudLimits(count=5)

_BURST_SCHEMA = (
    "sender_account_id string, window_start timestamp, window_end timestamp, "
    "transaction_count long, total_amount decimal(20,2)"
)


class SlidingVelocity(StreamJob):
    """Maintains the one-hour windows, sliding every 15 minutes, in which an account exceeds a limit.

    There is no watermark: late messages always count, so window state is never evicted.
    """

    def __init__(self, folder: Folder, limits: FraudLimits = HOURLY_LIMITS):
        super().__init__(folder)
        self.limits = limits
        self.table = KeyedTable(
            folder / "bursts", _BURST_SCHEMA, [SENDER, "window_start"]
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        # Refunds can bring a window back under the limit, so emit every window that may ever have exceeded it.
        windows = (
            parse_valid_transactions(topic.stream())
            .groupBy(SENDER, F.window("timestamp", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("transaction_count"),
                total().alias("total_amount"),
                F.sum(F.greatest("amount", F.lit(0))).alias("positive_amount"),
            )
            .filter(
                self.limits.passed_by(
                    F.col("transaction_count"), F.col("positive_amount")
                )
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return [
            self._per_unwritten_batch(
                windows.select(self.table.schema.names), self.table, self._store
            )
        ]

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, windows: DataFrame, batch_id: int) -> None:
        is_burst = self.limits.passed_by(
            F.col("transaction_count"), F.col("total_amount")
        )
        self.table.upsert(windows, batch_id, delete_if=~is_burst)


def run_stream_sliding_velocity(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages and flag bursts within a one-hour sliding window."""
    return replay(
        SlidingVelocity(folder_or_scratch(spark, output, "velocity")),
        Tables(spark, inputs),
    )
