"""Streaming consumer that runs landing and fraud detection in parallel on one topic."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.fraud.daily import DAILY_AMOUNT, DAILY_COUNT
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.money import coalesce_zero, total
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.chat import ChatService
from ledgerloom.streaming.delivery import LiveAlerts
from ledgerloom.streaming.detection import FraudAlerts
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.landing import Landing
from ledgerloom.streaming.replay import feed_in_order

RESET_AT = datetime(2024, 4, 1, tzinfo=UTC)


class Consumer(StreamJob):
    """Two independently checkpointed queries: `landing`, and `detection`, which writes activity, status and alerts.

    If a `chat` service is given, alerts use wall-clock time and are delivered to it.
    """

    needs_arrival_order = True

    def __init__(
        self,
        folder: Folder,
        initial_alert_state: DataFrame | None = None,
        limits: FraudLimits = DEFAULT_LIMITS,
        chat: ChatService | None = None,
    ):
        super().__init__(folder)
        self.landing = Landing(folder / "landing")
        detection_args = folder / "detection", initial_alert_state, limits
        self.detection = (
            LiveAlerts(*detection_args, chat) if chat else FraudAlerts(*detection_args)
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        return [*self.landing.writers(topic), *self.detection.writers(topic)]

    def finish(self) -> None:
        self.detection.finish()

    def result(self) -> DataFrame:
        """Return counts and totals for the four outputs by transaction date."""
        detection = self.detection
        outputs = [
            self.landing.result(),
            detection.activity.read(),
            detection.status.read(),
            detection.alerts.read(),
        ]
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outputs
            )
            .groupBy("transaction_date")
            .agg(
                F.count("transaction_id").alias("landed_rows"),
                coalesce_zero(total()).alias("landed_amount"),
                F.count(DAILY_COUNT).alias("account_days"),
                F.zeroifnull(F.sum(DAILY_COUNT)).alias("counted_rows"),
                coalesce_zero(total(DAILY_AMOUNT)).alias("counted_amount"),
                F.count_if("is_fraud").alias("flagged_days"),
                F.count("detected_at").alias("detections"),
                F.count("alerted_at").alias("alerts"),
            )
        )


def run_stream_consumer(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replay the stored messages through the consumer, restarting it once midway, and summarize its outputs."""
    tables = Tables(spark, inputs)
    consumer = Consumer(
        folder_or_scratch(spark, output, "consumer"), tables.alert_marks, limits
    )
    feed_in_order(consumer, tables.messages, runs=2)
    return consumer.result().drop("counted_amount")


def run_stream_landing_reset(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    reset_at: datetime = RESET_AT,
) -> DataFrame:
    """Replay the stored messages, resetting landing at `reset_at` while preserving the fraud totals."""
    messages_df = Tables(spark, inputs).messages
    is_before_reset = F.col("arrived_at") < reset_at
    consumer = Consumer(folder_or_scratch(spark, output, "reset"))
    if not consumer.landing.generation:
        consumer.landing.reset(
            feed_in_order(consumer, messages_df.filter(is_before_reset))
        )
    feed_in_order(consumer, messages_df.filter(~is_before_reset))
    return consumer.result().select(
        "transaction_date",
        "counted_rows",
        "counted_amount",
        "landed_rows",
        "landed_amount",
    )
