"""Real-time alert delivery to a chat service, based on processing time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.schema import ACCOUNT_DAY
from ledgerloom.sources.batch_tables import KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.chat import QUEUED, SENT, ChatService, FolderTransport
from ledgerloom.streaming.detection import ALERT_SCHEMA, FraudAlerts
from ledgerloom.streaming.replay import replay


class LiveAlerts(FraudAlerts):
    """Uses processing time for detections and the cooldown, and delivers every alert at least once.

    Processing time is the batch's start time, which Spark checkpoints, so a retried batch raises the same alerts.
    Alerts are persisted before they are sent. Any not yet `sent` are attempted at the start of a run, after each
    batch and at the end, with no retry limit. Without a `chat` service they stay `queued` for a run that has one.
    """

    def __init__(
        self,
        folder: Folder,
        initial_marks: DataFrame | None = None,
        limits: FraudLimits = DEFAULT_LIMITS,
        chat: ChatService | None = None,
    ):
        super().__init__(folder, initial_marks, limits)
        self._chat = chat
        self.deliveries = KeyedTable(
            folder / "deliveries",
            f"{ALERT_SCHEMA}, status string, attempts int",
            ACCOUNT_DAY,
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        self._drain(
            self.alerts.read().join(self.deliveries.read(), ACCOUNT_DAY, "left_anti")
        )
        return super().writers(topic)

    def finish(self) -> None:
        self._drain()

    def result(self) -> DataFrame:
        return self.deliveries.read()

    def _clock(self) -> Column:
        return F.current_timestamp()

    def _detect(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Run detection, then deliver and return the batch's alerts."""
        alerts = super()._detect(batch, batch_id)
        self._drain(alerts)
        return alerts

    def _drain(self, alerts: DataFrame | None = None) -> None:
        """Attempt to deliver the new `alerts` and all pending ones.

        The previous drain's receipts include every pending alert, so older batches are not read.
        """
        last_batch_id = max(self.deliveries.batches(), default=-1)
        receipts = self.deliveries.changes(last_batch_id)
        pending = receipts.filter(F.col("status") != SENT)
        if alerts is not None:
            new_alerts = alerts.join(receipts, ACCOUNT_DAY, "left_anti")
            pending = pending.unionByName(
                new_alerts.withColumns({"status": F.lit(QUEUED), "attempts": F.lit(0)})
            )
        if not pending.isEmpty():
            self.deliveries.upsert(
                self._chat.send(pending) if self._chat else pending, last_batch_id + 1
            )


def run_live_alert_delivery(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    chat: ChatService | None = None,
) -> DataFrame:
    """Stream the stored messages, alert using processing time, and return each alert with its delivery status.

    Unless a `chat` service is given, the alerts are written to the `outbox` folder under `output`.
    """
    tables = Tables(spark, inputs)
    folder = folder_or_scratch(spark, output, "delivery")
    chat = chat or ChatService(FolderTransport(folder / "outbox"))
    return replay(LiveAlerts(folder, tables.alert_marks, chat=chat), tables)
