"""Streaming fraud detection: the first limit breach of each account-day, and alerts subject to a cooldown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom.fraud.alerts import apply_alert_cooldown
from ledgerloom.fraud.daily import (
    DAILY_AMOUNT,
    DAILY_COUNT,
    daily_activity_flags,
    find_first_crossings,
)
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.barrier import pushdown_barrier
from ledgerloom.functions.clock import shift_timestamp
from ledgerloom.ingest.parse import is_valid, parse_messages
from ledgerloom.operators.dates import distinct_dates, on_dates
from ledgerloom.schema import ACCOUNT_DAY, ALERT_MARK, ARRIVAL_ORDER, SENDER
from ledgerloom.sources.batch_tables import (
    SEED_BATCH_ID,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.activity import DailyActivity
from ledgerloom.streaming.job import with_reusable_exchange
from ledgerloom.streaming.replay import replay

_LIMIT_BREACH_SCHEMA = "sender_account_id string, transaction_date date, daily_count long, daily_amount decimal(20,2)"
_STATUS_SCHEMA = f"{_LIMIT_BREACH_SCHEMA}, detected_at timestamp, arrived_at timestamp, topic_partition long, topic_offset long"
ALERT_SCHEMA = f"{_LIMIT_BREACH_SCHEMA}, alerted_at timestamp, message string"


class FraudStatus(DailyActivity):
    """Extends `DailyActivity` to record, once per account-day, the message that first breached a limit.

    Each batch contains its messages and the state store's updated totals for the affected days. Subtracting the
    messages from those totals gives each day's prior totals, to which the messages are then added in arrival
    order. The result is therefore independent of batch size, and the cost doesn't grow with the history.
    """

    needs_arrival_order = True

    def __init__(self, folder: Folder, limits: FraudLimits = DEFAULT_LIMITS):
        super().__init__(folder, limits)
        self.status = KeyedTable(folder / "status", _STATUS_SCHEMA, ACCOUNT_DAY)

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        projected = parse_messages(topic.stream()).select(
            *ARRIVAL_ORDER, *ACCOUNT_DAY, "timestamp", "amount", "reason"
        )
        parsed = with_reusable_exchange(projected).withColumn(
            "reason", pushdown_barrier(F.col("reason"))
        )
        totals = daily_activity_flags(parsed.filter(is_valid()), self.limits)
        messages = parsed.drop("timestamp").withColumn("seen_at", self._clock())
        return [
            self._per_cached_batch(
                totals.unionByName(messages, allowMissingColumns=True), self._detect
            )
        ]

    def result(self) -> DataFrame:
        return self.status.read().drop(*ARRIVAL_ORDER)

    def _clock(self) -> Column:
        """Return the timestamp used as a message's `seen_at`."""
        return F.col("arrived_at")

    def _detect(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's totals and detections, and return the detections."""
        is_total = F.col("seen_at").isNull()
        self.activity.upsert(batch.filter(is_total), batch_id)
        within_limits = (
            batch.filter(is_total | is_valid())
            .groupBy(ACCOUNT_DAY)
            .agg(
                (F.max(DAILY_COUNT) - F.count("amount")).alias("earlier_count"),
                (F.max(DAILY_AMOUNT) - F.sum("amount")).alias("earlier_amount"),
            )
            .filter(
                ~self.limits.passed_by(F.col("earlier_count"), F.col("earlier_amount"))
            )
        )
        messages = batch.filter(~is_total & is_valid()).select(
            *ARRIVAL_ORDER, *ACCOUNT_DAY, "amount", "seen_at"
        )
        breaches = find_first_crossings(
            messages, ARRIVAL_ORDER, self.limits, self._absent(within_limits, batch_id)
        )
        self.status.upsert(
            breaches.withColumnRenamed("seen_at", "detected_at"), batch_id
        )
        return self.status.changes(batch_id)

    def _absent(self, account_days: DataFrame, batch_id: int) -> DataFrame:
        """Return the `account_days` that are not in the status table.

        All were within the limits before this batch, so one can be in the table only if it exceeded the amount
        limit and dropped back. That takes two messages, which a count limit below 2 rules out, so the table read
        is skipped in that case.
        """
        if self.limits.count < 2:
            return account_days
        candidates = account_days.filter(F.col("earlier_count") >= 2)

        def filter_to_candidates(stored: DataFrame) -> DataFrame:
            return stored.filter(on_dates(distinct_dates(candidates))).join(
                candidates, ACCOUNT_DAY, "left_semi"
            )

        return account_days.join(
            self.status.read(batch_id, filter_to_candidates), ACCOUNT_DAY, "left_anti"
        )


class FraudAlerts(FraudStatus):
    """Extends `FraudStatus` to raise at most one alert per account and cooldown period.

    Cooldowns resume from the `initial_marks` of an earlier run. The `marks` table retains each account's last alert
    only until it expires, so it stays small.
    """

    def __init__(
        self,
        folder: Folder,
        initial_marks: DataFrame | None = None,
        limits: FraudLimits = DEFAULT_LIMITS,
    ):
        super().__init__(folder, limits)
        self._initial_marks = initial_marks
        self.alerts = AppendTable(folder / "alerts", ALERT_SCHEMA)
        self.marks = SnapshotTable(
            folder / "marks", StructType([*ALERT_MARK]).add("expires_at", "timestamp")
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        if self._initial_marks is not None and not self.marks.batches():
            self.marks.replace(self._with_expiry(self._initial_marks), SEED_BATCH_ID)
        return super().writers(topic)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _detect(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Run detection, store the batch's alerts and the updated cooldown marks, and return the alerts."""
        detections = super()._detect(batch, batch_id)
        marks = self.marks.read(before=batch_id).select(ALERT_MARK.names)
        alerts = self.alerts.append(
            apply_alert_cooldown(detections, self.limits, marks, ARRIVAL_ORDER),
            batch_id,
        )
        latest_marks = (
            marks.union(alerts.select(SENDER, "alerted_at"))
            .groupBy("account_id")
            .agg(F.max("last_alert_at").alias("last_alert_at"))
        )
        now = batch.agg(F.max("seen_at")).scalar()
        has_expired = (F.col("expires_at") <= now).eqNullSafe(True)
        self.marks.replace(
            self._with_expiry(latest_marks).filter(~has_expired), batch_id
        )
        return alerts

    def _with_expiry(self, marks: DataFrame) -> DataFrame:
        return marks.withColumn(
            "expires_at", shift_timestamp("last_alert_at", self.limits.mark_lifetime)
        )


def run_stream_fraud_status(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stream the stored messages and record when each account-day first exceeded a limit."""
    return replay(
        FraudStatus(folder_or_scratch(spark, output, "status"), limits),
        Tables(spark, inputs),
    )


def run_stream_fraud_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stream the stored messages and raise alerts, resuming from the stored cooldown marks."""
    tables = Tables(spark, inputs)
    return replay(
        FraudAlerts(
            folder_or_scratch(spark, output, "alerts"), tables.alert_marks, limits
        ),
        tables,
    )


def run_stream_alert_marks_expiry(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stream the stored messages through the alerting job, and return the unexpired cooldown marks."""
    tables = Tables(spark, inputs)
    job = FraudAlerts(
        folder_or_scratch(spark, output, "marks"), tables.alert_marks, limits
    )
    replay(job, tables)
    return job.marks.read()
