"""Streaming ingestion to Parquet: plain append, with a quarantine for rejects, or deduplicated by transaction ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.ingest.parse import get_rejected_messages, parse_valid_transactions
from ledgerloom.schema import ARRIVAL_ORDER, LANDED, REJECT
from ledgerloom.sources.batch_tables import AppendTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob, parquet_writer, with_reusable_exchange
from ledgerloom.streaming.replay import replay

_START_MARKER = "start"


class Landing(StreamJob):
    """Appends every valid message, exactly once, to a Parquet table partitioned by date.

    The table and its checkpoint share a numbered generation folder. A reset starts the next generation,
    which swaps both atomically and deletes nothing.
    """

    @property
    def generation(self) -> int:
        """The number of resets so far."""
        return max(self.folder.numbered("generation", holding=_START_MARKER), default=0)

    @property
    def table(self) -> Folder:
        """The landed table that batch jobs should read."""
        return self._current / "data"

    def reset(self, topic: Topic) -> None:
        """Restart from the topic's latest position with an empty table. Stop the job first."""
        (self.folder / f"generation={self.generation + 1}").write_note(
            _START_MARKER, topic.newest()
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        start = self._current.read_note(_START_MARKER) if self.generation else None
        transactions = parse_valid_transactions(topic.stream(after=start)).hint(
            "rebalance", "transaction_date"
        )
        return [
            parquet_writer(transactions, self._current).partitionBy("transaction_date")
        ]

    def result(self) -> DataFrame:
        return self.table.create().read(LANDED)

    @property
    def _current(self) -> Folder:
        return self.folder / f"generation={self.generation}"


class QuarantinedLanding(StreamJob):
    """Lands valid messages and quarantines invalid ones, with their rejection reason, for repair."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.landing = Landing(folder / "landing")

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        quarantine_writer = parquet_writer(
            get_rejected_messages(topic.stream()), self.folder / "quarantine"
        )
        return [*self.landing.writers(topic), quarantine_writer]

    def result(self) -> DataFrame:
        return (self.folder / "quarantine" / "data").create().read(REJECT)


class DeduplicatedLanding(StreamJob):
    """Lands only the first valid message per transaction ID, no matter how late a duplicate arrives.

    `dropDuplicates` would keep an arbitrary one of a batch's duplicates and shuffle them all to one task. Instead,
    the state store counts messages per ID, and an ID is new when the current batch contains all of its messages.
    Deduplication never reads the target table.
    """

    needs_arrival_order = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = AppendTable(folder / "data", LANDED, by_date="transaction_date")

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        df = with_reusable_exchange(
            parse_valid_transactions(topic.stream(), keep=ARRIVAL_ORDER)
        )
        duplicates = (
            df.groupBy("transaction_id")
            .agg(F.count("*").alias("times_seen"))
            .filter(F.col("times_seen") > 1)
        )
        with_counts = duplicates.unionByName(df, allowMissingColumns=True)
        return [self._per_unwritten_batch(with_counts, self.table, self._land)]

    def result(self) -> DataFrame:
        return self.table.read()

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        arrival_key = F.when(F.col("times_seen").isNull(), F.struct(ARRIVAL_ORDER))
        per_id = batch.groupBy("transaction_id").agg(
            F.min_by(F.struct(LANDED.names), arrival_key).alias("first"),
            (F.count("arrived_at") == F.coalesce(F.max("times_seen"), F.lit(1))).alias(
                "is_new"
            ),
        )
        self.table.append(per_id.filter("is_new").select("first.*"), batch_id)


def run_stream_land_valid(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages into a landed table."""
    return replay(
        Landing(folder_or_scratch(spark, output, "landing")), Tables(spark, inputs)
    )


def run_stream_quarantine_rejects(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages into a landed table and a quarantine, and return the quarantined messages."""
    job = QuarantinedLanding(folder_or_scratch(spark, output, "quarantine"))
    return replay(job, Tables(spark, inputs))


def run_stream_land_deduplicated(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages into a table deduplicated by transaction ID."""
    job = DeduplicatedLanding(folder_or_scratch(spark, output, "deduplicated"))
    return replay(job, Tables(spark, inputs))
