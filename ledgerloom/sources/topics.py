"""Message topics backed by Kafka, Parquet files or a directory of JSON Lines files.

Each is read as a stream of messages: a `payload` with its partition, offset and arrival time.
"""

import json
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.schema import ARRIVAL_ORDER, MESSAGE, POSITION
from ledgerloom.sources.files import Folder

_LINES_PER_FILE = 100_000


class Topic(Protocol):
    """A message source and sink."""

    def send(self, messages: DataFrame) -> None:
        """Append messages to the topic."""

    def stream(self, after: str | None = None) -> DataFrame:
        """Read the messages as a stream, optionally starting after a bookmark returned by `newest`."""

    def newest(self) -> str:
        """Return a bookmark for the current end of the topic."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `connection` holds the connector's options, such as `kafka.bootstrap.servers`.

    Unless those say otherwise, a query without a checkpoint starts at the newest offsets, and offsets that
    the brokers have dropped are skipped.
    """

    spark: SparkSession
    name: str
    connection: Mapping[str, str] = field(repr=False)
    messages_per_trigger: int | None = None

    def read_options(self, after: str | None = None) -> dict[str, str]:
        """Return the Kafka source options used by `stream`."""
        options = {
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **self.connection,
        }
        extras = {
            "subscribe": self.name,
            "startingOffsets": after,
            "maxOffsetsPerTrigger": self.messages_per_trigger,
        }
        return options | {key: str(value) for key, value in extras.items() if value}

    def send(self, messages: DataFrame) -> None:
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**self.connection).option(
            "topic", self.name
        ).save()

    def stream(self, after: str | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options(after))
        )

    def newest(self) -> str:
        """Return "latest", which the connector resolves to offsets at query start and stores in the checkpoint."""
        return "latest"


@dataclass(frozen=True)
class _FileTopic(ABC):
    """A file-backed topic. Files are processed oldest first, at least one per trigger."""

    folder: Folder
    bytes_per_trigger: int | None = None
    files_per_trigger: int | None = None

    def read(self) -> DataFrame:
        """Read all current messages as a batch DataFrame."""
        return self._load(self.folder.spark.read, self.folder.create().path)

    def stream(self, after: str | None = None) -> DataFrame:
        reader = self.folder.spark.readStream
        path = self.folder.create().path
        if self.bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_trigger)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        # The streaming file source rejects a path to a single file, so use a glob that matches only that file.
        messages = self._load(
            reader, f"{path[:-1]}[{path[-1]}]" if self.folder.is_file() else path
        )
        bookmark = json.loads(after or "null")
        if bookmark is None:
            return messages
        recent_df = messages.filter(
            F.col("arrived_at") >= F.timestamp_micros(F.lit(bookmark[0]))
        )
        return recent_df.filter(
            _arrival_sort_key() > F.lit(bookmark).cast("array<long>")
        )

    def newest(self) -> str:
        return json.dumps(self.read().agg(F.max(_arrival_sort_key())).first()[0])

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Load the files at `path` as messages."""


class ParquetTopic(_FileTopic):
    """Messages stored in Parquet with their partitions, offsets and arrival times."""

    def send(self, messages: DataFrame) -> None:
        messages.select(MESSAGE.names).write.parquet(self.folder.path, mode="append")

    def send_in_order(self, messages: DataFrame, files: int) -> None:
        """Append messages so that they are consumed in arrival order, regardless of the number of files per trigger.

        The files are range-partitioned by arrival order, written to a hidden staging directory and moved in,
        oldest first.
        """
        staging_dir = (self.folder / "_unsent").claim_next("write")
        staging_dir.write(
            messages.select(MESSAGE.names)
            .repartitionByRange(files, *ARRIVAL_ORDER)
            .write
        )
        for file in staging_dir.data_files():
            # Spark orders files by modification time, which has millisecond resolution.
            time.sleep(0.001)
            file.touch()
            file.move_to(self.folder / file.name)
        staging_dir.remove()

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.schema(MESSAGE).parquet(path)


class TextTopic(_FileTopic):
    """A directory of text files with one payload per line.

    Each file is a topic partition, with line numbers as offsets and the file's modification time as the arrival
    time. A task reads the whole file to number its lines, so each file must fit in task memory. Files written by
    this class have at most 100,000 lines.
    """

    def send(self, messages: DataFrame) -> None:
        self.writer(messages).mode("append").text(self.folder.path)

    def writer(self, messages: DataFrame) -> DataFrameWriter:
        """Return a writer for the message payloads that caps the number of lines per file."""
        return messages.select("payload").write.option(
            "maxRecordsPerFile", _LINES_PER_FILE
        )

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        lines = F.regexp_extract_all(
            "value", F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)")
        )
        messages = reader.text(path, wholetext=True).select(
            F.xxhash64("_metadata.file_name").alias("topic_partition"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.posexplode(lines).alias("topic_offset", "payload"),
        )
        return messages.select(MESSAGE.names)


def _arrival_sort_key() -> Column:
    return F.array(F.unix_micros("arrived_at"), *POSITION)
