"""Paths, connections and limits for a deployment, resolved from its settings file."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.fraud.limits import FraudLimits
from ledgerloom.ingest.export import OPERATIONAL_TABLE, operational_rows
from ledgerloom.plans.consumer import Consumer
from ledgerloom.schema import ALERT_MARK
from ledgerloom.sources.files import Folder
from ledgerloom.sources.stores import FolderStore, JdbcStore, Store
from ledgerloom.sources.tables import INPUT_SCHEMAS, Tables
from ledgerloom.sources.topics import KafkaTopic, ParquetTopic, TextTopic, Topic
from ledgerloom.streaming.chat import ChatService, FolderTransport, HttpTransport

_FILE_TOPICS = {"parquet": ParquetTopic, "text": TextTopic}


class SettingsError(ValueError):
    """Raised when a setting that the command requires is missing or invalid."""


@dataclass(frozen=True)
class Deployment:
    """Builds the parts of the pipeline from settings; `settings.example.toml` describes them all."""

    spark: SparkSession
    settings: Mapping[str, Any] = field(repr=False)

    def inputs(self) -> dict[str, str]:
        """Return the path of each input table. The landed table defaults to the consumer's unless set explicitly."""
        overrides = dict(self.settings.get("inputs", {}))
        folder = overrides.pop("folder", None)
        paths = (
            {name: Tables(self.spark, folder).path(name) for name in INPUT_SCHEMAS}
            if folder
            else {}
        )
        if "consumer" in self.settings:
            paths["landed_transactions"] = Consumer(
                self._folder("consumer")
            ).landing.table.path
        return paths | overrides

    def operational_rows(self) -> DataFrame:
        """Read the operational transaction table from the source database if configured, otherwise from the inputs."""
        if "source" not in self.settings:
            return operational_rows(self.spark, self.inputs())
        table = self.settings["source"].get("table", OPERATIONAL_TABLE)
        return operational_rows(self.spark, self._database("source"), table)

    def topic(self) -> Topic:
        """Return the topic that the export writes to and the consumer reads from."""
        kind = self._required("topic", "kind")
        section = self.settings["topic"]
        if kind == "kafka":
            name = self._required("topic", "name")
            connection = self._required("topic", "connection")
            return KafkaTopic(
                self.spark, name, connection, section.get("messages_per_trigger")
            )
        if kind not in _FILE_TOPICS:
            raise SettingsError(
                f"topic.kind must be kafka, parquet or text, not {kind!r}"
            )
        return _FILE_TOPICS[kind](
            self._folder("topic"), section.get("bytes_per_trigger")
        )

    def limits(self) -> FraudLimits:
        """Return the fraud limits, using defaults for any that are not configured."""
        overrides = dict(self.settings.get("limits", {}))
        if "amount" in overrides:
            overrides["amount"] = Decimal(str(overrides["amount"]))
        for duration_key in ("cooldown", "mark_lifetime"):
            if f"{duration_key}_hours" in overrides:
                overrides[duration_key] = timedelta(
                    hours=overrides.pop(f"{duration_key}_hours")
                )
        return FraudLimits(**overrides)

    def consumer(self) -> Consumer:
        """Build the consumer, with alert delivery enabled if a chat service is configured."""
        folder = self._folder("consumer")
        marks_path = self.settings["consumer"].get("initial_marks")
        initial_marks = (
            Folder(self.spark, marks_path).read(ALERT_MARK) if marks_path else None
        )
        return Consumer(
            folder,
            initial_marks,
            self.limits(),
            self._chat() if "chat" in self.settings else None,
        )

    def results(self) -> Store:
        """Return the store for result tables: a database if configured, otherwise a folder."""
        if "jdbc" in self.settings.get("results", {}):
            return self._database("results")
        return FolderStore(self._folder("results"))

    def _chat(self) -> ChatService:
        options = {
            key: value
            for key, value in self.settings["chat"].items()
            if key != "chat_id"
        }
        transport = (
            HttpTransport(**options)
            if "url" in options
            else FolderTransport(self._folder("chat"))
        )
        return ChatService(transport, self._required("chat", "chat_id"))

    def _database(self, section: str) -> JdbcStore:
        return JdbcStore(self.spark, self._required(section, "jdbc"))

    def _folder(self, section: str) -> Folder:
        return Folder(self.spark, self._required(section, "folder"))

    def _required(self, section: str, key: str) -> Any:
        if key not in self.settings.get(section, {}):
            raise SettingsError(f"the settings lack {section}.{key}")
        return self.settings[section][key]
