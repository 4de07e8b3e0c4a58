"""Alert delivery to a chat service, over HTTP or through an outbox directory consumed by a relay."""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import ACCOUNT_DAY
from ledgerloom.sources.files import Folder

SENT, FAILED, QUEUED = "sent", "failed", "queued"


class Transport(Protocol):
    """An interface for delivering requests to the chat service."""

    def deliver(self, requests_df: DataFrame) -> DataFrame:
        """Deliver each row's `chat_id` and `text` with its idempotency `key`, and add a `status` column."""


def post_json(url: str, body: dict[str, str], key: str) -> None:
    """POST `body` as JSON, with an idempotency key so that the service can deduplicate requests."""
    headers = {"Content-Type": "application/json", "Idempotency-Key": key}
    urllib.request.urlopen(
        urllib.request.Request(url, json.dumps(body).encode(), headers), timeout=10
    ).close()


@dataclass(frozen=True)
class HttpTransport:
    """Posts `{"chat_id": ..., "text": ...}` to an endpoint. The URL may contain a token and is never persisted.

    `connections` tasks post in parallel, each sleeping `pause_seconds` after a message. As a circuit breaker, a task
    leaves its remaining requests queued after `patience` consecutive failures, so an outage doesn't block the stream.
    """

    url: str = field(repr=False)
    connections: int = 4
    pause_seconds: float = 0.0
    patience: int = 5
    post: Callable[[str, dict[str, str], str], None] = post_json

    def deliver(self, requests_df: DataFrame) -> DataFrame:
        """Return a DataFrame that posts the requests from the executors when evaluated, fewest `attempts` first."""

        @F.pandas_udf("string")
        def send_requests(
            batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
        ) -> Iterator[pd.Series]:
            consecutive_failures = 0
            for batch in batches:
                statuses = []
                for request in zip(*batch, strict=True):
                    statuses.append(
                        self._attempt(*request)
                        if consecutive_failures < self.patience
                        else QUEUED
                    )
                    consecutive_failures = (
                        0 if statuses[-1] == SENT else consecutive_failures + 1
                    )
                yield pd.Series(statuses, dtype=object)

        partitioned_df = requests_df.repartition(
            self.connections, "key"
        ).sortWithinPartitions("attempts")
        return partitioned_df.withColumn(
            "status", send_requests.asNondeterministic()("chat_id", "text", "key")
        )

    def _attempt(self, chat_id: str, text: str, key: str) -> str:
        try:
            self.post(self.url, {"chat_id": chat_id, "text": text}, key)
        except (OSError, HTTPException):
            return FAILED
        finally:
            time.sleep(self.pause_seconds)
        return SENT


@dataclass(frozen=True)
class FolderTransport:
    """Appends requests as JSON Lines to a shared directory read by a relay, for clusters without network egress."""

    folder: Folder

    def deliver(self, requests_df: DataFrame) -> DataFrame:
        requests_df.select("key", "chat_id", "text").hint("rebalance").write.json(
            self.folder.path, mode="append"
        )
        return requests_df.withColumn("status", F.lit(SENT))


@dataclass(frozen=True)
class ChatService:
    """Sends alerts to a single chat through a transport."""

    transport: Transport
    chat_id: str = "fraud-alerts"

    def send(self, alerts_df: DataFrame) -> DataFrame:
        """Send each alert's `message`, set its `status` and increment `attempts` unless it stays queued.

        Evaluate the result only once, since recomputing it may resend the alerts.
        """
        key = F.sha2(F.to_json(F.struct(ACCOUNT_DAY)), 256)
        request_cols = {
            "key": key,
            "chat_id": F.lit(self.chat_id),
            "text": F.col("message"),
        }
        status_df = self.transport.deliver(alerts_df.withColumns(request_cols)).drop(
            *request_cols
        )
        return status_df.withColumn(
            "attempts", F.col("attempts") + (F.col("status") != QUEUED).cast("int")
        )
