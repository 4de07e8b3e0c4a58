"""Base class and helpers for streaming jobs: table and checkpoint locations, and the query lifecycle."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.session import stream_defaults, with_defaults
from ledgerloom.sources.batch_tables import BatchTable
from ledgerloom.sources.files import Folder, empty_dataframe
from ledgerloom.sources.scratch import cached
from ledgerloom.sources.topics import Topic

_POLL_SECONDS = 0.05

BatchHandler = Callable[[DataFrame, int], object]
"""Callback that takes a micro-batch's new or updated rows and its batch ID."""


class StreamJob(ABC):
    """One or more streaming queries over a topic. Rerunning a job on the same folder resumes it."""

    needs_arrival_order = False
    """Whether the result depends on messages being assigned to micro-batches in arrival order."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        """Return the job's stream writers, ready to start, each with its own checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def finish(self) -> None:
        """Run any final steps after the queries have stopped without an error."""

    def run(self, topic: Topic, every: str | None = None) -> list[StreamingQuery]:
        """Process the available messages, or keep running with the trigger interval `every` (such as "10 seconds").

        When a query fails, the others are stopped and its error is raised. With a trigger interval, the run ends
        as soon as any query terminates. The stopped queries are returned for their progress reports.
        """
        spark = self.folder.spark
        trigger = {"processingTime": every} if every else {"availableNow": True}
        should_continue = all if every else any
        queries: list[StreamingQuery] = []
        try:
            for writer in self.writers(topic):
                with with_defaults(spark, stream_defaults(spark)):
                    queries.append(writer.trigger(**trigger).start())
            while should_continue(query.isActive for query in queries):
                _raise_if_failed(queries)
                time.sleep(_POLL_SECONDS)
            _raise_if_failed(queries)
        finally:
            for query in queries:
                query.stop()
        self.finish()
        return queries

    def _per_batch(self, df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Build a `foreachBatch` writer that calls `handler` for each micro-batch of `df`.

        The batch is rebound to the job's own session, because a stateful query's session disables adaptive query
        execution and therefore skew handling.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            handler(
                empty_dataframe(self.folder.spark, batch.schema).union(batch), batch_id
            )

        writer = df.writeStream.outputMode("update").foreachBatch(handle_batch)
        return writer.option("checkpointLocation", (self.folder / "checkpoint").path)

    def _per_cached_batch(
        self, df: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        """Like `_per_batch`, but cache each batch for a handler that reads it several times."""

        def handle_cached(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                _consume_batch(batch)
                handler(batch, batch_id)

        return self._per_batch(df, handle_cached)

    def _per_unwritten_batch(
        self, df: DataFrame, table: BatchTable, write_batch: BatchHandler
    ) -> DataStreamWriter:
        """Like `_per_batch`, but skip the write for batches already in `table`.

        Intended for a stateful `df` that is written directly to one table and needs no cache.
        """

        def write_if_absent(batch: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                _consume_batch(batch)
            else:
                write_batch(batch, batch_id)

        return self._per_batch(df, write_if_absent)


def with_reusable_exchange(df: DataFrame) -> DataFrame:
    """Add a reusable shuffle for a query that unions an aggregate of `df` with `df` itself, in that order.

    Otherwise each branch would read and parse the topic. A shuffle on all columns is identical in both, so Spark runs
    it once. A branch must filter only on a `pushdown_barrier` column, or the filter is pushed below the shuffle.
    """
    return df.repartition(*df.columns)


def parquet_writer(df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Build a writer that appends `df` exactly once to `folder/data`, where readers see only committed batches."""
    return df.writeStream.format("parquet").options(
        path=(folder / "data").path, checkpointLocation=(folder / "checkpoint").path
    )


def _consume_batch(batch: DataFrame) -> None:
    """Evaluate the whole batch with a no-op write.

    Spark commits a batch's state only after all its rows have been read, even if they are already stored.
    """
    batch.write.format("noop").mode("append").save()


def _raise_if_failed(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if error := query.exception():
            raise error
