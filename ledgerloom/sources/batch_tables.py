"""Parquet tables that are written one numbered batch at a time.

Each batch is written to its own directory, `batch=<id>`, and is committed once that write completes. Rewriting a
committed batch is a no-op, and a table can be read as it was before a given batch. Together these make a
`foreachBatch` function that writes to several tables idempotent, so it can be retried after a failure at any point.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.sources.files import Folder, OwnFolder, empty_dataframe

SEED_BATCH_ID = -1
"""The ID of the batch that holds a table's initial rows; streaming batch IDs start at 0."""

# Retain a superseded directory for this many batches, since readers may still be using it.
_GRACE_BATCHES = 100


class BatchTable:
    """Base class for append, snapshot and keyed tables.

    If `by_date` names a date column, each batch is partitioned by it so that date filters can prune partitions.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, by_date: str | None = None
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored = self.schema
        self._by_date = by_date
        self._made: dict[int, OwnFolder] = {}

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return (self.folder / f"batch={batch_id}").is_complete()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id in self.folder.numbered("batch")
            if before is None or batch_id < before
        ]

    def _needed(self, batch_ids: Sequence[int]) -> Sequence[int]:
        """Return the subset of `batch_ids` that must be read to reconstruct the table."""
        return batch_ids

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return empty_dataframe(self.folder.spark, self._stored)
        paths = [(self.folder / f"batch={batch_id}").path for batch_id in batch_ids]
        reader = self.folder.spark.read.schema(self._stored)
        if self._by_date:
            return (
                reader.option("basePath", self.folder.path)
                .parquet(*paths)
                .select(self._stored.names)
            )
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        if batch_dir := self.folder.claim(f"batch={batch_id}"):
            self._made[batch_id] = batch_dir
        df, date_col = df.to(self._stored), self._by_date
        writer = (
            df.hint("rebalance", date_col).write.partitionBy(date_col)
            if date_col
            else df.write
        )
        (self.folder / f"batch={batch_id}").write(writer)

    def _remove_superseded(self, batch_id: int) -> None:
        """Delete the directories created by this instance that no recent batch depends on."""
        expired_ids = [
            owned_id for owned_id in self._made if owned_id < batch_id - _GRACE_BATCHES
        ]
        required_ids = (
            self._needed(self.batches(before=batch_id - _GRACE_BATCHES))
            if expired_ids
            else []
        )
        for superseded_id in set(expired_ids).difference(required_ids):
            self._made.pop(superseded_id).remove()


class _CompactingTable(BatchTable):
    """A table built from all of its batches, with each row's batch ID stored in `_batch`.

    To limit the number of directories a reader opens, every 16th batch compacts the previous 15 into its own
    directory, every 256th the previous 255, and so on.
    """

    _FOLD = 16

    def __init__(
        self, folder: Folder, schema: StructType | str, by_date: str | None = None
    ):
        super().__init__(folder, schema, by_date)
        self._stored = StructType([*self.schema]).add("_batch", "long")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a recent batch, or an empty DataFrame if it is not committed."""
        stored_df = self._read([batch_id] if self.has(batch_id) else [])
        return stored_df.filter(F.col("_batch") == batch_id).select(self.schema.names)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("_batch", F.lit(batch_id))
        if (first_id := self._first_within(batch_id)) < batch_id:
            ids_to_compact = [
                prior_id
                for prior_id in self._needed(self.batches(batch_id))
                if prior_id >= first_id
            ]
            df = self._merged(
                df.to(self._stored).unionByName(self._read(ids_to_compact))
            )
        self._write(df, batch_id)
        self._remove_superseded(batch_id)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Prepare rows from several batches for compaction into one directory."""
        return df.hint("rebalance")

    def _first_within(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose rows are stored in this batch's directory."""
        span = 1
        while batch_id > SEED_BATCH_ID and (batch_id + 1) % (span * self._FOLD) == 0:
            span *= self._FOLD
        return batch_id + 1 - span

    def _needed(self, batch_ids: Sequence[int]) -> Sequence[int]:
        required_ids: list[int] = []
        for batch_id in reversed(batch_ids):
            if not required_ids or batch_id < self._first_within(required_ids[-1]):
                required_ids.append(batch_id)
        return required_ids


class AppendTable(_CompactingTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's rows and return them as stored."""
        self._add(df, batch_id)
        return self.changes(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._read(self._needed(self.batches(before))).select(self.schema.names)


class SnapshotTable(BatchTable):
    """A table of bounded size that each batch replaces in full."""

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the table's snapshot as of this batch."""
        self._write(df, batch_id)
        self._remove_superseded(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._read(self._needed(self.batches(before)))

    def _needed(self, batch_ids: Sequence[int]) -> Sequence[int]:
        return batch_ids[-1:]


class KeyedTable(_CompactingTable):
    """A merge-on-read table in which each batch upserts or deletes rows by key.

    A batch writes only its changes, and readers select the latest row for each key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        by_date: str | None = None,
    ):
        super().__init__(folder, schema, by_date)
        self.keys = list(keys)
        self._stored.add("_deleted", "boolean")

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete_if` are written as tombstones."""
        self._add(
            df.withColumn("_deleted", F.lit(False) if delete_if is None else delete_if),
            batch_id,
        )

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before the given batch.

        `prefilter` filters the stored row versions before the deduplication shuffle. If it keeps a version
        of a key, it must also keep all later versions, as any filter on the key columns does.
        """
        batch_ids = self._needed(self.batches(before))
        versions_df = (
            prefilter(self._read(batch_ids))
            if prefilter and batch_ids
            else self._read(batch_ids)
        )
        latest_df = self._merged(versions_df) if len(batch_ids) > 1 else versions_df
        return latest_df.filter(~F.col("_deleted")).select(self.schema.names)

    def matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows that match `df`, using a null-safe semi join on the key columns present in `df`."""
        keys = [key for key in self.keys if key in df.columns]
        return self.read(
            before,
            lambda stored_df: join_null_safe(
                stored_df, df.select(keys), keys, "left_semi"
            ),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return top_n_per_group(df, self.keys, [F.desc("_batch")]).drop("rank")
