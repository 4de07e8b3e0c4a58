"""Stores of named, fully refreshed tables, backed by a Parquet directory or a database."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch, materialize, release

# Truncating a table instead of dropping it preserves its indexes and grants.
_JDBC_DEFAULTS = {
    "truncate": "true",
    "batchsize": "10000",
    "fetchsize": "10000",
    "numPartitions": "16",
}


class Store(Protocol):
    """A storage backend for result tables."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and return the table as stored."""

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


StoreTarget = Store | str | None
"""A store, a directory path to use as a store, or None for a scratch directory."""


@dataclass(frozen=True)
class StagedTable:
    """A new table version that is not yet visible to readers. It is either published or discarded."""

    install: Callable[[], DataFrame]
    """Publishes the staged version and returns the table as stored."""
    discard: Callable[[], None]


class StagingStore(ABC):
    """A store that stages and publishes in separate steps. Different tables can be staged concurrently."""

    @abstractmethod
    def draft(self, name: str, df: DataFrame) -> StagedTable:
        """Compute and stage `df` without modifying the named table."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.draft(name, df).install()


class FolderStore(StagingStore):
    """A store with one Parquet table per subdirectory.

    A new version is written to a staging directory and swapped in only when complete, so a failed refresh changes
    nothing. A replaced version written by an earlier run is kept under `_retired` for manual cleanup.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: set[str] = set()

    def draft(self, name: str, df: DataFrame) -> StagedTable:
        table_dir = self._folder / name
        staging_dir = (self._folder / "_drafts" / name).claim_next("version")
        try:
            staging_dir.write(df.write)
        except Exception:
            staging_dir.remove()
            raise

        def install() -> DataFrame:
            if table_dir.exists():
                self._swap(name, staging_dir)
            else:
                staging_dir.move_to(table_dir)
            self._written.add(name)
            return table_dir.read(df.schema)

        return StagedTable(install, staging_dir.remove)

    def read(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet((self._folder / name).path)

    def _swap(self, name: str, staging_dir: Folder) -> None:
        table_dir = self._folder / name
        backup_dir = (self._folder / "_retired" / name).claim_next("version")
        table_dir.move_to(backup_dir / name)
        try:
            staging_dir.move_to(table_dir)
        except Exception:
            (backup_dir / name).move_to(table_dir)
            raise
        if name in self._written:
            backup_dir.remove()


class JdbcStore(StagingStore):
    """A store backed by a database. `options` are Spark's JDBC options, such as url, user and password.

    Reads and writes use up to `numPartitions` parallel connections.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._spark = spark
        self._options = {**_JDBC_DEFAULTS, **options}

    def draft(self, name: str, df: DataFrame) -> StagedTable:
        """Materialize `df` to a scratch table, leaving the target intact until the new data is ready to load."""
        staged_df = materialize(df)
        return StagedTable(
            partial(self._load, name, staged_df), partial(release, staged_df)
        )

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read the named table, in parallel if `split_by` names a numeric, date or timestamp partition column."""
        reader = self._reader().option("dbtable", name)
        if split_by:
            lower, upper = self._ask(
                f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {name}'
            )
            if lower is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=lower, upperBound=upper
                )
        return reader.load()

    def _load(self, name: str, staged_df: DataFrame) -> DataFrame:
        """Overwrite the table, then check the row count to detect duplicates from tasks retried after committing."""
        staged_df.write.format("jdbc").options(**self._options).option(
            "dbtable", name
        ).save(mode="overwrite")
        actual = int(self._ask(f"SELECT COUNT(*) AS stored FROM {name}")[0])
        expected = staged_df.count()
        release(staged_df)
        if actual != expected:
            raise RuntimeError(
                f"{name} holds {actual} rows after {expected} were written"
            )
        partition_cols = (
            column
            for column, dtype in staged_df.dtypes
            if dtype in ("bigint", "date", "timestamp")
        )
        return self.read(name, next(partition_cols, None))

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(**self._options)

    def _ask(self, query: str) -> Row:
        """Run a single-row query on the database and return the row with its values cast to strings."""
        result_df = self._reader().option("query", query).load()
        return result_df.select(
            [result_df[name].cast("string") for name in result_df.columns]
        ).first()


def open_store(spark: SparkSession, target: StoreTarget) -> Store:
    """Resolve `target` to a store."""
    if target is None or isinstance(target, str):
        return FolderStore(folder_or_scratch(spark, target, "store"))
    return target


def stage_table(store: Store, name: str, df: DataFrame) -> StagedTable:
    """Stage `df` as the table's next version. If the store doesn't support staging, defer all work to `install`."""
    if isinstance(store, StagingStore):
        return store.draft(name, df)
    return StagedTable(partial(store.replace, name, df), lambda: None)


def publish(df: DataFrame, name: str, target: StoreTarget) -> DataFrame:
    """Overwrite the named table in `target` with `df` and return the table as stored."""
    return open_store(df.sparkSession, target).replace(name, df)
