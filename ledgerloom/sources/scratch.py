"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import is_local
from ledgerloom.sources.files import Folder, OwnFolder

_made: list[OwnFolder] = []
_tables: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def scratch_root(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create an empty directory that is retained until `clear_scratch` is called."""
    folder = scratch_root(spark).claim(f"ledgerloom-{label}-{uuid.uuid4().hex}")
    _made.append(folder)
    return folder


def folder_or_scratch(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return the directory at `path`, or a new scratch directory if no path is given."""
    return Folder(spark, path) if path else scratch_folder(spark, label)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating lineage and giving the planner an accurate size."""
    folder = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(
        folder.path, mode="append", partitionBy=list(partition_by) or None
    )
    materialized_df = folder.read(rows.schema)
    _tables[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        folder = _tables.pop(table)
        _made.remove(folder)
        folder.remove()


def supersede(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the next iteration's result, then release `previous_df`."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def clear_scratch() -> None:
    """Delete the scratch directories created by this process, including any results not saved elsewhere."""
    while _made:
        _made.pop().remove()
