"""File utilities for any Hadoop-compatible file system that Spark can access."""

import time
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A directory on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            fs.mkdirs(path)
        return self

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a single file, as it may be for a small table."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called `name`."""
        return (self / name).exists()

    def is_complete(self) -> bool:
        """Return whether this directory has the success marker left by a completed `write`."""
        return self.holds(_SUCCESS_MARKER)

    def data_files(self) -> list["Folder"]:
        """List the Spark part files directly under this directory, sorted by name."""
        fs, pattern = (self / "part-*")._resolve()
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in fs.globStatus(pattern) or []
            )
        ]

    def touch(self) -> None:
        """Set the modification time to the current time."""
        fs, path = self._resolve()
        fs.setTimes(path, time.time_ns() // 1_000_000, -1)

    def move_to(self, target: "Folder") -> None:
        """Move this directory or file to `target`, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def numbered(self, prefix: str, holding: str = _SUCCESS_MARKER) -> list[int]:
        """Return the sorted numbers of the `<prefix>=<number>` subdirectories with a file matching `holding`."""
        fs, pattern = (self / f"{prefix}=*" / holding)._resolve()
        names = (
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        )
        return sorted(int(name.partition("=")[2]) for name in names)

    def latest(self, prefix: str, holding: str = _SUCCESS_MARKER) -> "Folder | None":
        """Return the highest-numbered subdirectory found by `numbered`, or None if there is none."""
        numbers = self.numbered(prefix, holding)
        return self / f"{prefix}={numbers[-1]}" if numbers else None

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file atomically by renaming a temporary file."""
        fs, temp_path = (self / f".{name}.draft")._resolve()
        stream = fs.create(temp_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"cannot write {name} in {self.path}")

    def read_note(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write(self, writer: DataFrameWriter, file_format: str = "parquet") -> None:
        """Overwrite this directory with the writer's output and add a success marker."""
        marker_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        marker_writer.option("partitionOverwriteMode", "static").save(
            self.path, file_format, "overwrite"
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read this directory as a Parquet table."""
        return self.spark.read.schema(schema).parquet(self.path)

    def claim(self, name: str) -> "OwnFolder | None":
        """Create a subdirectory owned by this run. Return None if it already exists, since it can't be claimed."""
        if self.holds(name):
            return None
        return OwnFolder(self.spark, (self / name).create().path)

    def claim_next(self, prefix: str) -> "OwnFolder":
        """Claim a `<prefix>=<number>` subdirectory numbered after all existing ones, complete or not."""
        numbers = count(max(self.numbered(prefix, holding="*"), default=0) + 1)
        return next(
            claimed_dir
            for number in numbers
            if (claimed_dir := self.claim(f"{prefix}={number}"))
        )

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A directory created by this run through `Folder.claim`. The library deletes only these directories."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .filter(F.lit(False))
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
