"""Readers for the tables in a corpus directory, and the train/holdout split of its labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return whether `doc_id` is in the one-third holdout split used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class Corpus:
    """A corpus directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def documents(self) -> DataFrame:
        """The documents table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self.spark.read.parquet(self.path("documents"))

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table, with columns `vec_id` and `embedding`."""
        return self.spark.read.parquet(self.path("embeddings"))

    @property
    def training_labels(self) -> DataFrame:
        """The labels table without the `held_out` split, with columns `doc_id`, `quality` and `toxic`."""
        return self.spark.read.parquet(self.path("labels")).filter(~held_out())
