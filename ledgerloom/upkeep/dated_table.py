"""A writable landed table partitioned by date."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from ledgerloom.operators.dates import distinct_dates
from ledgerloom.schema import LANDED, TRANSACTION
from ledgerloom.sources.files import Folder, empty_dataframe

ROWS_PER_FILE = 5_000_000

_PARTITION_COLUMN = "transaction_date"
_DATES_NOTE, _DONE_NOTE = "_dates", "_done"


class DatedTable:
    """A date-partitioned landed table with few files per partition. Large partitions span several tasks and files.

    Each table is a numbered version within a parent folder, so creating one never overwrites existing data.
    """

    def __init__(self, folder: Folder, rows_per_file: int = ROWS_PER_FILE):
        self.folder = folder
        self._rows_per_file = rows_per_file
        self._staging = folder / "_staged"

    @classmethod
    def create(
        cls, df: DataFrame, parent: Folder, rows_per_file: int = ROWS_PER_FILE
    ) -> "DatedTable":
        """Write `df` as the next version in `parent`."""
        table = cls(parent.claim_next("version"), rows_per_file)
        table.folder.write(table._writer(df))
        return table

    @classmethod
    def latest(cls, parent: Folder) -> "DatedTable | None":
        """Return the latest complete version in `parent`, if any, after recovering any interrupted change."""
        if not (folder := parent.latest("version")):
            return None
        table = cls(folder)
        table.finish_pending()
        return table

    @classmethod
    def copy_of(cls, df: DataFrame, parent: Folder) -> "DatedTable":
        """Return the table from a previous run in `parent`, or create one from `df` if there is none."""
        return cls.latest(parent) or cls.create(df, parent)

    def read(self) -> DataFrame:
        """Read the table. Filtering on `transaction_date` prunes partitions."""
        return self.folder.read(LANDED)

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df` to their date partitions."""
        self._writer(df).parquet(self.folder.path, mode="append")

    def replace_dates(self, df: DataFrame, dates: Sequence[str]) -> None:
        """Overwrite the partitions for `dates` with `df`, which may be derived from this table.

        Partitions are replaced one at a time, so the rows are staged first. If the overwrite is interrupted,
        `finish_pending` completes it from the staged rows.
        """
        change_folder = self._staging.claim_next("change")
        change_folder.write(df.select(LANDED.names).write)
        change_folder.write_note(_DATES_NOTE, json.dumps(list(dates)))
        self.finish_pending()
        change_folder.remove()

    def finish_pending(self) -> None:
        """Apply every fully staged change that isn't marked as done."""
        for change_id in self._staging.numbered("change", holding=_DATES_NOTE):
            change_folder = self._staging / f"change={change_id}"
            if change_folder.holds(_DONE_NOTE):
                continue
            staged_df = change_folder.read(LANDED)
            self._writer(staged_df).option("partitionOverwriteMode", "dynamic").parquet(
                self.folder.path, "overwrite"
            )
            for empty_date in set(
                json.loads(change_folder.read_note(_DATES_NOTE))
            ).difference(distinct_dates(staged_df)):
                (self.folder / f"{_PARTITION_COLUMN}={empty_date}").write(
                    empty_dataframe(self.folder.spark, TRANSACTION).write
                )
            change_folder.write_note(_DONE_NOTE)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = df.select(LANDED.names).hint("rebalance", _PARTITION_COLUMN)
        return rebalanced_df.write.partitionBy(_PARTITION_COLUMN).option(
            "maxRecordsPerFile", self._rows_per_file
        )
