"""Tests for step ordering and failure handling in the daily batch."""

from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.insights.accounts import DEVICE_TABLE, MONTHLY_TABLE, TIME_OF_DAY_TABLE
from ledgerloom.insights.customers import ACTIVITY_TABLE
from ledgerloom.insights.rankings import TOP_CUSTOMERS_TABLE
from ledgerloom.plans.daily import INSIGHTS, run_daily_insights, run_table_row_counts
from ledgerloom.plans.end_to_end import run_source_to_insights
from ledgerloom.sources.stores import FolderStore
from ledgerloom.sources.tables import INPUT_SCHEMAS, Tables
from tests.compare import assert_matches_statement, physical_plan

TABLES = [insight.table for insight in INSIGHTS]


class FlakyStore:
    """Fake store that records write attempts and fails once per occurrence of a table in `failures`."""

    def __init__(self, *failures: str):
        self.failures = list(failures)
        self.attempts = []
        self.cache_users = []

    def replace(self, name, df):
        self.attempts.append(name)
        if name in self.failures:
            self.failures.remove(name)
            raise OSError("made-up outage")
        if "InMemoryTableScan" in physical_plan(df):
            self.cache_users.append(name)
        return df


class OutOfOrderStore(FolderStore):
    """Store that stages the second table only after the third, failing its first `failures` attempts."""

    def __init__(self, folder, failures: int):
        super().__init__(folder)
        self.failures, self.overtaken = failures, Event()

    def draft(self, name, df):
        if name == TABLES[1]:
            assert self.overtaken.wait(120)
            if self.failures:
                self.failures -= 1
                raise OSError("made-up outage")
        staged_write = super().draft(name, df)
        if name == TABLES[2]:
            self.overtaken.set()
        return staged_write


def test_failed_step_is_retried_once(spark, awkward_bank):
    store = FlakyStore(TABLES[1])
    run_daily_insights(spark, awkward_bank, store)
    assert store.attempts == [*TABLES[:2], *TABLES[1:]]


def test_failed_retry_skips_remaining_steps(spark, awkward_bank):
    store = FlakyStore(TABLES[1], TABLES[1])
    with pytest.raises(OSError, match="made-up outage"):
        run_daily_insights(spark, awkward_bank, store)
    assert store.attempts == [*TABLES[:2], TABLES[1]]


def test_failed_staged_write_is_retried_while_later_writes_wait(
    spark, folder, awkward_bank
):
    report_df = run_daily_insights(
        spark, awkward_bank, OutOfOrderStore(folder, failures=1)
    )
    assert_matches_statement(report_df, "daily_insights", awkward_bank)


def test_failed_retry_discards_later_staged_writes(spark, folder, awkward_bank):
    with pytest.raises(OSError, match="made-up outage"):
        run_daily_insights(spark, awkward_bank, OutOfOrderStore(folder, failures=2))
    assert list(filter(folder.holds, TABLES)) == TABLES[:1]
    assert not list(Path(folder.path, "_drafts").glob("*/*"))


def test_per_sender_tables_reuse_cached_data(spark, awkward_bank):
    store = FlakyStore()
    run_daily_insights(spark, awkward_bank, store)
    assert store.cache_users == [
        TOP_CUSTOMERS_TABLE,
        ACTIVITY_TABLE,
        MONTHLY_TABLE,
        DEVICE_TABLE,
        TIME_OF_DAY_TABLE,
    ]


@pytest.mark.parametrize(
    ("stand_in", "error"), [("absent", AnalysisException), ("alert_marks", ValueError)]
)
def test_nothing_is_written_if_lookup_table_fails_to_load(
    spark, awkward_bank, stand_in, error
):
    get_path = Tables(spark, awkward_bank).path
    store = FlakyStore()
    inputs = {name: get_path(name) for name in INPUT_SCHEMAS} | {
        "bank_accounts": get_path(stand_in)
    }
    with pytest.raises(error):
        run_daily_insights(spark, inputs, store)
    with pytest.raises(error):
        run_table_row_counts(spark, inputs)
    assert store.attempts == []


def test_invalid_landed_schema_blocks_writes_but_empty_folder_is_accepted(
    spark, tmp_path, awkward_bank
):
    get_path = Tables(spark, awkward_bank).path
    store = FlakyStore()
    inputs = {name: get_path(name) for name in INPUT_SCHEMAS}
    with pytest.raises(ValueError, match="landed_transactions lacks"):
        run_daily_insights(
            spark, inputs | {"landed_transactions": get_path("alert_marks")}, store
        )
    assert store.attempts == []
    run_daily_insights(spark, inputs | {"landed_transactions": str(tmp_path)}, store)
    assert store.attempts == TABLES


def test_pipeline_rerun_does_not_ingest_duplicates(spark, folder, awkward_bank):
    with pytest.raises(OSError, match="made-up outage"):
        run_source_to_insights(
            spark, awkward_bank, folder.path, FlakyStore(TABLES[0], TABLES[0])
        )
    resumed_df = run_source_to_insights(spark, awkward_bank, folder.path)
    assert_matches_statement(resumed_df, "source_to_insights", awkward_bank)
