"""Tests that repairs and incremental updates are idempotent and recover from partial failures."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import jobs
from ledgerloom.schema import ACCOUNT, MESSAGE, SENDER, TRANSACTION
from ledgerloom.sources.tables import INPUT_SCHEMAS, Tables
from ledgerloom.upkeep.dated_table import DatedTable
from ledgerloom.upkeep.incremental import IncrementalBalance, IncrementalMonthly
from ledgerloom.upkeep.repairs import (
    backfill_from_messages,
    compact_landed_by_date,
    merge_source_corrections,
)
from tests.compare import assert_matches_statement, assert_rows_equal, physical_plan
from tests.made_up import at, frame, landed, message, transaction


def list_parquet_files(folder, pattern: str) -> set[Path]:
    return set(Path(folder.path).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def table(spark, folder):
    rows = [
        transaction(at(days=day), transaction_id=txn_id)
        for day, txn_id in enumerate(["moved", "moved", "kept"])
    ]
    return DatedTable.copy_of(landed(spark, rows), folder)


@pytest.fixture
def corrections(spark):
    invalid_row = transaction(transaction_id="kept", sender=None)
    return frame(
        spark,
        TRANSACTION,
        [transaction(at(days=5), 0, transaction_id="moved"), invalid_row],
    )


EXPECTED_MERGED_ROWS = [("kept", at(days=2).date(), 1), ("moved", at(days=5).date(), 0)]


def test_merge_moves_corrected_row_without_rewriting_other_partitions(
    table, corrections
):
    original_files = list_parquet_files(table.folder, "transaction_date=2024-03-03")
    for _ in range(2):
        merge_source_corrections(table, corrections)
        assert_rows_equal(
            table.read().select("transaction_id", "transaction_date", "amount"),
            EXPECTED_MERGED_ROWS,
        )
    assert (
        list_parquet_files(table.folder, "transaction_date=2024-03-03")
        == original_files
    )


def test_merge_interrupted_before_partition_swap_completes_on_reopen(
    monkeypatch, folder, table, corrections
):
    def crash(_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patched.setattr(DatedTable, "finish_pending", crash)
        merge_source_corrections(table, corrections)
    reopened = DatedTable.latest(folder)
    assert_rows_equal(
        reopened.read().select("transaction_id", "transaction_date", "amount"),
        EXPECTED_MERGED_ROWS,
    )


def test_copy_preserves_existing_files_in_target_folder(spark, folder):
    incomplete_version = folder / "version=1"
    for directory in (folder, incomplete_version):
        directory.write_note("not ours")
    assert (
        DatedTable.copy_of(landed(spark, [transaction()]), folder).read().count() == 1
    )
    assert folder.holds("not ours") and incomplete_version.holds("not ours")


def test_backfill_is_idempotent(spark, table):
    rows = [
        transaction(at(hour), hour, transaction_id=txn_id)
        for hour, txn_id in enumerate(["kept", "new", "new"])
    ]
    messages_df = frame(
        spark, MESSAGE, [message(offset, row) for offset, row in enumerate(rows)]
    )
    assert_rows_equal(
        backfill_from_messages(table, messages_df).select("transaction_id", "amount"),
        [("new", 1)],
    )
    assert backfill_from_messages(table, messages_df).isEmpty()
    assert table.read().count() == 4


def test_compaction_bounds_file_count_and_size_and_is_idempotent(spark, folder):
    rows = [transaction(at(minutes=minute)) for minute in range(250)] + [
        transaction(at(days=1))
    ] * 50
    compact_landed_by_date(
        landed(spark, rows).repartition(8), folder, rows_per_file=100
    )
    compacted = DatedTable.latest(folder)
    assert [
        len(list_parquet_files(compacted.folder, f"transaction_date=2024-03-0{day}"))
        for day in (1, 2)
    ] == [3, 1]
    report_df = compact_landed_by_date(compacted.read(), folder)
    assert_rows_equal(
        report_df.select("rows_before", "rows_after"), [(250, 250), (1, 1)]
    )


def test_compaction_scales_shuffle_partitions_with_row_count(
    spark, monkeypatch, configure, folder
):
    configure({"spark.ledgerloom.hotGroupRows": "4"})
    plans, create = [], DatedTable.create
    monkeypatch.setattr(
        DatedTable,
        "create",
        lambda df, *args: plans.append(physical_plan(df)) or create(df, *args),
    )
    rows = [
        transaction(at(minutes=minute), transaction_id=str(minute))
        for minute in range(390)
    ]
    plans.append(physical_plan(compact_landed_by_date(landed(spark, rows), folder)))
    assert len(plans) == 2
    for plan in plans:
        txn_id_nodes = [
            node for node in plan.split("\n\n") if "transaction_id#" in node
        ]
        first_shuffle_or_agg = next(
            node for node in txn_id_nodes if re.search("Exchange|Aggregate", node)
        )
        assert re.search(r"hashpartitioning\(.*, 20\)", first_shuffle_or_agg)


def test_compaction_is_exact_with_skewed_rows_and_ids(spark, as_if_large, folder):
    duplicate_rows = [transaction(transaction_id="copied")] * 100 + [
        transaction(transaction_id="twice")
    ] * 2
    same_id_rows = [
        transaction(at(minutes=minute), transaction_id="shared")
        for minute in range(100)
    ]
    report_df = compact_landed_by_date(
        landed(spark, duplicate_rows + same_id_rows), folder
    )
    assert_rows_equal(report_df, [(at().date(), 202, 102, 102, 3)])


@pytest.mark.parametrize(
    "name", ["incremental_account_monthly", "incremental_account_balance"]
)
def test_overlapping_batches_count_each_message_once(spark, folder, awkward_bank, name):
    tables = Tables(spark, awkward_bank)
    subset_path = str(Path(folder.path, "some messages"))
    tables.messages.filter(F.col("topic_partition") == 0).write.parquet(subset_path)
    paths = {table: tables.path(table) for table in INPUT_SCHEMAS}
    output_dir = (folder / "table").path
    jobs()[name](spark, paths | {"txn_messages": subset_path}, output_dir)
    seed_files = list_parquet_files(folder, "table/summary/batch=-1")
    assert_matches_statement(jobs()[name](spark, paths, output_dir), name, awkward_bank)
    assert list_parquet_files(folder, "table/summary/batch=-1") == seed_files != set()


def test_incremental_update_writes_only_affected_rows(spark, folder):
    monthly = IncrementalMonthly(
        folder,
        landed(spark, [transaction(), transaction(at(-1)), transaction(sender="B")]),
    )
    monthly.apply(frame(spark, MESSAGE, [message(0, transaction(at(1)))]))
    assert_rows_equal(
        monthly.summary.changes(0).select(SENDER, "month", "monthly_transactions"),
        [("A", 3, 2)],
    )


def test_balance_update_scans_only_partitions_in_affected_months(spark, folder):
    landed_table = DatedTable.create(
        landed(spark, [transaction(at(days=day)) for day in (0, 40)]), folder / "landed"
    )
    balances = IncrementalBalance(
        folder / "job", landed_table.read(), frame(spark, ACCOUNT, [("A", 1)])
    )
    balances.build()
    (pruned_file,) = list_parquet_files(
        landed_table.folder, "transaction_date=2024-04-10"
    )
    pruned_file.write_bytes(b"made-up damage")
    updated_df = balances.apply(frame(spark, MESSAGE, [message(0, transaction(at(1)))]))
    assert_rows_equal(updated_df.select("current_balance"), [(-3,)])
