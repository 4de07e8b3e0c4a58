"""Tests for batch tables, stores, topics and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.ingest.export import operational_rows, run_export_json, to_messages
from ledgerloom.insights.accounts import run_time_based
from ledgerloom.plans.daily import LOOKUP_TABLES
from ledgerloom.plans.end_to_end import run_source_to_insights
from ledgerloom.schema import MESSAGE
from ledgerloom.sources.batch_tables import (
    SEED_BATCH_ID,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import (
    clear_scratch,
    materialize,
    scratch_root,
    supersede,
)
from ledgerloom.sources.stores import FolderStore, JdbcStore
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.topics import KafkaTopic, from_kafka_records
from tests.compare import assert_matches_statement, assert_rows_equal, collect_rows
from tests.made_up import at, frame

KEY_VALUE_SCHEMA = "key string, value long"


@pytest.fixture
def database(spark, request):
    """Return a JDBC store backed by an in-memory Derby database, using the driver bundled with Spark."""
    return JdbcStore(
        spark,
        {
            "url": f"jdbc:derby:memory:{request.node.name};create=true",
            "numPartitions": "3",
        },
    )


def test_folder_store_replace_overwrites_table(spark, folder):
    store = FolderStore(folder)
    store.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("old", 1), ("older", 2)]))
    store.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("new", 3)]))
    assert_rows_equal(store.read("pairs"), [("new", 3)])


def test_failed_replace_preserves_previous_table(spark, monkeypatch, folder):
    store = FolderStore(folder)
    original_move_to = Folder.move_to
    store.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("good", 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            "pairs",
            spark.range(1).select(
                F.raise_error("made-up failure").cast("long").alias("value")
            ),
        )
    assert_rows_equal(store.read("pairs"), [("good", 1)])

    def fail_on_draft_move(source, target):
        if "_drafts" in source.path:
            raise OSError("made-up failure")
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_draft_move)
    with pytest.raises(OSError, match="made-up failure"):
        store.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("new", 2)]))
    assert_rows_equal(store.read("pairs"), [("good", 1)])


def test_replace_archives_table_from_previous_run(spark, folder):
    for value in (1, 2):
        FolderStore(folder).replace(
            "pairs", frame(spark, KEY_VALUE_SCHEMA, [("key", value)])
        )
    assert_rows_equal(
        spark.read.parquet(f"{folder.path}/_retired/pairs/version=1/pairs"),
        [("key", 1)],
    )


def test_end_to_end_pipeline_reads_from_jdbc_source(spark, awkward_bank, database):
    source_df = (
        Tables(spark, awkward_bank).source.dropna(subset="sender_account_id").fillna("")
    )
    database.replace("transactions", source_df)
    inputs = {name: Tables(spark, awkward_bank).path(name) for name in LOOKUP_TABLES}
    assert_matches_statement(
        run_source_to_insights(spark, inputs, source=database),
        "source_to_insights",
        awkward_bank,
    )


def test_jdbc_store_replace_overwrites_table(spark, awkward_bank, database):
    run_time_based(spark, awkward_bank, database)
    assert_matches_statement(
        run_time_based(spark, awkward_bank, database), "time_based", awkward_bank
    )


def test_operational_table_uses_partitioned_jdbc_read(spark, awkward_bank, database):
    # Derby rejects the nulls that Spark writes to CLOB columns.
    source_df = Tables(spark, awkward_bank).source.fillna("")
    database.replace("transactions", source_df.withColumn("internal_note", F.lit(1)))
    operational_df = operational_rows(spark, database)
    assert operational_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(operational_df, collect_rows(source_df))
    assert_rows_equal(
        run_export_json(spark, database).select("value"),
        collect_rows(to_messages(source_df)),
    )


def test_kafka_topic_applies_caller_options_and_hides_secrets(spark):
    # The broker address and password are dummy values.
    connection = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.ssl.key.password": "made-up-secret",
    }
    topic = KafkaTopic(spark, "payments", connection, messages_per_trigger=100)
    options = {"subscribe": "payments", "maxOffsetsPerTrigger": "100"}
    assert topic.read_options() == {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        **connection,
        **options,
    }
    assert "made-up-secret" not in repr(topic)

    earliest_topic = KafkaTopic(spark, "payments", {"startingOffsets": "earliest"})
    assert earliest_topic.read_options()["startingOffsets"] == "earliest"
    assert (
        earliest_topic.read_options(after=earliest_topic.newest())["startingOffsets"]
        == "latest"
    )


def test_converts_kafka_records_to_message_schema(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        frame(spark, schema, [("é".encode(), 3, 7, at()), (None, 3, 8, at())])
    )
    assert messages_df.dtypes == frame(spark, MESSAGE, []).dtypes
    assert_rows_equal(messages_df, [(3, 7, at(), "é"), (3, 8, at(), None)])


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("first", 0)]), 0)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("again", 0)]), 0)
    writer = frame(spark, KEY_VALUE_SCHEMA, [("half written", 1)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{folder.path}/batch=1"
    )
    assert_rows_equal(table.read(), [("first", 0)])
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("second", 1)]), 1)
    assert_rows_equal(table.read(), [("first", 0), ("second", 1)])
    assert_rows_equal(table.read(before=1), [("first", 0)])


@pytest.mark.parametrize("by_date", [None, "day"])
def test_append_table_compacts_batches_without_loss_or_duplicates(
    spark, folder, by_date
):
    schema = "day date, value long"
    batches = [SEED_BATCH_ID, 0, 7, 15, 16, 31, 255, 256]
    table = AppendTable(folder, schema, by_date)
    rows = [(at(days=batch % 2).date(), batch) for batch in batches]
    for row, batch in zip(rows, batches, strict=True):
        assert_rows_equal(table.append(frame(spark, schema, [row]), batch), [row])
    assert_rows_equal(table.read(), rows)
    scanned_batches = {
        re.search("batch=-?[0-9]+", path)[0] for path in table.read().inputFiles()
    }
    assert scanned_batches == {f"batch={SEED_BATCH_ID}", "batch=255", "batch=256"}


def test_supersede_deletes_previous_scratch_table(spark):
    original_df = materialize(spark.range(3))
    path, *_ = original_df.inputFiles()
    assert supersede(original_df, original_df.filter("id > 0")).count() == 2
    assert not Folder(spark, path).exists()


def test_keyed_table_upserts_deletes_and_compacts(spark, folder):
    table, expected = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"]), {}
    for batch in [SEED_BATCH_ID, 0, 1, 2, 14, 15, 16, 17, 31, 40, 255, 256]:
        if batch == 256:
            previous_snapshot = dict(expected)
        changes = {
            None: batch,
            f"key {batch % 5}": batch,
            f"key {(batch + 2) % 5}": None,
        }
        table.upsert(
            frame(spark, KEY_VALUE_SCHEMA, changes.items()),
            batch,
            delete_if=F.col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before=256), previous_snapshot.items())
    scanned_batches = {Path(path).parent.name for path in table.read().inputFiles()}
    assert scanned_batches == {f"batch={SEED_BATCH_ID}", "batch=255", "batch=256"}


def test_snapshot_cleanup_only_deletes_batches_from_current_run(spark, folder):
    df = frame(spark, KEY_VALUE_SCHEMA, [("key", 1)])
    SnapshotTable(folder, KEY_VALUE_SCHEMA).replace(df, 0)
    resumed_table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    for batch in (1, 2, 500):
        resumed_table.replace(df, batch)
    assert resumed_table.batches() == [0, 2, 500]


def test_scratch_tables_are_stored_under_shared_root_until_cleared(spark):
    root = scratch_root(spark)
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert root.path.removeprefix("file:") in path
    clear_scratch()
    assert root.exists() and not Folder(spark, path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
