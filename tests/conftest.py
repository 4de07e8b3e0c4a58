"""Shared fixtures for the Spark session and input tables."""

import math
import os
import sys
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgerloom.session import get_or_create_session
from ledgerloom.sources.files import Folder, OwnFolder
from ledgerloom.sources.scratch import clear_scratch
from tests.made_up import MESSAGE_FILES, edge_case_tables, write_tables

# These options and settings only speed up running many short queries on a local disk.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux")
)
_FAST_SPARK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.stream.error.file={work_dir}/derby.log",
            **_FAST_SPARK_SETTINGS,
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths by disabling auto-broadcast and lowering the hot-key threshold to 40 rows."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.ledgerloom.hotGroupRows": "40",
        }
    )


@pytest.fixture
def far_from_utc(configure):
    """Use a session time zone with daylight saving time and a fractional-hour UTC offset."""
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})


@pytest.fixture
def stored_sizes(spark, monkeypatch):
    """Record the row count of each scratch table materialized during the test."""
    row_counts, original_read = [], OwnFolder.read

    def read_and_count(folder, schema):
        df = original_read(folder, schema)
        row_counts.append(
            sum(
                pq.read_metadata(urlparse(path).path).num_rows
                for path in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(OwnFolder, "read", read_and_count)
    return row_counts


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def table_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_bank(table_folder):
    return os.path.join(table_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_bank(table_folder):
    return os.path.join(table_folder, "sf0.1")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture
def in_batches(configure, awkward_bank):
    """Return the edge-case dataset, configured to replay its messages in three batches."""
    total_bytes = sum(
        path.stat().st_size
        for path in Path(awkward_bank, "txn_messages.parquet").iterdir()
    )
    configure(
        {"spark.ledgerloom.replayBatchBytes": math.ceil(total_bytes / MESSAGE_FILES)}
    )
    return awkward_bank


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
