"""Recommended Spark configuration and the two `spark.ledgerloom.*` settings. None of them affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming plans the same queries for every micro-batch, so cache the generated code and disable call site capture.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Lets identical stages, such as those of an iterative algorithm, reuse the same compiled class.
CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

SESSION_DEFAULTS = {
    **CODEGEN_REUSE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side's partitions fit this limit, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this encoding has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_BATCH_BYTES_PER_CORE = 64 << 20
_HOT_GROUPS_PER_TASK = 5


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration take precedence over `SESSION_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName("ledgerloom")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_defaults(spark, SESSION_DEFAULTS)
    return spark


def stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults: RocksDB state on executor disk rather than the heap, with changelog checkpointing."""
    return {
        _SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` to unset config keys for the duration of a `with` block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Defaults to the core count in local mode, where Spark's 200 is too many."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return cores(spark)
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and worth splitting across tasks."""
    return int(spark.conf.get("spark.ledgerloom.hotGroupRows", "50000"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for shuffling `row_count` rows that keeps the rows per task bounded."""
    return max(
        shuffle_partitions(spark),
        row_count // (_HOT_GROUPS_PER_TASK * hot_group_rows(spark)) + 1,
    )


def replay_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes for replaying stored messages."""
    return int(
        spark.conf.get(
            "spark.ledgerloom.replayBatchBytes",
            str(_BATCH_BYTES_PER_CORE * cores(spark)),
        )
    )


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
