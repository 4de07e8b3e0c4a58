"""Shuffle rows uniformly into shards of exact sizes using a hypergeometric communication matrix (Gustedt, 2008).

Input files are grouped into blocks. The number of rows each block sends to each shard is sampled from the distribution
induced by a uniform permutation. Each block permutes its rows and assigns them to shards by those counts, and each
shard permutes the rows it receives. Both permutations are keyed bijections on row indices, so no task holds a whole
block or shard, rows cross the network once, and a retried task produces the same assignments.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    array_literal,
    skew_aware_join,
    pack_columns,
    unpack_columns,
)
from ledgerloom.operators.joins import estimated_size_bytes
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.scratch import materialize

_MATRIX_CELLS = 1 << 16
_SWAP_ROUNDS = 96
_STORED_BYTES_PER_TASK = 64 << 20
# Each file entry is 36 bytes regardless of path length. At 128 MiB per file, this limit covers 128 TiB.
_BROADCAST_FILES = 1 << 20


def shard_table(
    spark: SparkSession, path: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Randomly shuffle a Parquet table, adding each row's zero-based `shard` and `slot` (position in the shard).

    Shard sizes differ by at most one row. Assignment ignores column values, so nulls, long texts and duplicates need
    no special handling, and duplicate rows are assigned separately. The result is deterministic for the same files and
    seed, and sorted by shard and slot: `write.partitionBy("shard")` produces files whose names sort in slot order.
    """
    return _shuffle_into_shards(spark.read.parquet(path), shards, seed)


def shard_rows(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard a DataFrame like `shard_table`, materializing it first so row positions survive executor loss."""
    return _shuffle_into_shards(materialize(rows), shards, seed)


def sample_communication_matrix(
    block_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample the number of rows each block sends to each shard under a uniform random permutation."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(block_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for block, remaining_rows in enumerate(block_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[block, shard] = assigned = _sample_hypergeometric(
                capacity, remaining_capacity, remaining_rows, rng
            )
            capacities[shard] -= assigned
            remaining_rows -= assigned
    return matrix


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute `index` within [0, size) using a keyed swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index, swap_or_not)


def _shuffle_into_shards(df: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    metadata = df.metadataColumn("_metadata")
    rows = pack_columns(df, path=metadata["file_path"], index=metadata["row_index"])
    files = materialize(_assign_files_to_blocks(rows, max(1, _MATRIX_CELLS // shards)))
    blocks = sorted(
        files.groupBy("block")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("files"))
        .collect()
    )
    block_sizes = [block.rows for block in blocks]
    total_rows = sum(block_sizes)
    shard_sizes = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    matrix = sample_communication_matrix(block_sizes, shard_sizes, seed)

    def get_by_block(values: np.ndarray) -> Column:
        return array_literal(values.tolist(), "array<array<long>>")[F.col("block")]

    def get_by_shard(values: Sequence[int]) -> Column:
        return array_literal(list(map(int, values)), "array<long>")[F.col("shard")]

    ends = get_by_block(matrix.cumsum(1))
    offsets = get_by_block(matrix.cumsum(0) - matrix.cumsum(1))
    block_key, shard_key = (
        F.xxhash64(F.lit(seed), F.lit(name), name) for name in ("block", "shard")
    )
    assigned = (
        _with_file_entries(rows, files, sum(block.files for block in blocks))
        .withColumn(
            "drawn",
            permute_index(
                F.col("rows_before") + F.col("index"), ends[shards - 1], block_key
            ),
        )
        .withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("drawn"))))
        .withColumn(
            "slot",
            permute_index(
                F.col("drawn") + offsets[F.col("shard")],
                get_by_shard(shard_sizes),
                shard_key,
            ),
        )
    )
    num_partitions = max(
        shuffle_partitions(df.sparkSession),
        estimated_size_bytes(df) // _STORED_BYTES_PER_TASK,
    )
    partition_id = (get_by_shard(np.cumsum([0, *shard_sizes])) + F.col("slot")) / (
        total_rows // num_partitions + 1
    )
    shuffled = unpack_columns(assigned, "shard", "slot").repartitionById(
        num_partitions, partition_id.cast("int")
    )
    return shuffled.sortWithinPartitions("shard", "slot")


def _assign_files_to_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per `file` with its row `count`, `block`, and row offset within the block (`rows_before`)."""
    files = (
        rows.groupBy("path")
        .count()
        .withColumn("block", F.ntile(num_blocks).over(Window.orderBy("path")) - 1)
    )
    running_count = F.sum("count").over(Window.partitionBy("block").orderBy("path"))
    return files.select(
        _file_key(),
        "count",
        "block",
        (running_count - F.col("count")).alias("rows_before"),
    )


def _file_key() -> Column:
    return F.unhex(F.md5("path")).alias("file")


def _with_file_entries(rows: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    """Broadcast-join the file entries. If there are too many, shuffle all rows except those of the largest files."""
    rows = rows.select("*", _file_key())
    if file_count <= _BROADCAST_FILES:
        return rows.join(F.broadcast(files), "file")
    return skew_aware_join(rows, files, "file", "count")


def _sample_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample by inverse CDF, as NumPy is limited to a billion items. The truncated tails are below double precision."""
    mean = draws * good / max(good + bad, 1)
    half_width = 10 * math.sqrt(mean) + 40
    lower = max(0, draws - bad, int(mean - half_width))
    upper = min(draws, good, int(mean + half_width))
    successes = np.arange(lower, upper, dtype=float)
    pmf_ratios = (
        (good - successes)
        * (draws - successes)
        / ((successes + 1) * (bad - draws + successes + 1))
    )
    log_pmf = np.concatenate(([0], np.log(pmf_ratios).cumsum()))
    cumulative_mass = np.exp(log_pmf - log_pmf.max()).cumsum()
    return lower + int(
        np.searchsorted(cumulative_mass, rng.random() * cumulative_mass[-1])
    )
