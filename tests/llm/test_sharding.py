"""Tests that shuffling rows into shards is exact, uniform and deterministic."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import sharding
from ledgerloom.llm.reports import shard_report
from ledgerloom.llm.sharding import (
    sample_communication_matrix,
    permute_index,
    shard_rows,
)
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.made_up import edge_case_documents


def round_robin_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


def test_edge_case_rows_fill_shards_without_gaps(spark, odd_corpus):
    report_df = shard_report(spark, odd_corpus)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in edge_case_documents()
    ]
    digests = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert_rows_equal(report_df.drop("shard", "slot"), digests)
    assert_rows_equal(
        report_df.select("shard", "slot"), round_robin_positions(len(encoded), 16)
    )


def test_shards_are_independent_of_input_splits_and_join_strategy(
    spark, monkeypatch, configure, odd_corpus
):
    baseline = collect_rows(shard_report(spark, odd_corpus))
    monkeypatch.setattr(sharding, "_BROADCAST_FILES", 0)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_rows(shard_report(spark, odd_corpus)) == baseline


def test_skewed_input_gives_same_shards_above_broadcast_file_limit(
    spark, monkeypatch, as_if_large
):
    df = spark.range(500, numPartitions=1).union(spark.range(500, 560, numPartitions=4))
    baseline = collect_rows(shard_rows(df, shards=3))
    monkeypatch.setattr(sharding, "_BROADCAST_FILES", 2)
    assert collect_rows(shard_rows(df, shards=3)) == baseline


def test_sharding_uses_a_single_shuffle(spark, as_if_large, odd_corpus):
    assert physical_plan(shard_report(spark, odd_corpus)).count(") Exchange") == 1


def test_fewer_rows_than_shards(spark):
    assert_rows_equal(
        shard_rows(spark.range(3), shards=5).drop("id"), round_robin_positions(3, 5)
    )


def test_written_shards_are_in_slot_order_and_well_shuffled(spark, tmp_path):
    shard_rows(spark.range(4001, numPartitions=7), shards=2).write.partitionBy(
        "shard"
    ).parquet(str(tmp_path / "out"))
    for shard, size in enumerate([2001, 2000]):
        shard_table = pq.read_table(
            sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        )
        assert shard_table["slot"].to_pylist() == list(range(size))
        assert abs(np.corrcoef(shard_table["slot"], shard_table["id"])[0, 1]) < 0.08
        assert np.mean(shard_table["id"]) == pytest.approx(2000, abs=80)


def test_matrix_cells_are_hypergeometric():
    frequencies = Counter(
        sample_communication_matrix([3, 4, 5], [6, 2, 4], seed)[1, 2]
        for seed in range(3000)
    )
    for row_count in range(5):
        probability = (
            math.comb(4, row_count) * math.comb(8, 4 - row_count) / math.comb(12, 4)
        )
        assert frequencies[row_count] / 3000 == pytest.approx(probability, abs=0.03)


def test_matrix_margins_are_exact_for_billions_of_rows():
    block_sizes = [5 * 10**9, 0, 7 * 10**9 + 1]
    shard_sizes = [4 * 10**9 + 1, 4 * 10**9, 4 * 10**9]
    matrix = sample_communication_matrix(block_sizes, shard_sizes, seed=1)
    assert (matrix.sum(1).tolist(), matrix.sum(0).tolist()) == (
        block_sizes,
        shard_sizes,
    )
    assert matrix[0] == pytest.approx(5e9 / 3, rel=1e-3)


def test_permutations_are_approximately_uniform(spark):
    permutation_col = F.transform(
        F.lit([0, 1, 2, 3]).cast("array<long>"),
        lambda index: permute_index(index, F.lit(4), F.col("id")),
    )
    frequencies = Counter(
        tuple(permutation)
        for (permutation,) in collect_rows(spark.range(4800).select(permutation_col))
    )
    assert len(frequencies) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in frequencies
    )
    assert 140 < min(frequencies.values()) <= max(frequencies.values()) < 260
