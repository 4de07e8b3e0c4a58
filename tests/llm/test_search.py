"""Tests that M-tree search returns exactly the same results as brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from ledgerloom.llm.mtree import BestFirstSearch, Hits, MTree
from ledgerloom.llm.reports import build_neighbour_report
from ledgerloom.llm.search import Forest, quantize_embeddings
from ledgerloom.statements import load_statement
from tests.compare import assert_rows_equal
from tests.llm.made_up import EMBEDDING_SCHEMA, with_clashing_columns
from tests.made_up import frame


def brute_force(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = (
            (-sum(map(math.prod, zip(query, vector, strict=False))), key)
            for key, vector in rows
        )
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        results += [
            (query_id, rank, key, -negated_score)
            for rank, (negated_score, key) in enumerate(top_k, 1)
        ]
    return results


def clustered(random: np.random.Generator) -> np.ndarray:
    centres = random.normal(size=(40, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (centres.repeat(50, 0) + random.normal(0, 5, (2000, 8))).astype(np.int64)


SHAPES = {
    "clusters": clustered,
    "ties": lambda random: random.integers(-1, 2, (900, 3)),
    "copies": lambda random: np.ones((700, 4), np.int64),
    "zeros": lambda random: np.zeros((100, 2), np.int64),
    "uneven lengths": lambda random: random.integers(-9, 9, (900, 5))
    * 10 ** random.integers(0, 8, (900, 1)),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_sequential_tree_searches_match_brute_force(shape):
    vectors = SHAPES[shape](np.random.default_rng(1))
    ids = np.arange(len(vectors))[::-1]
    hits = Hits.none(ids[::30], vectors[::30], 5)
    for offset in (0, 1):
        BestFirstSearch(
            MTree.bulk_load(ids[offset::2], vectors[offset::2], 8), hits
        ).run()
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    assert hits.found().tolist() == [
        [query_id, *hit] for query_id, _, *hit in brute_force(rows, rows[::30], 5)
    ]


def test_pruning_skips_most_distance_computations_on_clustered_data():
    vectors = clustered(np.random.default_rng(1))
    ids = np.arange(2000)
    tree = MTree.bulk_load(ids, vectors, 32)
    assert np.bincount(tree.page).max() <= 32
    assert (
        BestFirstSearch(tree, Hits.none(ids[::20], vectors[::20], 5)).run()
        < 0.15 * 100 * 2000
    )


def test_edge_case_rows_across_multiple_trees_and_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(2).integers(-3, 3, (200, 4)).tolist())
    )
    valid_rows += [
        (200, []),
        (201, [9]),
        (202, [1] * 300),
        (7, [3, 3, 3, 3]),
        *[(203, [9, 9, 9, 9])] * 100,
    ]
    invalid_rows = [
        (300, None),
        (301, [None, 1.0]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [9.0]),
    ]
    input_rows = [
        (key, [(value + 0.5) / 256 for value in vector]) for key, vector in valid_rows
    ] + invalid_rows
    vectors_df = quantize_embeddings(
        with_clashing_columns(frame(spark, EMBEDDING_SCHEMA, input_rows))
    )
    actual_df = Forest.build(vectors_df, 4, tree_size=60, page_size=4).top_k(
        vectors_df, 4, block_size=80
    )
    assert_rows_equal(
        actual_df, brute_force(valid_rows, list(dict(valid_rows).items()), 4)
    )


def test_top_k_with_fewer_than_k_candidates(spark):
    vectors_df = quantize_embeddings(
        frame(spark, EMBEDDING_SCHEMA, [(0, [1.0]), (1, [-1.0])])
    )
    assert_rows_equal(
        Forest.build(vectors_df).top_k(vectors_df, 5),
        [(0, 1, 1, -65_536), (1, 1, 0, -65_536)],
    )


def test_neighbour_report_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows_equal(
            build_neighbour_report(spark, corpus),
            connection.sql(load_statement("highest_inner_products")).fetchall(),
        )
