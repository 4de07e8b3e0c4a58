"""Tests that SimHash near-duplicate groups match an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.bit_slices import find_close_pairs
from ledgerloom.llm.reports import build_near_duplicate_report
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    document,
    documents,
    edge_case_documents,
    random_text,
)
from tests.made_up import frame
from tests.test_graph import reference_component_labels


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's `doc_id`, its fingerprint and the minimum id in its connected component."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    labels = {value: value for _, value in fingerprints} | reference_component_labels(
        close({value for _, value in fingerprints}, 2)
    )

    def find_min_doc_id(value: int) -> int | None:
        return min(
            (
                key
                for key, other in fingerprints
                if labels[other] == labels[value] and key is not None
            ),
            default=None,
        )

    return [(doc_id, value, find_min_doc_id(value)) for doc_id, value in fingerprints]


def clustered_fingerprints(size: int) -> np.ndarray:
    """Generate distinct fingerprints within a small Hamming distance of one of three centres."""
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(size)
    )
    return np.array(
        sorted({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison(radius):
    fingerprints = np.append(clustered_fingerprints(300), [np.uint64(5)] * 2)
    bucket_ends = np.repeat(
        [1, 64, 129, len(fingerprints)], [1, 63, 65, len(fingerprints) - 129]
    )
    candidate_pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    )
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        list(zip(*find_close_pairs(fingerprints, bucket_ends, radius), strict=True))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(600).view(np.int64).tolist()
    edges_df = build_fingerprint_edges(
        frame(spark, "fingerprint long", [(value,) for value in fingerprints]),
        2,
        bucket_size=24,
    )
    assert reference_component_labels(
        collect_rows(edges_df)
    ) == reference_component_labels(close(fingerprints, 2))


def test_report_matches_reference_on_edge_case_rows(spark, odd_corpus):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(edge_case_documents())
    ]
    assert_rows_equal(build_near_duplicate_report(spark, odd_corpus), expected)


def test_successive_edits_are_grouped_transitively(spark):
    rng, texts = random.Random(4), []
    words = random_text(rng, 400).split()
    for _ in range(80):
        words[rng.randrange(400)] = random_text(rng, 1)
        texts.append(" ".join(words))
    expected = [
        (doc_id, group_id)
        for doc_id, _, group_id in reference_groups(list(enumerate(texts)))
    ]
    assert 1 < len({group_id for _, group_id in expected}) < 60
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)).drop("fingerprint"),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected = [
        document(*row)
        for row in [
            (1, "one text"),
            (1, "same id"),
            (2, None),
            (None, "alone"),
            (9, "b"),
        ]
    ]
    duplicates = [
        *[expected[0]] * 50,
        document(5, "ONE\ttext"),
        document(3, " "),
        document(None, "b"),
        expected[3],
    ]
    assert_rows_equal(
        drop_near_duplicates(frame(spark, DOCUMENT_SCHEMA, duplicates + expected)),
        expected,
    )
