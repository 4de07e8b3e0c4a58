"""Tests for spot signatures, Jaccard similarity and duplicate classes against a pure-Python reference."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.spot_matching import find_duplicate_classes
from ledgerloom.llm.spotsigs import (
    COMMON_WORDS,
    fingerprint,
    pruned_jaccard,
    spot_signatures,
    with_signatures,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    document,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.made_up import frame
from tests.test_graph import reference_component_labels


def signatures(
    text: str | None, chain_length: int = 2, spot_distance: int = 1
) -> frozenset[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(COMMON_WORDS)
    has_no_anchors = anchors.isdisjoint(words)
    signature_set = set()
    next_words = []
    for word in reversed(words):
        if has_no_anchors or word in anchors:
            signature_set.add((word, *next_words[spot_distance - 1 :: spot_distance]))
        if word not in anchors:
            next_words = [word, *next_words][: chain_length * spot_distance]
    return frozenset(signature_set)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def near_duplicate_texts(rng: random.Random, count: int) -> list[str]:
    """Generate variants of one text by randomly truncating it and replacing a few words."""
    words, texts = random_text(rng, 120).split(), []
    for _ in range(count):
        edit_positions = rng.sample(range(120), rng.randrange(8))
        texts.append(
            " ".join(
                random_text(rng, 1) if i in edit_positions else words[i]
                for i in range(rng.randint(70, 120))
            )
        )
    return texts


def test_page_boilerplate_does_not_affect_signatures(spark):
    article = "The minister said that a record harvest is likely soon"
    pages_df = documents(
        spark,
        [
            article,
            f"HOME | SPORT | LOGIN\n{article.upper()}!\nShare Print",
            "The cat sat",
        ],
    )
    fingerprints = [
        value
        for (value,) in collect_rows(
            with_signatures(pages_df).select(fingerprint(F.col("signatures")))
        )
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_signatures_match_reference_on_edge_case_rows(spark, odd_corpus):
    signatures_df = with_signatures(Corpus(spark, odd_corpus).documents)
    actual = collect_rows(
        signatures_df.select(
            "text", F.size("signatures"), fingerprint(F.col("signatures"))
        )
    )
    assert len(actual) == len(edge_case_documents())
    assert all(
        size == len(signatures(text)) and "\n" not in doc_fingerprint
        for text, size, doc_fingerprint in actual
    )
    assert len({doc_fingerprint for *_, doc_fingerprint in actual}) == len(
        {signatures(text) for text, *_ in actual}
    )


@pytest.mark.parametrize(
    ("threshold", "chain", "distance"), [(0, 2, 1), (0.6, 3, 2), (0.8, 2, 1), (1, 1, 1)]
)
def test_only_pairs_below_threshold_are_pruned(spark, threshold, chain, distance):
    pairs = list(
        combinations(
            [
                *near_duplicate_texts(random.Random(5), 20),
                "",
                "?",
                "the",
                "no anchors",
                "No, anchors.",
            ],
            2,
        )
    )
    signature_cols = (
        spot_signatures(F.col(side), chain_length=chain, spot_distance=distance)
        for side in ("one", "other")
    )
    actual_df = frame(spark, "one string, other string", pairs).select(
        "*", pruned_jaccard(*signature_cols, threshold)
    )
    exact = {
        pair: jaccard(*(signatures(text, chain, distance) for text in pair))
        for pair in pairs
    }
    assert_rows_equal(
        actual_df,
        [(*pair, exact[pair] if exact[pair] >= threshold else None) for pair in pairs],
    )


def test_duplicate_classes_match_all_pairs_comparison(spark):
    rng = random.Random(6)
    texts = [
        *near_duplicate_texts(rng, 90),
        *near_duplicate_texts(rng, 25),
        *near_duplicate_texts(rng, 6),
    ]
    rows = [
        *edge_case_documents(),
        *(document(doc_id, text) for doc_id, text in enumerate(texts, 100)),
    ]
    signature_sets = [signatures(text) for _, text, *_ in rows]
    edges = [
        (i, j)
        for i in range(len(rows))
        for j in range(i + 1)
        if jaccard(signature_sets[i], signature_sets[j]) >= 0.8
    ]
    labels = reference_component_labels(edges)
    ids_by_label = {
        label: [
            rows[i][0] for i in labels if labels[i] == label and rows[i][0] is not None
        ]
        for label in labels
    }
    assert 5 < len({labels[i] for i in range(len(rows) - len(texts), len(rows))}) < 100
    actual_df = find_duplicate_classes(
        with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, rows)), tile_size=8
    )
    assert_rows_equal(
        actual_df,
        [
            (row[0], min(ids_by_label[labels[i]], default=None))
            for i, row in enumerate(rows)
        ],
    )


def test_empty_input_has_no_duplicate_classes(spark):
    assert find_duplicate_classes(documents(spark, [])).isEmpty()
