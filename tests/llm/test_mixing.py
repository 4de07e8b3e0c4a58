"""Tests that data mixes meet their targets as closely as sort-based selection, and are nested across budgets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import named_weights, plan_mixes
from ledgerloom.llm.reports import mix_report, plan_source_mix
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.made_up import DOCUMENT_SCHEMA, document, edge_case_documents
from tests.made_up import frame


def reference_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_reports_sizes_and_targets_for_edge_case_documents(
    spark, odd_corpus, as_if_large
):
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source, _ in edge_case_documents()
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_capped_targets(
        source_sizes, {"": 5, "books": 2, "web": 1, None: 5}, source_sizes.total()
    )
    report = mix_report(spark, odd_corpus).toArrow()
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in doc_sizes
    ]
    assert_rows_equal(report.drop(["taken", "copies"]), expected)
    assert all(
        taken in (0, size, 2 * size, 3 * size)
        for size, taken in collect_rows(report.select(["size", "taken"]))
    )


def test_source_without_words_does_not_shift_weight_assignment(spark):
    blank_docs = [document(0, " ", "a"), document(1, None, "a")]
    other_docs = [
        document(doc_id, "one two", "bc"[doc_id % 2]) for doc_id in range(2, 62)
    ]
    docs_df = frame(spark, DOCUMENT_SCHEMA, blank_docs + other_docs)
    copies_df = (
        plan_source_mix(docs_df)
        .with_copies(docs_df)
        .groupBy("source", "target")
        .sum("copies")
    )
    assert_rows_equal(copies_df, [("a", 0.0, 0), ("b", 80.0, 40), ("c", 40.0, 20)])


def test_mixes_meet_targets_within_half_a_document_and_are_nested(spark):
    rng = random.Random(2)
    weights = {"hot": 1, "mid": 1, None: 0.5, "rare": 9, "unwanted": 0, "blank": 4}
    sources = (
        ["hot"] * 9000 + ["mid"] * 2000 + [None] * 900 + ["rare"] * 9 + ["unwanted"] * 9
    )
    rows = [
        document(doc_id, "w " * rng.randint(0, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = frame(spark, DOCUMENT_SCHEMA, [*rows, document(-1, "", "blank")])
    source_sizes = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(text) // 2
    budgets = (0, 0.2, 1.0, 9.0)
    previous_copies = Counter()
    for budget, mix in zip(
        budgets, plan_mixes(docs_df, named_weights(weights), budgets), strict=True
    ):
        sampled = collect_rows(mix.take(docs_df).select("doc_id", "source", "n_chars"))
        for source, target in reference_capped_targets(
            source_sizes, weights, budget * source_sizes.total()
        ).items():
            assert sum(
                length // 2 for _, doc_source, length in sampled if doc_source == source
            ) == pytest.approx(target, abs=5.5)
        copies = Counter(doc_id for doc_id, *_ in sampled)
        assert previous_copies <= copies and max(copies.values(), default=0) <= 3
        previous_copies = copies


def test_sampling_avoids_sort_and_shuffle_and_is_independent_of_partitioning(
    spark, corpus
):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    (mix,), (repartitioned_mix,) = (
        plan_mixes(df, F.sqrt("source_size"), size=F.col("n_chars"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert "Sort" not in physical_plan(
        mix.take(docs_df)
    ) and ") Exchange" not in physical_plan(mix.take(docs_df))
    assert_rows_equal(
        mix.take(docs_df).select("doc_id"),
        collect_rows(repartitioned_mix.take(docs_df).select("doc_id")),
    )
