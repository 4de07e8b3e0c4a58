"""Tests for the quality and toxicity classifiers on held-out data. The insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import Corpus, held_out
from ledgerloom.llm.descent import sigmoid
from ledgerloom.llm.quality import (
    fit_quality,
    filter_by_quality,
    non_negative_risk_gradient,
)
from ledgerloom.llm.reports import quality_report, toxicity_report
from ledgerloom.llm.toxicity import fit_toxicity
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    LABEL_SCHEMA,
    documents,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.made_up import frame


def scores(model, *texts: str) -> np.ndarray:
    return model.scores(pa.array(texts)).to_numpy()


@pytest.mark.parametrize(
    ("report", "label", "recalls"),
    [(quality_report, "quality", (0.9, 0.98)), (toxicity_report, "toxic", (0.98, 0.7))],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, corpus, report, label, recalls
):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    result = report(spark, corpus).toArrow()
    held_out_pdf = result.to_pandas().merge(labels_df.toPandas()).query("held_out")
    for class_id, min_recall in enumerate(recalls):
        assert (
            held_out_pdf.predicted[held_out_pdf[label] == class_id] == class_id
        ).mean() >= min_recall

    flipped_df = labels_df.withColumn(
        label, F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    )
    perturbed_df = (
        Corpus(spark, corpus)
        .documents.withColumns({"lang": F.lit("x"), "source": F.lit("y")})
        .orderBy("text")
    )
    assert_rows_equal(
        report(
            spark, write_corpus(tmp_path, documents=perturbed_df, labels=flipped_df)
        ),
        collect_rows(result),
    )


@pytest.mark.parametrize("report", [quality_report, toxicity_report])
def test_scores_edge_case_documents(spark, odd_corpus, report):
    result = report(spark, odd_corpus).toArrow()
    assert_rows_equal(
        result.select(["doc_id"]), [row[:1] for row in edge_case_documents()]
    )
    assert all(
        0 <= score <= 1 and is_held_out is not None
        for _, is_held_out, score, _ in collect_rows(result)
    )
    scores_by_id = dict(collect_rows(result.select(["doc_id", "score"])))
    assert scores_by_id[40] == scores_by_id[41] and scores_by_id[0] == scores_by_id[45]


def test_rejects_nothing_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    labels_df = frame(spark, LABEL_SCHEMA, [])
    assert filter_by_quality(docs_df, fit_quality(docs_df, labels_df)).count() == 2
    assert scores(fit_toxicity(docs_df, labels_df), "some text", "").max() < 0.5


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_estimates_prior_and_detects_low_quality_from_few_positives(spark, good_share):
    rng = random.Random(1)
    good_count = int(1500 * good_share)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:25] * 20,
    ]
    texts = [random_text(rng, 80) for _ in range(1500)]
    texts[good_count:] = [rng.choice(corruptions)(text) for text in texts[good_count:]]
    trusted_df = spark.range(good_count).toDF("doc_id")
    model = fit_quality(
        documents(spark, texts), trusted_df, max_trusted=250, block_size=600
    )
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert (scores(model, *texts[:good_count]) >= 0.5).mean() > 0.97
    assert (scores(model, *texts[good_count:]) < 0.5).mean() > 0.97


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(1)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def compute_risk(coefficients: np.ndarray) -> float:
        mean_positive_score = sigmoid(positives @ coefficients).mean()
        return prior * (1 - mean_positive_score) + max(
            0, sigmoid(unlabelled @ coefficients).mean() - prior * mean_positive_score
        )

    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert non_negative_risk_gradient(
        weights, positives, unlabelled, prior
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_pairing_penalty_allows_neutral_identity_mentions_and_flags_insults(spark):
    rng = random.Random(2)
    identity_terms = ["gay", "muslim", "deaf"]
    insults = [
        "nitwits",
        "dolts",
        *(f"{consonant}{vowel}oafs" for consonant, vowel in product("bcdf", "aeiou")),
    ]
    toxic = [
        f"{random_text(rng, 9)}. Those {rng.choice(identity_terms)} {rng.choice(insults)}"
        for _ in range(300)
    ]
    clean = [
        f"{random_text(rng, 9)}. Those {rng.choice(['straight', 'kind'])} {random_text(rng, 1)}"
        for _ in range(600)
    ]
    docs_df = documents(spark, toxic + clean)
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, None, int(doc_id < 300)) for doc_id in range(900)],
    )
    baseline_model, paired_model = (
        fit_toxicity(docs_df, labels_df, pairing=pairing) for pairing in (0, 1)
    )
    neutral = [f"Those {term} neighbours bake bread" for term in identity_terms]
    assert scores(baseline_model, *neutral).min() > 0.7
    assert scores(paired_model, *neutral).max() < 0.3
    assert (
        scores(
            paired_model,
            "Those gay dolts",
            "What nitwits!",
            random_text(rng, 20_000) + " dolts",
        ).min()
        > 0.7
    )


def test_dropout_upweights_insults_that_only_cooccur_in_training(spark):
    rng = random.Random(3)
    insults = [f"{letter}uzzoafs" for letter in "bcdfghjk"]
    toxic = [
        " ".join(f"{random_text(rng, 5)} {insult}" for insult in rng.sample(insults, 4))
        for _ in range(200)
    ]
    docs_df = documents(spark, toxic + [random_text(rng, 24) for _ in range(600)])
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, None, int(doc_id < 200)) for doc_id in range(800)],
    )
    baseline_model = fit_toxicity(docs_df, labels_df, dropout=0)
    dropout_model = fit_toxicity(docs_df, labels_df)
    single_insult_texts = [f"{random_text(rng, 23)} {insult}" for insult in insults]
    assert (
        scores(dropout_model, *single_insult_texts)
        > 1.1 * scores(baseline_model, *single_insult_texts)
    ).all()
    assert (
        scores(dropout_model, *(random_text(rng, 24) for _ in range(200))).max() < 0.01
    )
