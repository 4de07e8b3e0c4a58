"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

The unlabelled corpus is a mixture of good (positive) and bad (negative) documents. The positive fraction, or class
prior, is estimated first (best-bin estimation; Garg et al., 2021). The prior lets the negative-class risk be expressed
without negative examples, and the classifier minimises that unbiased risk, clamped at zero (Kiryo et al., 2017).

Training uses every unlabelled document. They are hash-partitioned into blocks of bounded size, a task fits each block
against the trusted sample, and the fitted parameters are averaged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lists_to_matrix, matrix_to_lists, apply_batch_udf
from ledgerloom.llm.columns import skew_aware_join, document_text
from ledgerloom.llm.descent import minimise, sigmoid
from ledgerloom.llm.quality_features import WORD_BUCKETS, extract_quality_features
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.scratch import materialize, release

_MIN_FEATURE_SPREAD = 0.02
_WORD_SCALE = 0.2
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class Norm:
    """A feature scaler fitted on trusted documents. The model is linear in a text's scaled deviations from them."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "Norm":
        """Fit the scaler on the trusted documents' features."""
        return cls(
            np.median(features, 0), features.std(0) + np.float32(_MIN_FEATURE_SPREAD)
        )

    def departures(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept, positive and negative text-statistic deviations, and word-frequency deviations."""
        text_stats, word_freqs = np.hsplit(
            np.arcsinh((features - self.centre) / self.spread), [-WORD_BUCKETS]
        )
        return np.hstack(
            (
                np.ones_like(text_stats[:, :1]),
                text_stats.clip(0),
                (-text_stats).clip(0),
                word_freqs * _WORD_SCALE,
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1. A model with no training data has no `norm` and scores every text 0.5."""

    prior: float = 1.0
    norm: Norm | None = None
    weights: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score how likely each text is to be of good quality."""
        if self.norm is None:
            return pa.repeat(0.5, len(texts))
        return pa.array(
            sigmoid(
                (
                    self.norm.departures(extract_quality_features(texts)) * self.weights
                ).sum(1)
            )
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 8192,
    block_size: int = 16_384,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model on all `docs`, with `trusted` identifying the known good ones by `doc_id`.

    Up to `max_trusted` of those, sampled by hash, represent the positive class. If given, `prior` replaces the
    estimate. Duplicate rows count once. Null ids are never trusted, and ids with no matching document are ignored.
    """
    spark = docs.sparkSession
    features = apply_batch_udf(
        spark,
        lambda texts: matrix_to_lists(extract_quality_features(texts)),
        document_text(),
        "array<float>",
    )
    doc_features = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("lot"),
            features.alias("features"),
        )
    )
    trusted_hashes = (
        doc_features.select("doc_id", "lot")
        .distinct()
        .join(trusted.select("doc_id"), "doc_id", "semi")
    )
    sampled_hashes = F.broadcast(
        trusted_hashes.select("lot").orderBy("lot").limit(max_trusted)
    )
    sample = (
        doc_features.join(sampled_hashes, "lot", "semi")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    model = QualityModel()
    if len(sample):
        raw_features = lists_to_matrix(sample["features"], len(sample["features"][0]))
        norm = Norm.of(raw_features)
        good = norm.departures(raw_features)
        averages = (
            _deduplicate_features(doc_features)
            .withColumn("block", F.pmod("lot", doc_features.count() // block_size + 1))
            .repartition(shuffle_partitions(spark), "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: _fit_block(block, good, norm, prior),
                "place long, value double",
            )
            .groupBy("place")
            .agg(F.avg(F.col("value").cast("decimal(18,9)")).cast("double"))
        )
        params = np.array([value for _, value in sorted(averages.collect())])
        model = QualityModel(float(params[0]), norm, params[1:])
    release(doc_features)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` for the full text. It depends only on the text, and null text is scored as empty."""
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of unlabelled rows that are positive.

    A ranker is trained on one fold to separate the two sets. Above some score cutoff, all unlabelled rows in the
    held-out fold are positive, so the prior is the fraction of unlabelled rows above it divided by the fraction of
    trusted rows above it. The cutoff minimises an upper confidence bound on that ratio. The two folds are then
    swapped and the estimates averaged.
    """
    estimates = []
    for train_fold, holdout_fold in (
        ((0, 1), (1, 0)) if min(len(good), len(unlabelled)) > 1 else ()
    ):
        ranker = _fit_ranker(good[train_fold::2], unlabelled[train_fold::2])
        cutoffs, unlabelled_scores = np.sort(good[holdout_fold::2] @ ranker), np.sort(
            unlabelled[holdout_fold::2] @ ranker
        )
        good_above, unlabelled_above = (
            1 - np.searchsorted(scores, cutoffs) / len(scores)
            for scores in (cutoffs, unlabelled_scores)
        )
        error_margin = 2 * (len(cutoffs) ** -0.5 + len(unlabelled_scores) ** -0.5)
        estimates.append(
            (unlabelled_above / good_above)[
                ((unlabelled_above + error_margin) / good_above).argmin()
            ]
        )
    return float(np.mean(estimates or [1]).clip(0.01, 1))


def non_negative_risk_gradient(
    weights: np.ndarray, good: np.ndarray, unlabelled: np.ndarray, prior: float
):
    """Compute the gradient of prior * E_good[1 - s] + max(0, E_unlabelled[s] - prior * E_good[s]) for score s.

    The second term is the negative-class risk. It is clamped because it could only fall below zero by overfitting.
    """
    good_scores = sigmoid(good @ weights)
    unlabelled_scores = sigmoid(unlabelled @ weights)
    good_gradient = prior * (good_scores * (1 - good_scores)) @ good / len(good)
    if unlabelled_scores.mean() <= prior * good_scores.mean():
        return -good_gradient
    return (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(
        unlabelled
    ) - 2 * good_gradient


def _score(docs: DataFrame, model: QualityModel) -> Column:
    return apply_batch_udf(docs.sparkSession, model.scores, document_text(), "double")


def _deduplicate_features(doc_features: DataFrame) -> DataFrame:
    """Deduplicate features by document hash (`lot`), shuffling only the few duplicated rows."""
    duplicate_counts = materialize(
        doc_features.groupBy("lot").count().filter("count > 1")
    )
    joined = skew_aware_join(
        doc_features.select("lot", "features"), duplicate_counts, "lot", "count", "left"
    )
    return (
        joined.filter("count IS NULL")
        .union(joined.filter("count > 1").dropDuplicates(["lot"]))
        .drop("count")
    )


def _fit_block(
    block: pa.Table, good: np.ndarray, norm: Norm, prior: float | None
) -> pa.Table:
    unlabelled = norm.departures(
        lists_to_matrix(block.sort_by("lot")["features"], len(norm.centre))
    )
    prior = estimate_prior(good, unlabelled) if prior is None else prior
    risk_gradient = partial(
        non_negative_risk_gradient, good=good, unlabelled=unlabelled, prior=prior
    )
    weights = _fit(risk_gradient, good[0], 1e-4 + 0.2 / len(good))
    return pa.table(
        {"place": np.arange(len(weights) + 1), "value": np.append(prior, weights)}
    )


def _fit_ranker(good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        good_term = (1 - sigmoid(good @ weights)) @ good / len(good)
        return sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - good_term

    return _fit(gradient, good[0], 10 / len(good))


def _fit(gradient, weights_template: np.ndarray, ridge_penalty: float) -> np.ndarray:
    """Minimise a risk plus a ridge penalty on all weights except the intercept."""
    decay = np.full_like(weights_template, ridge_penalty)
    decay[0] = 0
    return minimise(
        lambda weights: gradient(weights) + decay * weights,
        np.zeros_like(weights_template),
        _TRAINING_STEPS,
        rate=0.1,
    )
