"""Toxicity classifier with identity-term bias mitigation.

The model is a sparse logistic regression over cues: unigram, prefix and bigram features that predict toxicity.
Abuse often names its target, so identity terms would become cues too. Counterfactual logit pairing (Garg et al., 2019)
prevents that by swapping the identity terms in each labelled sentence and penalising any change in the logit.
Weights are non-negative, so a short toxic passage is not diluted by a long surrounding text.

Insults tend to co-occur, so a plain fit would rely on a few of them and give the rest too little weight to flag a text
on their own. Each training step therefore applies feature dropout to the toxic examples.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    Words,
    hash_strings,
    to_list_array,
    run_indices_and_positions,
    apply_batch_udf,
)
from ledgerloom.llm.columns import document_text
from ledgerloom.llm.descent import minimise, sigmoid
from ledgerloom.sources.scratch import materialize, release

# Identity terms covering gender and sexuality, origin, religion, age and disability.
IDENTITY_TERMS = tuple("""
    woman women man men female male gay gays lesbian lesbians bisexual queer straight heterosexual homosexual
    trans transgender nonbinary
    black white asian asians african africans arab arabs european hispanic latino latina mexican mexicans
    indian chinese japanese american indigenous immigrant immigrants refugee refugees
    muslim muslims jew jews jewish christian christians catholic catholics protestant hindu hindus buddhist buddhists
    sikh sikhs atheist atheists
    elderly teenage blind deaf disabled autistic
    """.split())

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIXED_POINT_SCALE = 1000
_SKETCH_SIZE = 8
_SWAPS_PER_SENTENCE = 4
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is `bias` plus the sum of weight * log2(1 + count) over the cues in a text."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        feature_matrix = _Occurrences.of(
            _find_cue_indices(texts, self.cues), len(self.cues)
        )
        return pa.array(sigmoid(self.bias + feature_matrix.times(self.weights)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    max_cues: int = 8192,
    max_pairs: int = 100_000,
    pairing: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    dropout: float = 0.2,
) -> ToxicityModel:
    """Train a toxicity model on `docs`, using `labels` that map `doc_id` to `toxic` (1 or 0).

    Training uses a hash-based sample of up to `max_per_class` documents per class, the `max_cues` most predictive cues
    and the `max_pairs` most frequent counterfactual differences. `pairing` scales the logit pairing penalty, and
    `dropout` is the fraction of cues dropped per step. Null labels and ids are ignored, an id with both labels counts
    as toxic, and texts are deduplicated. Without toxic examples, all texts score below 0.5.
    """
    spark = docs.sparkSession
    sample = _sample_labelled_docs(docs, labels, max_per_class)
    cues = _select_predictive_cues(sample, max_cues)

    def find_cues(text_col: str) -> Column:
        return apply_batch_udf(
            spark,
            partial(_find_cue_indices, cues=cues["feature"].to_numpy()),
            F.col(text_col),
            "array<int>",
        )

    examples = (
        sample.select("doc_id", "toxic", find_cues("text").alias("cues"))
        .toArrow()
        .sort_by("doc_id")
    )
    cue_diffs = (
        generate_counterfactuals(sample, identity_terms)
        .select(
            find_cues("sentence").alias("before"), find_cues("swapped").alias("after")
        )
        .groupBy(
            F.array_except("before", "after").alias("lost"),
            F.array_except("after", "before").alias("gained"),
        )
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(max_pairs)
        .toArrow()
    )
    release(sample)
    params = _fit(examples, cue_diffs, cues["evidence"].to_numpy(), pairing, dropout)
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        cues["feature"].to_numpy()[nonzero_indices],
        params[nonzero_indices],
        float(params[-1]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` that depends only on the text. Null and empty texts get the minimum score."""
    return docs.withColumn(
        "score",
        apply_batch_udf(docs.sparkSession, model.scores, document_text(), "double"),
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each `sentence` containing an identity term with several `swapped` variants that replace those terms."""
    term_pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, identity_terms))})\b"
    replacement = F.lit(list(identity_terms))[
        F.pmod(F.hash("sentence", "swap"), len(identity_terms))
    ]
    has_identity_term = F.exists(
        F.split(F.lower("sentence"), r"\P{L}+"), lambda word: word.isin(*identity_terms)
    )
    return (
        docs.select(
            F.explode(F.split(document_text(), r"[.!?]+\s|\n")).alias("sentence")
        )
        .filter(has_identity_term)
        .withColumn("swap", F.explode(F.sequence(F.lit(1), F.lit(_SWAPS_PER_SENTENCE))))
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, replacement).alias("swapped"),
        )
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample `doc_id`, `toxic` and `text` per class, deduplicating texts that share a full-size MinHash sketch."""
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    toxic, clean = (
        matched.filter(matched.toxic == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (1, 0)
    )
    sampled_docs = docs.select("doc_id", document_text().alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    sketch = apply_batch_udf(
        docs.sparkSession, _compute_minhash_sketches, F.col("text"), "array<long>"
    )
    sample = materialize(
        sampled_docs.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("sketch", sketch)
        .groupBy(
            "toxic",
            "sketch",
            F.when(F.size("sketch") < _SKETCH_SIZE, F.xxhash64("text")),
        )
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text"))
        .select("doc_id", "toxic", "text")
    )
    release(matched)
    return sample


def _select_predictive_cues(sample: DataFrame, max_cues: int) -> pa.Table:
    """Select the top features by G-test `evidence` that occur in multiple toxic docs at over 4x their clean rate."""
    features = apply_batch_udf(
        sample.sparkSession,
        _extract_features,
        F.col("text"),
        "array<struct<feature long, strength long>>",
    )
    toxic_strength, clean_strength = (
        F.col("strength") * (F.col("toxic") == label).cast("int") for label in (1, 0)
    )
    counts = materialize(
        sample.select("toxic", F.inline(features))
        .groupBy("feature")
        .agg(
            F.sum(toxic_strength).alias("toxic"),
            F.sum(clean_strength).alias("clean"),
            F.sum("toxic").alias("documents"),
        )
    )
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    def compute_g_test_term(observed: Column, total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            total / (toxic_total + clean_total)
        )
        return (
            F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
            / _FIXED_POINT_SCALE
        )

    evidence = compute_g_test_term(F.col("toxic"), toxic_total) + compute_g_test_term(
        F.col("clean"), clean_total
    )
    cues = (
        counts.filter(
            (F.col("documents") > 1)
            & (F.col("toxic") / toxic_total > 4 * F.col("clean") / clean_total)
        )
        .select("feature", evidence.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    release(counts)
    return cues


def _fit(
    examples: pa.Table,
    cue_diffs: pa.Table,
    evidence: np.ndarray,
    pairing: float,
    dropout: float,
) -> np.ndarray:
    """Return the fitted cue weights followed by the bias. Cues with less evidence are regularised more strongly."""
    num_cues = len(evidence)
    labels = examples["toxic"].to_numpy()
    features = _Occurrences.of(examples["cues"], num_cues)
    removed, added = (
        _Occurrences.of(cue_diffs[name], num_cues) for name in ("lost", "gained")
    )
    pair_weights = cue_diffs["count"].to_numpy() / max(
        cue_diffs["count"].to_numpy().sum(), 1
    )
    penalties = 0.01 + 15 / np.maximum(evidence, 0.01) ** 2
    rng = np.random.default_rng(0)
    drop_probs = dropout * labels[features.texts]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        masked_features = replace(
            features,
            strengths=features.strengths * (rng.random(len(drop_probs)) >= drop_probs),
        )
        errors = sigmoid(bias + masked_features.times(weights)) - labels
        pair_grads = pair_weights * np.tanh(
            10 * (removed.times(weights) - added.times(weights))
        )
        weight_grad = (
            masked_features.spread(errors) + penalties * (1 + 0.4 * weights)
        ) / (len(labels) + 1)
        # A clean pseudo-example with no cues keeps the bias defined when the training set is empty.
        bias_grad = (errors.sum() + sigmoid(bias)) / (len(labels) + 1)
        return np.append(
            weight_grad
            + pairing * (removed.spread(pair_grads) - added.spread(pair_grads)),
            bias_grad,
        )

    return minimise(
        compute_gradient,
        np.zeros(num_cues + 1),
        _TRAINING_STEPS,
        rate=0.15,
        floor=np.append(np.zeros(num_cues), -np.inf),
    )


@dataclass(frozen=True)
class _Occurrences:
    """Sparse text-by-cue matrix in coordinate (COO) format."""

    texts: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, cue_lists: pa.Array | pa.ChunkedArray, num_cues: int) -> "_Occurrences":
        text_ids = run_indices_and_positions(
            pc.list_value_length(cue_lists).to_numpy()
        )[0]
        packed_coords, counts = np.unique(
            text_ids << 32 | pc.list_flatten(cue_lists).to_numpy(), return_counts=True
        )
        return cls(
            packed_coords >> 32,
            packed_coords & 0xFFFFFFFF,
            np.log2(1 + counts),
            (len(cue_lists), num_cues),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts, self.strengths * weights[self.cues], self.shape[0]
        )

    def spread(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.cues, self.strengths * errors[self.texts], self.shape[1]
        )


def _hash_features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, a zero-padded row of feature hashes per word form, and each bigram's text index and hash."""
    tokens = Words.between_spaces(texts)
    words = Words.of(
        *tokens.expand(
            pc.split_pattern_regex(
                pc.utf8_lower(tokens.spellings), r"[^\p{L}\p{M}\p{N}]+"
            )
        )
    )
    word_hashes = hash_strings(words.spellings)
    lengths = pc.utf8_length(words.spellings).to_numpy()
    prefix_hashes = (
        ~hash_strings(pc.utf8_slice_codeunits(words.spellings, 0, n)) * (lengths >= n)
        for n in _PREFIX_LENGTHS
    )
    text_ids = words.owners
    unigrams = word_hashes[words.sequence]
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = (unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:])[same_text]
    return (
        words,
        np.column_stack((word_hashes, *prefix_hashes)).view(np.int64),
        text_ids[1:][same_text],
        bigrams.view(np.int64),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features with log2(1 + count) in fixed point, so sums are exact in any order."""
    words, word_features, bigram_text_ids, bigrams = _hash_features(texts)
    text_ids = np.append(
        np.repeat(words.owners, word_features.shape[1]), bigram_text_ids
    )
    table = pa.table(
        {"text": text_ids, "feature": np.append(word_features[words.sequence], bigrams)}
    )
    feature_counts = (
        table.filter(pc.field("feature") != 0)
        .group_by(["text", "feature"], False)
        .aggregate([([], "count_all")])
    )
    text_ids, features, counts = (
        column.to_numpy() for column in feature_counts.sort_by("text")
    )
    strengths = (np.log2(1 + counts) * _FIXED_POINT_SCALE).astype(np.int64)
    values = pa.StructArray.from_arrays([features, strengths], ["feature", "strength"])
    return to_list_array(values, np.searchsorted(text_ids, np.arange(len(texts) + 1)))


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return a bottom-k MinHash sketch of each text's bigrams. Near-duplicates usually share a sketch."""
    _, _, text_ids, bigrams = _hash_features(texts)
    bigrams_by_text = np.split(
        bigrams, np.searchsorted(text_ids, np.arange(len(texts)))
    )[1:]
    return pa.array(
        [np.unique(hashes)[:_SKETCH_SIZE] for hashes in bigrams_by_text],
        pa.list_(pa.int64()),
    )


def _find_cue_indices(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Return the index into `cues` of every cue occurrence in each text."""
    words, word_features, bigram_text_ids, bigrams = _hash_features(texts)
    word_features, bigrams = (
        pc.index_in(hashes.ravel(), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
        for hashes in (word_features, bigrams)
    )
    has_cue = (word_features >= 0).any(1)[words.sequence]
    cue_indices = np.append(word_features[words.sequence[has_cue]], bigrams)
    text_ids = np.append(
        np.repeat(words.owners[has_cue], word_features.shape[1]), bigram_text_ids
    )[cue_indices >= 0]
    order = text_ids.argsort(kind="stable")
    return to_list_array(
        cue_indices[cue_indices >= 0][order],
        np.searchsorted(text_ids[order], np.arange(len(texts) + 1)),
    )
