"""Compact reports that run each corpus operator over a whole corpus folder with its production settings.

Reports replace large results with digests, so two runs can be compared row by row.
"""

from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import flatten_bytes, apply_batch_udf
from ledgerloom.llm.bpe import Decoder, Encoder, build_encoder
from ledgerloom.llm.columns import document_text, word_count
from ledgerloom.llm.corpus import Corpus, held_out
from ledgerloom.llm.identifiers import LEARNED_KIND, SEED_KINDS
from ledgerloom.llm.mixing import Mix, cycled_weights, plan_mixes
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.quality import QualityModel, fit_quality, score_quality
from ledgerloom.llm.search import Forest, quantize_embeddings
from ledgerloom.llm.sharding import shard_table
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.llm.vocabulary import load_vocabulary

SHARDS = 16
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
QUERY_SPACING = 50
NEIGHBOURS = 5
CONTEXT_TOKENS = 1024


def train_quality_model(corpus: Corpus) -> QualityModel:
    """Train the quality classifier, using documents with a positive training label as the trusted set."""
    return fit_quality(corpus.documents, corpus.training_labels.filter("quality = 1"))


def plan_source_mix(docs: DataFrame) -> Mix:
    """Plan a source mix with the same total size as `docs`."""
    return plan_mixes(docs, cycled_weights(*SOURCE_WEIGHTS), max_repeats=MAX_REPEATS)[0]


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position after a uniform shuffle into shards of equal row counts."""
    return shard_table(spark, Corpus(spark, folder).path("documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(document_text()).cast("long") + 1).alias("size"),
        F.crc32(document_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score."""
    corpus = Corpus(spark, folder)
    return _select_predictions(
        score_quality(corpus.documents, train_quality_model(corpus)), QUALITY_THRESHOLD
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score."""
    corpus = Corpus(spark, folder)
    model = fit_toxicity(corpus.documents, corpus.training_labels)
    return _select_predictions(
        score_toxicity(corpus.documents, model), TOXICITY_THRESHOLD
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text", "source")
    docs_with_copies = plan_source_mix(docs).with_copies(
        docs.withColumn("size", word_count(document_text()))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return docs_with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def build_encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report digests of each document's token ids and decoded text. The ids and text never leave their task."""
    vocabulary = load_vocabulary()
    round_trip = partial(
        _round_trip_digests,
        encoder=build_encoder(vocabulary),
        decoder=Decoder(vocabulary),
    )
    digests = apply_batch_udf(
        spark,
        round_trip,
        document_text(),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return (
        Corpus(spark, folder)
        .documents.select("doc_id", digests.alias("digests"))
        .select("doc_id", "digests.*")
    )


def build_neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top five neighbours by inner product, among all other vectors, for every fiftieth vector."""
    vectors = quantize_embeddings(Corpus(spark, folder).embeddings)
    return Forest.build(vectors, NEIGHBOURS).top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def build_near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        Corpus(spark, folder).documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's personal data spans as kind:start:end, with counts by kind."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        Corpus(spark, folder).documents.select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        F.sha2(format_spans(*SEED_KINDS), 256).alias("base_sha256"),
        format_spans(*SEED_KINDS, LEARNED_KIND).alias("spans"),
        count_spans(LEARNED_KIND),
    )


def build_token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(Corpus(spark, folder).documents, load_vocabulary()).select(
        "doc_id",
        F.octet_length(document_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _round_trip_digests(
    texts: pa.Array, encoder: Encoder, decoder: Decoder
) -> pa.Array:
    def compute_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)],
            pa.string(),
        )

    ids = encoder.encode(texts)
    id_digests = compute_digests(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    )
    columns = (
        ids.value_lengths().cast(pa.int64()),
        id_digests,
        compute_digests(*flatten_bytes(decoder.decode(ids))),
    )
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
    )
