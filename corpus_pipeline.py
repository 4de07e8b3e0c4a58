"""Turn raw documents into the token IDs of a training mix.

Each stage consumes the full output of the previous one. All but the last preserve the document schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_and_verify
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.personal_data import redact
from ledgerloom.llm.quality import filter_by_quality
from ledgerloom.llm.reports import (
    MAX_HAMMING_DISTANCE,
    QUALITY_THRESHOLD,
    SHINGLE_WORDS,
    train_quality_model,
    plan_source_mix,
)
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.vocabulary import load_vocabulary
from ledgerloom.session import get_or_create_session
from ledgerloom.sources.scratch import clear_scratch, materialize, supersede


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the corpus's quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return filter_by_quality(
        docs, train_quality_model(Corpus(spark, sf_dir)), QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` for redacted rows. No rows are dropped; null text stays null."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. Each row appears 0-3 times with its original ID."""
    return plan_source_mix(docs).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` and round-trip check, `decodes_back`. Null and empty texts have no tokens."""
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encode_and_verify(docs, load_vocabulary()).select(
        "doc_id", "source", n_tokens, "token_ids", "decodes_back"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(first_stage(spark, Corpus(spark, sf_dir).documents, sf_dir))
    for _, stage in remaining_stages:
        docs = supersede(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    try:
        run(get_or_create_session(), arguments.corpus).write.parquet(arguments.output)
    finally:
        clear_scratch()


if __name__ == "__main__":
    main()
