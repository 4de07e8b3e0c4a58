"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.vocabulary import DEFAULT_TOKENIZER_FILE, load_vocabulary
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    LABEL_SCHEMA,
    edge_case_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.made_up import frame


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def corpus(table_folder):
    return os.path.join(table_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [(doc_id, 1, int(doc_id % 9 == 0)) for doc_id in range(40)]
    labels += [(3, 0, 1), (4, None, None), (None, 1, 1), (999, 1, 1), labels[5]]
    tables = {
        "documents": frame(spark, DOCUMENT_SCHEMA, edge_case_documents()),
        "labels": frame(spark, LABEL_SCHEMA, labels),
    }
    clashing_tables = {name: with_clashing_columns(df) for name, df in tables.items()}
    return write_corpus(tmp_path_factory.mktemp("odd"), **clashing_tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
    }
    tables = {name: frame(spark, schema, []) for name, schema in schemas.items()}
    return write_corpus(tmp_path_factory.mktemp("bare"), **tables)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
