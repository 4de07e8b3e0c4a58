"""Test corpora. All texts, names and numbers are synthetic; low-quality and toxic content is intentional."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key count score size shard slot spans copies target lot origin file index block fingerprint "
    "token_ids n_tokens decoded signatures toxic quality group _metadata"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences that mix synthetic words with stop words."""

    def random_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.3
            else synthetic_word
        )

    return " ".join(
        random_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    ).capitalize()


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [document(doc_id, text) for doc_id, text in enumerate(texts)],
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, rare characters, duplicates and a reused ID."""
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [
        None,
        "",
        " \t\n",
        "x",
        "ÉCOLE école 中文 \U0001f600 \x00﻿",
        texts[0],
        texts[0].upper(),
    ]
    texts += [
        random_text(rng, 30_000) + " kim@mail.example",
        "a" * 100_001,
        "7" * 50_000,
    ]
    texts.append("<|endoftext|> it's +1 555 010 0199")
    rows = [
        document(doc_id, text, rng.choice(["web", "web", "books", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[1],
        rows[1],
        document(2, "another text, same id"),
        document(None, "no id"),
        (None,) * 5,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in CLASHING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write each table as three Parquet files."""
    for name, df in tables.items():
        table = df.toArrow()
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                table[len(table) * part // 3 : len(table) * (part + 1) // 3],
                path / f"part-{part}.parquet",
            )
    return str(folder)
