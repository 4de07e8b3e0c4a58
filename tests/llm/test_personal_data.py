"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from ledgerloom.llm.personal_data import redact
from ledgerloom.llm.reports import personal_data_report
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.made_up import documents, edge_case_documents, random_text, write_corpus


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_report(text: str) -> tuple:
    spans_by_type = [
        [
            f"{pii_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        *map(len, spans_by_type),
        sha256(
            ",".join(span for spans in spans_by_type for span in spans).encode()
        ).hexdigest(),
    )


def redact_texts(spark, texts: list[str | None], **options) -> list[str | None]:
    rows = sorted(collect_rows(redact(documents(spark, texts), **options)))
    assert all(
        n_chars == (text and len(text) or n_chars) for _, text, _, _, n_chars in rows
    )
    return [text for _, text, *_ in rows]


def test_seed_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()_a70é\U0001f600\n﻿٣",
        "kim@mail.example",
        "10.0.0.1",
        "256",
        "0000000000255",
        "+1 555 010 0199",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "4222222222222",
        "1.2",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "é a@b.example 1.1.1.1 id-0001a " * 3000,
    ]
    report_df = personal_data_report(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    expected = [(doc_id, *reference_report(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(report_df.drop("spans", "n_identifier"), expected)


def test_detects_spans_in_edge_case_documents(spark, odd_corpus):
    long_text = edge_case_documents()[47][1]
    expected_spans = {
        47: f"email:{len(long_text) - 16}:{len(long_text)}",
        50: "phone:19:34",
    }
    actual_df = personal_data_report(spark, odd_corpus).select("doc_id", "spans")
    assert_rows_equal(
        actual_df,
        [
            (doc_id, expected_spans.get(doc_id, ""))
            for doc_id, *_ in edge_case_documents()
        ],
    )


def test_overlapping_spans_are_fully_redacted(spark):
    texts = [
        "﻿é\U0001f600 kim@10.0.0.1﻿ or +4222222222222.",
        "10.0.0.1",
        "version 2.0, 4111111111111112",
        "",
        None,
    ]
    assert redact_texts(spark, texts) == [
        "﻿é\U0001f600 <EMAIL>﻿ or <PHONE>.",
        "<IP>",
        *texts[2:],
    ]


SEEDED_TEXTS = [f"Reach me: kim{number}@mail.example" for number in range(60)]
HANDLES = [f"kim_{number}0417" for number in range(12)]


@pytest.mark.parametrize(
    ("generations", "second_hand"),
    [(1, "Signed lee_99999"), (3, "Signed <IDENTIFIER>")],
)
def test_bootstraps_new_patterns_from_discovered_identifiers(
    spark, generations, second_hand
):
    handle_texts = [
        f"{context} {handle}"
        for handle in HANDLES
        for context in ("Reach me:", "Signed")
    ]
    negatives = [
        "Reach me: tomorrow",
        "Reach me: 2024-03-01",
        "Order AB-123456 has shipped",
    ]
    texts = [
        "Signed lee_99999",
        f"So {HANDLES[0]} said",
        *negatives,
        *handle_texts,
        *SEEDED_TEXTS,
    ]
    redacted = redact_texts(spark, texts, generations=generations, min_confidence=0.65)
    assert redacted[:7] == [
        second_hand,
        "So <IDENTIFIER> said",
        *negatives,
        "Reach me: <IDENTIFIER>",
        "Signed <IDENTIFIER>",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_learns_no_patterns_from_duplicates_or_ambiguous_contexts(spark):
    ambiguous_texts = [f"See 10.0.0.{number}" for number in range(9)] + [
        f"See part-0000{number}" for number in range(9)
    ]
    redacted = redact_texts(
        spark, ["Ticket AB-123456", *ambiguous_texts, *["Ticket kim@mail.example"] * 99]
    )
    assert not any("<IDENTIFIER>" in text for text in redacted)


def test_learns_no_patterns_from_common_words_regardless_of_seed_count(spark):
    rng = random.Random(2)
    injected_values = [f"10.0.{number}.1" for number in range(250)] + [
        f"part-0000{number}" for number in range(25)
    ]
    prefixed_values = [
        f"Reach me: {value}" for value in [*injected_values[:9], "kim_00417"]
    ]
    redacted = redact_texts(
        spark,
        [
            f"{random_text(rng, 15)} {value} {random_text(rng, 15)}"
            for value in [*injected_values, *prefixed_values]
        ],
    )
    assert ["<IDENTIFIER>" in text for text in redacted] == [False] * (
        len(redacted) - 1
    ) + [True]
