"""Tests that encoding, decoding and token counting match the `tokenizers` library."""

import os
import random
import struct
from dataclasses import replace
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import merge_transducer, token_counts
from ledgerloom.llm.bpe import Decoder, Encoder, decode, encode, encode_and_verify
from ledgerloom.llm.reports import build_encoding_report, build_token_count_report
from ledgerloom.llm.splitter import compile_splitter
from ledgerloom.llm.token_counts import TokenCounter
from ledgerloom.llm.vocabulary import load_vocabulary
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.made_up import edge_case_documents
from tests.made_up import frame

FRAGMENTS = [
    *"'sdelrvS1a!é中\U0001f600 \n\t  \x1c\x85\x00",
    "'re",
    "'ll",
    "  ",
    "aaa",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def splitter(vocabulary):
    return compile_splitter(vocabulary.specials)


@pytest.fixture(scope="module")
def agrees(vocabulary, splitter, library):
    encoder = Encoder(vocabulary, splitter)
    decoder = Decoder(vocabulary)
    counter = TokenCounter(vocabulary, splitter)

    def assert_matches_library(texts: list[str]) -> None:
        batch = pa.array(["left out", *texts], pa.string())[1:]
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = encoder.encode(batch)
        assert ids.to_pylist() == expected
        assert decoder.decode(ids).to_pylist() == texts
        assert counter.count(batch).to_pylist() == list(map(len, expected))

    return assert_matches_library


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_arbitrary_text_batches_match_library(agrees, texts):
    agrees(texts)


def test_long_words_across_chunks_and_sections_with_full_transition_table(
    agrees, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 37)
    monkeypatch.setattr(merge_transducer, "_KEPT_TRANSITIONS", 2000)
    letters = "".join(random.Random(1).choices("abcdeinorst", k=9000))
    agrees(
        [
            letters,
            "x" + "a" * 5001,
            "-" * 3000,
            " " * 999 + "x",
            "ab" * 2000,
            "中文" * 500,
            "1234567" * 300,
        ]
    )


def test_long_word_is_merged_in_segments(monkeypatch, vocabulary, splitter, library):
    word = "".join(random.Random(2).choices(ascii_lowercase, k=100_000))
    rank_calls = []
    original_rank = Encoder._rank
    monkeypatch.setattr(
        Encoder, "_rank", lambda *args: rank_calls.append(1) or original_rank(*args)
    )
    ids = Encoder(vocabulary, splitter).encode(pa.array([word]))
    assert ids.to_pylist() == [library.encode(word, add_special_tokens=False).ids]
    assert len(rank_calls) < 200


def test_all_tokens_and_sampled_pairs_match_library(agrees, vocabulary):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    pairs = zip(tokens[::5], random.Random(1).sample(tokens, len(tokens)), strict=False)
    agrees(
        ["\n".join(tokens), "\n".join(left + right.strip() for left, right in pairs)]
    )


def test_unicode_pre_tokenization_matches_library(splitter, library):
    text = "a".join(map(chr, [*range(0xD800), *range(0xE000, 0x33500)]))
    words = splitter.split(pa.array([text]))
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.spellings.take(words.sequence).to_pylist() == expected


def test_reports_match_library_on_edge_case_rows(spark, odd_corpus, library):
    digests, counts = [], []
    for doc_id, text, *_ in edge_case_documents():
        text_bytes = (text or "").encode()
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        digests.append(
            (
                doc_id,
                len(ids),
                sha256(packed_ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
        counts.append((doc_id, len(text_bytes), len(ids), len(ids) > 1024))
    report_df = build_encoding_report(spark, odd_corpus)
    assert (
        "Exchange" not in physical_plan(report_df)
        and physical_plan(report_df).count(") ArrowEvalPython") == 1
    )
    assert_rows_equal(report_df, digests)
    assert_rows_equal(build_token_count_report(spark, odd_corpus), counts)


def test_corrupt_vocabulary_fails_round_trip_only_for_affected_texts(
    spark, vocabulary, library
):
    # Simulate corruption by making the token for " the" decode to a different word.
    corrupt_tokens = [
        b" toe" if token_bytes == b" the" else token_bytes
        for token_bytes in vocabulary.spellings
    ]
    should_round_trip = {"in the end": False, "at last": True, "": True, None: True}
    docs_df = frame(
        spark,
        "text string, coded string, token_ids string",
        [(text, "mine", "old") for text in should_round_trip],
    )
    expected = [
        (text, "mine", library.encode(text or "", add_special_tokens=False).ids)
        for text in should_round_trip
    ]
    assert sorted(collect_rows(encode(docs_df, vocabulary)), key=str) == sorted(
        expected, key=str
    )
    verified = collect_rows(
        encode_and_verify(docs_df, replace(vocabulary, spellings=corrupt_tokens))
    )
    assert sorted(verified, key=str) == sorted(
        ((*row, should_round_trip[row[0]]) for row in expected), key=str
    )


def test_decode_handles_invalid_and_edge_case_token_ids(spark, vocabulary, library):
    id_sequences = [[158], [64, 158, 222], [50_256, 64], [99_999, 64], []]
    df = frame(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]],
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "a",
    ]
    assert_rows_equal(
        decode(df, vocabulary).select("decoded"), [(text,) for text in expected]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
