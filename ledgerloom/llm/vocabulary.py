"""Load a byte-level BPE vocabulary from a Hugging Face `tokenizers` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules."""

    spellings: list[bytes]
    """Byte sequence of each token, indexed by token id."""
    byte_tokens: np.ndarray
    """Token id of each single byte."""
    merges: np.ndarray
    """One row per merge, in rank order: left token id, right token id, merged token id."""
    specials: dict[bytes, int]
    """Special tokens, each encoded as a single id wherever it appears in a text."""


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.

    Only the driver needs the file. Raises ValueError if the tokenizer requires more than plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        token_id: token_bytes for token_bytes, token_id in special_tokens.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int32,
    ).reshape(-1, 3)
    if not _has_valid_merge_order(merges, max(id_to_bytes) + 1):
        raise ValueError(
            f"the merges of {path} make a token twice, or use one before it is made"
        )
    return Vocabulary(
        spellings=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_tokens=np.array([vocab[char] for char in alphabet], np.int32),
        merges=merges,
        specials=special_tokens,
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_codepoints = iter(range(256, 512))
    return [
        chr(
            byte
            if byte != 0x20 and chr(byte).isprintable()
            else next(fallback_codepoints)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _has_valid_merge_order(merges: np.ndarray, vocab_size: int) -> bool:
    ranks = np.arange(len(merges))
    rank_by_token = np.full(vocab_size, -1)
    rank_by_token[merges[:, 2]] = ranks
    return bool(
        (rank_by_token[merges[:, 2]] == ranks).all()
        and (rank_by_token[merges[:, :2]] < ranks[:, None]).all()
    )
