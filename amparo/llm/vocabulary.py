"""Vocabulary loading for byte-level BPE tokenizers."""

import json
import os
from pathlib import Path
from typing import NamedTuple

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    """Token bytes by id, ``(left, right, merged)`` merge rules by rank, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read only on the driver. Raises ``ValueError`` unless it is plain byte-level BPE.
    """
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    tokenizer = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    token_to_id = tokenizer["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    special_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    tokens = [b""] * (max([*token_to_id.values(), *special_tokens.values()]) + 1)
    for token_text, token_id in (token_to_id | special_tokens).items():
        is_special = token_text in special_tokens
        tokens[token_id] = (
            token_text.encode()
            if is_special
            else bytes(map(char_to_byte.get, token_text))
        )
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return Vocabulary(tokens, merges, special_tokens)


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pretokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in tokenizer["added_tokens"]
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of the byte-level alphabet.

    Printable bytes other than space use their own code point. The rest are numbered from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
