r"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

This is a vectorized, whole-batch implementation of the standard byte-level pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from amparo.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)

OTHER, LETTER, NUMBER, BLANK = range(4)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SURROGATES = slice(0xD800, 0xE000)
_BLOCK = 4096


@cache
def character_classes() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (BLANK, r"\S+"),
    ):
        find_runs = Split(Regex(negated_pattern), "removed").pre_tokenize_str
        for block, block_classes in zip(
            code_points.reshape(-1, _BLOCK), classes.reshape(-1, _BLOCK)
        ):
            for _, (start, end) in find_runs(block.tobytes().decode("utf-32-le")):
                block_classes[start:end] = char_class
    return classes


class PreTokenizer:
    """Splits texts into pre-tokens, keeping each special token occurrence as a single pre-token."""

    def __init__(self, classes: np.ndarray, special_tokens: Iterable[str]):
        self._classes = classes
        pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(pattern) if pattern else None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the bytes of all pre-tokens in order, and each text's offset into that array."""
        data, _ = unpack_bytes(texts)
        text = data.tobytes().decode()
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        special_spans = self._special_spans(text, text_offsets.tolist())

        hard_boundaries = np.zeros(len(text) + 1, bool)
        hard_boundaries[text_offsets] = True
        hard_boundaries[np.array(special_spans, np.int64).ravel()] = True
        split_mask = self._cuts(text, hard_boundaries)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        split_positions = np.flatnonzero(split_mask)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return pack_bytes(data, byte_offsets[split_positions]), np.searchsorted(
            split_positions, text_offsets
        )

    def _special_spans(self, text: str, offsets: list[int]) -> list[tuple[int, int]]:
        text_spans = zip(offsets, offsets[1:]) if self._special else ()
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(text, *span)
        ]

    def _cuts(self, text: str, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. No pre-token crosses ``hard_boundaries``."""
        code_points = to_code_points(text)
        classes = self._classes.take(code_points)
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
        is_last_whitespace = (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~hard_boundaries[1:-1]
        )
        split_mask[:-2] |= is_last_whitespace
        split_mask[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if split_mask[start] and not hard_boundaries[start + 1 : end].any():
                split_mask[start + 1 : end] = False
                split_mask[end] = True
        return split_mask
