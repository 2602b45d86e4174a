"""Byte-pair encoding of a batch of pre-tokens (pieces), by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*:
the pair's bytes alone would encode to that same pair. Each prefix of a pre-token therefore has
exactly one possible last token, found among the automaton's matches at that position.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from amparo.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, unpack_bytes

# Limits for each worker's cache of encoded pre-tokens: entry count and bytes per pre-token.
CACHED_PIECES = 2**17
MAX_CACHED_BYTES = 48

# Each worker caches 2 ** MEMO_BITS automaton transitions and as many compatibility checks.
MEMO_BITS = 20

# Pre-tokens are scanned in lockstep, one byte per vectorised step, while at least this many remain.
MIN_ABREAST = 32


class SuffixAutomaton:
    """Automaton that matches the tokens ending at each byte (Aho and Corasick, 1975).

    A state is the longest suffix of the input that is a token prefix. To enumerate its matches,
    start at its ``longest`` token and follow the ``shorter`` links.
    """

    def __init__(self, ids: dict[bytes, int]):
        self._prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self.longest = np.array(
            [_longest_suffix(p, ids) for p in self._prefixes], np.int32
        )
        self.shorter = np.zeros(max(ids.values()) + 1, np.int32)
        self.shorter[list(ids.values())] = [
            _longest_suffix(token[1:], ids) for token in ids
        ]

    def step(self, state: int, byte: int) -> int:
        return _longest_suffix(self._prefixes[state] + byte.to_bytes(), self._states)


def _longest_suffix(text: bytes, lookup: dict[bytes, int]) -> int:
    while text and text not in lookup:
        text = text[1:]
    return lookup.get(text, 0)


class PairCache:
    """Applies a function of two integers element-wise, memoizing results in a fixed-size cache."""

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._keys = np.full(2**MEMO_BITS, -1, np.int64)
        self._values = np.zeros(2**MEMO_BITS, np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - MEMO_BITS).view(np.int64)
        values = self._values.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            pairs = (part.tolist() for part in np.divmod(new_keys, 2**32))
            values[misses] = np.fromiter(map(self._function, *pairs), np.int32)[inverse]
            inserts = misses[np.unique(slots[misses], return_index=True)[1]]
            self._keys[slots[inserts]], self._values[slots[inserts]] = (
                keys[inserts],
                values[inserts],
            )
        return values


class Encoder:
    """Encodes pre-tokens, caching the results of recent batches."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[str, int],
    ):
        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each token the encoder can produce to (merge rank, left token, right token).
        self._origins = {
            t: (-1, t, t)
            for t, token_bytes in enumerate(tokens)
            if len(token_bytes) == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._compatible(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)

        self._lengths = np.fromiter(map(len, tokens), np.int32)
        self._automaton = SuffixAutomaton(
            {tokens[token]: token for token in self._origins}
        )
        self._steps, self._compatibles = PairCache(self._automaton.step), PairCache(
            self._compatible
        )
        self._specials = pa.table(
            [
                [text.encode() for text in special_tokens],
                [[token] for token in special_tokens.values()],
            ],
            schema=pa.schema({"piece": pa.large_binary(), "ids": pa.list_(pa.int32())}),
        )
        self._recent = self._specials.slice(0, 0)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each of ``pieces``, which must be distinct."""
        pieces = pieces.cast(pa.large_binary())
        cached = pa.concat_tables([self._specials, self._recent])
        is_hit = pc.is_in(cached["piece"], pieces)
        lookup = cached.filter(is_hit)
        misses = pieces.filter(pc.invert(pc.is_in(pieces, lookup["piece"])))
        encoded = pa.table([misses, self._encode(misses)], schema=cached.schema)
        lookup = pa.concat_tables([lookup, encoded])

        cacheable = lookup.filter(
            pc.less_equal(pc.binary_length(lookup["piece"]), MAX_CACHED_BYTES)
        )
        recent = pa.concat_tables([cacheable, cached.filter(pc.invert(is_hit))]).slice(
            0, CACHED_PIECES
        )
        not_special = pc.invert(pc.is_in(recent["piece"], self._specials["piece"]))
        self._recent = recent.filter(not_special).combine_chunks()
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        """Find the last token of every prefix, then backtrack from the end of each piece."""
        data, offsets = unpack_bytes(pieces)
        order = np.argsort(-np.diff(offsets), kind="stable")
        last_ids = np.empty(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        for piece in order[:MIN_ABREAST]:
            start, end = offsets[piece : piece + 2].tolist()
            last_ids[start:end] = self._last_tokens(data[start:end].tobytes())
            while end > start:
                is_token_end[end - 1] = True
                end -= self._lengths.item(last_ids[end - 1])

        starts = offsets[order[MIN_ABREAST:]]
        ends = offsets[order[MIN_ABREAST:] + 1]
        self._last_tokens_abreast(data, starts, ends - starts, last_ids)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths.take(last_ids.take(ends - 1))
            starts, ends = starts[ends > starts], ends[ends > starts]
        positions = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), last_ids.take(positions)
        )

    def _last_tokens(self, piece: bytes) -> list[int]:
        """Return the last token in the encoding of each non-empty prefix of ``piece``."""
        automaton = self._automaton
        get_length = self._lengths.item
        last_ids = []
        state = 0
        for i, byte in enumerate(piece):
            state = automaton.step(state, byte)
            token = automaton.longest.item(state)
            while (size := get_length(token)) <= i and not self._compatible(
                last_ids[-size], token
            ):
                token = automaton.shorter.item(token)
            last_ids.append(token)
        return last_ids

    def _last_tokens_abreast(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        """Fill ``last_ids`` in a vectorised scan. Pieces must be sorted by descending length."""
        automaton = self._automaton
        states = np.zeros(len(starts), np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for i, count in enumerate(active_counts):
            positions = starts[:count] + i
            states = self._steps(states[:count], data.take(positions))
            tokens = automaton.longest.take(states)
            while len(positions):
                last_ids[positions] = tokens
                sizes = self._lengths.take(tokens)
                check_idx = np.flatnonzero(sizes <= i)
                is_compatible = self._compatibles(
                    last_ids.take((positions - sizes)[check_idx]), tokens[check_idx]
                )
                retry_idx = check_idx[is_compatible == 0]
                positions = positions[retry_idx]
                tokens = automaton.shorter.take(tokens[retry_idx])

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse and check no cross-boundary merge applies earlier."""
        ranks = self._ranks
        origins = self._origins
        rank_limit = math.inf
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_origin = origins[left]
            right_origin = origins[right]
            if left_origin[0] > right_origin[0]:
                rank_limit, left = left_origin[0], left_origin[2]
            elif right_origin[0] >= 0:
                # On a rank tie the leftmost merge applies first, which is the cross-boundary one.
                rank_limit = right_origin[0] + 1
                right = right_origin[1]
            else:
                return True
        return False
