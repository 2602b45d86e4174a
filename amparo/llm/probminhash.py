"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

ProbMinHash (Ertl, 2020) models each shingle as a Poisson process with its weight as the rate. Each
arrival is assigned to a random register, which keeps the shingle with the earliest arrival. The
probability that two texts match on a register equals their probability Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from amparo.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    hash_windows,
)

# Batch size for computing signatures. Limits the memory used by registers and arrivals.
TEXTS_PER_BATCH = 256

# The low bits of an arrival's 64 random bits select its register; the rest set its waiting time.
_REGISTER_BITS = 24


class Shingles(NamedTuple):
    """The sorted, distinct shingles of each text in a batch, starting at ``offsets[text]``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercase shingles of ``width`` words. A shorter text yields a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, 1)
        starts = lengths_to_offsets(n_shingles + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
        hashes = hash_windows(padded, width)[concat_ranges(starts[:-1], n_shingles)]

        offsets = lengths_to_offsets(n_shingles)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        run_starts = find_run_starts(lengths_to_segment_ids(n_shingles), hashes)
        counts = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], counts, np.searchsorted(run_starts, offsets))

    @property
    def weights(self) -> np.ndarray:
        """Sublinear term frequency, 1 + ln(count), so a repeated line cannot dominate its text."""
        return 1 + np.log(self.counts)

    @property
    def shares(self) -> np.ndarray:
        """Shingle weights normalised to sum to 1 within each text."""
        text_indices = lengths_to_segment_ids(np.diff(self.offsets))
        weights = self.weights
        return weights / np.bincount(text_indices, weights)[text_indices]

    def split(self, batch_size: int = 1) -> list["Shingles"]:
        """Split into batches of up to ``batch_size`` texts."""
        batch_offsets = (
            self.offsets[i : i + batch_size + 1]
            for i in range(0, len(self.offsets) - 1, batch_size)
        )
        return [
            Shingles(
                self.hashes[offsets[0] : offsets[-1]],
                self.counts[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            for offsets in batch_offsets
        ]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return the hash of the earliest-arriving shingle for each text and register."""
    return np.vstack(
        [
            _compute_first_arrivals(batch, n_registers)
            for batch in shingles.split(TEXTS_PER_BATCH)
        ]
    )


def similarity(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two texts (Moulton and Jiang, 2018).

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]),
    which reduces to standard Jaccard similarity if no shingle repeats. Sorting by x / y determines
    which term each maximum takes.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    all_x, all_y = left.weights, right.weights
    order = np.argsort(all_x[left_indices] / all_y[right_indices])
    x = all_x[left_indices[order]]
    y = all_y[right_indices[order]]
    x_above = all_x.sum() - np.cumsum(x)
    y_below = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_above / x + y_below / y)))


def similarity_upper_bounds(
    batch: Shingles, normalised_weights: np.ndarray, query: int, targets: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the similarity of text ``query`` to each of ``targets``.

    If the shared shingles make up fractions a and b of two texts' weights, their similarity is at
    most 1 / (1/a + 1/b - 1). The bound is exact if no shingle repeats.
    """
    start, end = batch.offsets[query : query + 2]
    sizes = batch.offsets[targets + 1] - batch.offsets[targets]
    target_pos = concat_ranges(batch.offsets[targets], sizes)
    query_pos = start + np.searchsorted(
        batch.hashes[start : end - 1], batch.hashes[target_pos]
    )
    is_shared = batch.hashes[query_pos] == batch.hashes[target_pos]
    segment_ids = lengths_to_segment_ids(sizes)
    a, b = (
        np.bincount(segment_ids, normalised_weights[pos] * is_shared, len(targets))
        for pos in (query_pos, target_pos)
    )
    return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)


def _compute_first_arrivals(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Simulate all Poisson processes together, drawing progressively more arrivals per iteration.

    A process stops once its elapsed time exceeds the arrival time in every register of its text.
    """
    sizes = np.diff(shingles.offsets)
    min_times = np.full(len(sizes) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes, rates, text_indices = (
        shingles.hashes,
        shingles.weights,
        lengths_to_segment_ids(sizes),
    )
    elapsed, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        counters = (
            np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64) + 1
        )
        bits = mix64(hashes + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        low_bits = bits.view(np.int64) & (2**_REGISTER_BITS - 1)
        register_indices = text_indices * n_registers + (
            low_bits * n_registers >> _REGISTER_BITS
        )

        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        first_arrivals = np.flatnonzero(times == min_times[register_indices])
        signatures[register_indices.ravel()[first_arrivals]] = hashes[
            first_arrivals % len(hashes)
        ]

        stop_times = min_times.reshape(-1, n_registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[text_indices])
        hashes, rates, text_indices, elapsed = (
            x[active] for x in (hashes, rates, text_indices, times[-1])
        )
        n_draws += len(counters)
    return signatures.reshape(-1, n_registers)
