"""Cross-document substring deduplication using a compacted de Bruijn graph.

Each k-word window is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, and each
document is a path in the graph. A junction is a node where paths merge, branch, start or end. The
non-branching path between two junctions is a *unitig*. All windows of a unitig occur in the same
locations, so they are deduplicated as a unit.

1. Identical windows have the same minimiser, the minimum hash of their subwindows. Only edges whose
   minimiser occurs in at least two documents can be duplicates, so only those enter the graph.
2. Node visits are aggregated to find the junctions, which are joined back to the paths.
3. Paths are split at the junctions. Each unitig's words are reread from the source text, and
   unitigs are duplicates only if the 128-bit digests of those words match. A collision in the
   graph's shorter hashes therefore cannot cause text to be removed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    monotonically_increasing_id,
    struct,
)

from amparo.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_bytes,
    concat_ranges,
    find_run_starts,
    unpack_bytes,
    hash_windows,
)
from amparo.llm.batches import Columns, map_batches, with_computed_columns
from amparo.llm.frames import (
    DOC_TYPE,
    join_doc_results,
    select_keyed_texts,
    salted_group_join,
    materialize,
    sanitized_text,
)

WINDOW_WORDS = 50

# Minimiser length as a fraction of the window. Longer minimisers are more numerous, while shorter
# ones produce more false positives.
MINIMISER_SHARE = 0.4


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words`` and ``n_removed``.

    Words are delimited by ASCII whitespace and compared exactly. A word and its trailing whitespace
    are removed if the word is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Windows are matched against the original input, and repeats within a single
    document are kept.

    Null text has no words and becomes an empty string. Rows with a null id are excluded from
    matching and keep their text. Rows with the same id are not matched against each other, and
    duplicate rows get the same result.
    """
    spans = find_repeated_spans(docs, window).groupBy("doc")
    docs_with_spans, spans_col = join_doc_results(
        docs, materialize(spans.agg(collect_list(struct("start", "end"))))
    )
    schema = "text string, n_words bigint, n_removed bigint"
    return with_computed_columns(
        docs_with_spans,
        [sanitized_text(), col(spans_col)],
        _remove_spans,
        schema,
        [spans_col],
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each duplicate unitig's ``doc``, word range [``start``, ``end``) and ``source_id``.

    The source is the first document containing those words, and its own occurrences are excluded.
    Adjacent spans overlap.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    paths = materialize(_build_document_paths(select_keyed_texts(docs), window))
    unitigs = materialize(
        _extract_unitigs(paths, materialize(_find_junction_cuts(paths, window)), window)
    )
    shared_unitigs = salted_group_join(
        unitigs, _find_cross_document_keys(unitigs, "digest"), ["digest"], col("doc")
    )
    return shared_unitigs.filter("doc.doc_id > source_id").select(
        "doc", "start", "end", "source_id"
    )


def _find_cross_document_keys(df: DataFrame, key: str) -> DataFrame:
    id_bounds = F.min("doc.doc_id").alias("source_id"), F.max("doc.doc_id").alias(
        "last_id"
    )
    groups = df.groupBy(key).agg(*id_bounds, count("*").alias("size"))
    return materialize(groups.filter("source_id < last_id").drop("last_id"))


def _build_document_paths(texts: DataFrame, window: int) -> DataFrame:
    """Return documents that have graph edges, with the ranges of edge starts in ``stretches``."""

    def find_minimiser_runs(docs: pa.Array, texts: pa.Array) -> Columns:
        words = Words.of(texts)
        n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
        positions = concat_ranges(words.offsets[:-1], n_windows)
        text_indices = lengths_to_segment_ids(n_windows)
        minimisers = _compute_minimisers(words.hashes(), window)[positions].view(
            np.int64
        )
        run_starts = find_run_starts(text_indices, minimisers)
        starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
        ends = starts + np.diff(run_starts, append=len(positions))
        return [
            minimisers[run_starts],
            docs.take(text_indices[run_starts]),
            starts,
            ends,
        ]

    schema = f"minimiser bigint, doc {DOC_TYPE}, start int, end int"
    runs = materialize(map_batches(texts, find_minimiser_runs, schema))
    edge_ranges = materialize(
        salted_group_join(
            runs,
            _find_cross_document_keys(runs, "minimiser"),
            ["minimiser"],
            col("doc"),
        )
        .groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("stretches"))
    )
    paths = texts.join(edge_ranges.hint("merge"), "doc").dropDuplicates(["doc"])
    return paths.withColumn("path", monotonically_increasing_id())


def _compute_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    n_covered = max(1, round(MINIMISER_SHARE * window))
    min_hashes = hash_windows(hashes, n_covered)
    n_subwindows = 1
    while n_covered < window:
        step = min(n_subwindows, window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
        n_subwindows = n_subwindows + step
    return min_hashes


def _find_junction_cuts(paths: DataFrame, window: int) -> DataFrame:
    """Return the ``cuts`` of each ``path``: positions of nodes whose visits use different edges."""

    def extract_node_visits(
        path_ids: pa.Array, texts: pa.Array, edge_ranges: pa.Array
    ) -> Columns:
        walk = _Walk.of(texts, edge_ranges)
        hashes = walk.words.hashes()
        positions = np.flatnonzero(walk.entered | walk.left)
        in_hashes = hashes.take(positions - 1, mode="clip") * walk.entered[positions]
        out_hashes = (
            hashes.take(positions + window - 1, mode="clip") * walk.left[positions]
        )
        nodes = hash_windows(hashes, window - 1)[positions]
        transitions = in_hashes * GOLDEN_GAMMA + out_hashes
        text_indices, positions = walk.coordinates(positions)
        return [
            nodes.view(np.int64),
            transitions.view(np.int64),
            path_ids.take(text_indices),
            positions,
        ]

    schema = "node bigint, turn bigint, path bigint, place int"
    visits = map_batches(
        paths.select("path", "text", "stretches"), extract_node_visits, schema
    )
    is_junction = (F.min("turn") != F.max("turn")).alias("branches")
    nodes = visits.groupBy("node").agg(is_junction, count("*").alias("size"))
    junctions = materialize(nodes.filter("branches").select("node", "size"))
    junction_visits = salted_group_join(visits, junctions, ["node"], col("path"))
    return junction_visits.groupBy("path").agg(collect_list("place").alias("cuts"))


def _extract_unitigs(
    paths: DataFrame, split_points: DataFrame, window: int
) -> DataFrame:
    """Return every unitig occurrence with the ``digest`` of its words."""

    def split_paths(
        docs: pa.Array, texts: pa.Array, edge_ranges: pa.Array, split_points: pa.Array
    ) -> Columns:
        walk = _Walk.of(texts, edge_ranges)
        is_junction = walk.entered != walk.left
        is_junction[
            _to_batch_positions(walk.words, split_points, split_points.flatten())
        ] = True
        starts = np.flatnonzero(is_junction & walk.left)
        ends = np.flatnonzero(is_junction & walk.entered) + window - 1

        joined_words, offsets = _join_words(walk.words)
        byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests = [
            xxhash.xxh3_128_digest(joined_words[start:end])
            for start, end in byte_ranges
        ]
        text_indices, positions = walk.coordinates(starts)
        return [digests, docs.take(text_indices), positions, positions + ends - starts]

    paths_with_splits = paths.join(split_points.hint("merge"), "path", "left")
    paths_with_splits = paths_with_splits.select("doc", "text", "stretches", "cuts")
    return map_batches(
        paths_with_splits,
        split_paths,
        f"digest binary, doc {DOC_TYPE}, start int, end int",
    )


class _Walk(NamedTuple):
    """A batch of paths, with per-word masks for incoming (``entered``) and outgoing (``left``) edges."""

    words: Words
    entered: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, edge_ranges: pa.Array) -> "_Walk":
        words = Words.of(texts)
        has_out_edge = _span_mask(words, edge_ranges)
        return cls(words, np.roll(has_out_edge, 1), has_out_edge)

    def coordinates(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert batch-level word positions to text indices and positions within each text."""
        text_indices = np.searchsorted(self.words.offsets, positions, "right") - 1
        return text_indices, positions - self.words.offsets[text_indices]


def _to_batch_positions(
    words: Words, lists: pa.Array, positions: pa.Array
) -> np.ndarray:
    """Convert ``positions``, flattened from one list per text, to indices into ``words``."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return positions.to_numpy() + np.repeat(words.offsets[:-1], sizes)


def _span_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by any of their text's ``spans``."""
    start_counts, end_counts = (
        np.bincount(
            _to_batch_positions(words, spans, positions),
            minlength=len(words.starts) + 1,
        )
        for positions in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Concatenate the words, each followed by one space, and return the bytes and word offsets."""
    lengths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(lengths)
    joined_words = words.data.take(concat_ranges(words.starts, lengths), mode="clip")
    joined_words[offsets[1:] - 1] = ord(" ")
    return joined_words.tobytes(), offsets


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words, (data, text_offsets) = Words.of(texts), unpack_bytes(texts)
    n_words = np.diff(words.offsets)
    removed_words = np.flatnonzero(_span_mask(words, spans))
    text_indices = lengths_to_segment_ids(n_words)[removed_words]
    starts = words.starts[removed_words]
    ends = np.minimum(
        np.append(words.starts, len(data))[removed_words + 1],
        text_offsets[text_indices + 1],
    )
    removed_bytes = concat_ranges(starts, ends - starts)
    deduped_texts = pack_bytes(
        np.delete(data, removed_bytes),
        text_offsets - np.searchsorted(removed_bytes, text_offsets),
    )
    return [deduped_texts, n_words, np.bincount(text_indices, minlength=len(texts))]
