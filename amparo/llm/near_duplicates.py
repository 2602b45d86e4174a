"""Near-duplicate document clustering with ProbMinHash LSH banding and exact verification.

1. Documents with identical weighted shingles are deduplicated, so copies add no further cost.
2. Documents that match on a signature band share an LSH bucket. The bucket's most representative
   member is its leader, and all buckets with the same leader form a *candidate group*.
3. Each leader is compared with its group, and the connected components of the matches become
   clusters. This resolves a large set of near duplicates with one comparison per document.
4. If a group still spans several clusters, members outside its largest cluster are compared with
   the other members. Bucket sizes are never capped, so no match within a bucket is lost.

Comparisons run in tiles of bounded size, which emit spanning edges rather than all pairs. Two
documents match only if the exact similarity of their full texts meets the threshold.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)

from amparo.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_segment_ids
from amparo.llm.batches import Columns, map_batches
from amparo.llm.components import find_component_roots
from amparo.llm.frames import (
    DOC_TYPE,
    join_doc_results,
    select_keyed_texts,
    salted_group_join,
    materialize,
)
from amparo.llm.probminhash import (
    Shingles,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)

REGISTERS = 192

# Use the longest band for which a pair at the threshold has at most this false negative rate.
MAX_MISS_CHANCE = 1e-4

# Skip verification if a pair's estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5

# Target text size for each side of a tile. Each text adds MEMBER_BYTES of overhead.
BLOCK_BYTES = 2**21
MEMBER_BYTES = 2**14

# Bits kept per register for similarity estimates. Each bit plane is packed into 64-bit words.
_PLANES = 4
_ROUNDING = 1e-9


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two documents are connected if their ``width``-word shingles have a probability Jaccard
    similarity of at least ``threshold``. Case and whitespace are ignored, and null, empty and blank
    texts are duplicates of each other. Rows with a null id are excluded. Rows with the same id and
    text count as one document, and each receives its result; rows that share only the id are
    separate documents.
    """
    return _classes(docs, threshold, width).selectExpr(
        "doc.doc_id", "root.doc_id AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, choosing the smallest id.

    Rows with a null id are deduplicated by exact text.
    """
    duplicates = _classes(docs, threshold, width).filter("doc != root").distinct()
    return join_doc_results(docs, materialize(duplicates), "left_anti", once=True)[0]


def _classes(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and a shingle must have a word"
        )
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, threshold, width))
    first_doc = F.min(struct("doc", "buckets", "planes")).alias("first")
    unique_docs = sketches.groupBy("digest").agg(first_doc, count("*").alias("size"))
    unique_docs = materialize(unique_docs.select("digest", "size", "first.*"))

    bucket_members = materialize(_find_shared_buckets(unique_docs))
    candidates = unique_docs.select("doc", "planes").join(
        bucket_members.hint("merge"), "doc", "left_semi"
    )
    candidates = materialize(
        texts.join(candidates.hint("merge"), "doc").dropDuplicates(["doc"])
    )
    groups = materialize(
        _build_candidate_groups(bucket_members, candidates, threshold, width)
    )
    roots = _cluster_candidates(groups, candidates, threshold, width)

    digest_roots = unique_docs.join(roots.hint("merge"), "doc", "left")
    digest_roots = materialize(
        digest_roots.select("digest", "size", coalesce("root", "doc").alias("root"))
    )
    return salted_group_join(sketches, digest_roots, ["digest"], col("doc")).select(
        "doc", "root"
    )


def _compute_sketches(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Compute each text's weighted shingle ``digest``, LSH ``buckets`` and bit ``planes``."""
    band_size = band_length(threshold)
    salts = np.arange(REGISTERS, dtype=np.uint64) * GOLDEN_GAMMA

    def sketch_batch(docs: pa.Array, texts: pa.Array) -> Columns:
        shingles = Shingles.of(texts, width)
        digests = [
            xxhash.xxh3_128_digest(
                doc_shingles.hashes.tobytes() + doc_shingles.counts.tobytes()
            )
            for doc_shingles in shingles.split()
        ]
        hashes = mix64(compute_signatures(shingles, REGISTERS) + salts)
        buckets = hashes.reshape(len(texts), -1, band_size).sum(axis=2).view(np.int64)
        bits = np.hstack(
            [(hashes >> plane & 1).astype(np.uint8) for plane in range(_PLANES)]
        )
        return [
            docs,
            digests,
            list(buckets),
            list(np.packbits(bits, axis=1).view(np.int64)),
        ]

    schema = (
        f"doc {DOC_TYPE}, digest binary, buckets array<bigint>, planes array<bigint>"
    )
    return map_batches(texts, sketch_batch, schema)


def band_length(threshold: float) -> int:
    """Return the number of registers per LSH band."""
    lengths = [length for length in range(1, REGISTERS + 1) if REGISTERS % length == 0]
    valid_lengths = [
        n for n in lengths if (1 - threshold**n) ** (REGISTERS // n) <= MAX_MISS_CHANCE
    ]
    return max(valid_lengths, default=1)


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    entries = unique_docs.select("doc", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return salted_group_join(entries, shared_buckets, ["bucket"], col("doc")).select(
        "bucket", "doc"
    )


def _compute_unique_shingle_odds(candidates: DataFrame, width: int) -> DataFrame:
    """Compute each document's weight ratio of unique shingles to those shared with other candidates.

    A pair's similarity is at most 1 / (1 + the sum of both ``odds``). This prunes any number of
    documents that only share a passage, without pairwise comparisons.
    """

    def explode_shingles(docs: pa.Array, texts: pa.Array) -> Columns:
        shingles = Shingles.of(texts, width)
        doc_keys = docs.take(lengths_to_segment_ids(np.diff(shingles.offsets)))
        return [*doc_keys.flatten(), shingles.hashes.view(np.int64), shingles.shares]

    schema = "doc_id bigint, content bigint, shingle bigint, share double"
    occurrence_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "content", "share")
    ]
    return (
        map_batches(candidates.select("doc", "text"), explode_shingles, schema)
        .groupBy("shingle")
        .agg(count("*").alias("uses"), *occurrence_aggs)
        .filter("uses = 1")
        .groupBy(struct("doc_id", "content").alias("doc"))
        .agg(
            (F.sum("share") / greatest(1 - F.sum("share"), lit(_ROUNDING))).alias(
                "odds"
            )
        )
    )


def _build_candidate_groups(
    bucket_members: DataFrame, candidates: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Pair each ``leader`` with every ``doc`` in its buckets (itself included) and the doc's ``bytes``.

    The leader has the lowest odds in its bucket, so a member whose similarity bound rules out the
    leader cannot match any other member either.
    """
    sizes = candidates.select(
        "doc", (octet_length("text") + MEMBER_BYTES).alias("bytes")
    )
    doc_stats = sizes.join(
        _compute_unique_shingle_odds(candidates, width).hint("merge"), "doc", "left"
    )
    members = materialize(
        bucket_members.join(doc_stats.fillna(0.0, "odds").hint("merge"), "doc")
    )
    leader_agg = F.min(struct("odds", "doc")).alias("first")
    leaders = materialize(
        members.groupBy("bucket").agg(leader_agg, count("*").alias("size"))
    )
    return (
        salted_group_join(members, leaders, ["bucket"], col("doc"))
        .filter(col("odds") + col("first.odds") <= 1 / threshold - 1 + _ROUNDING)
        .selectExpr("first.doc AS leader", "doc", "bytes")
        .distinct()
    )


def _cluster_candidates(
    groups: DataFrame, candidates: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Map each matched ``doc`` to its ``root``, the first document in its cluster."""
    members = groups.selectExpr(
        "*", "doc AS root", "doc = leader AS seeks", "NOT seeks AS sought"
    )
    roots = materialize(
        find_component_roots(_find_similar_pairs(members, candidates, threshold, width))
    )

    non_leaders = groups.filter("doc != leader").join(
        roots.hint("merge"), "doc", "left"
    )
    non_leaders = materialize(non_leaders.withColumn("root", coalesce("root", "doc")))
    multi_cluster_groups = materialize(
        non_leaders.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .filter("largest.count < size")
    )
    members = salted_group_join(
        non_leaders, multi_cluster_groups, ["leader"], col("doc")
    ).selectExpr(
        *non_leaders.columns, "root != largest.root AS seeks", "true AS sought"
    )
    extra_edges = materialize(
        _find_similar_pairs(materialize(members), candidates, threshold, width)
    )
    if extra_edges.isEmpty():
        return roots
    return find_component_roots(extra_edges.union(roots.select("root", "doc")))


def _find_similar_pairs(
    members: DataFrame, candidates: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compare each group's queries (``seeks``) with its targets (``sought``) of a different ``root``.

    Queries are hash-partitioned into rows and targets into columns. Each row and column pair is
    processed as one tile.
    """
    grids = members.groupBy("leader").agg(
        count("*").alias("size"),
        expr(f"ceil(sum(bytes) FILTER (WHERE seeks) / {BLOCK_BYTES}) AS n_rows"),
        expr(f"ceil(sum(bytes) FILTER (WHERE sought) / {BLOCK_BYTES}) AS n_columns"),
    )
    tiles = (
        salted_group_join(members, materialize(grids.dropna()), ["leader"], col("doc"))
        .join(candidates.hint("merge"), "doc")
        .withColumn("seeking", explode(lit([True, False])))
        .filter("IF(seeking, seeks, sought)")
        .selectExpr(
            "*", "explode(sequence(0, IF(seeking, n_columns, n_rows) - 1)) AS across"
        )
        .selectExpr(
            "leader",
            "IF(seeking, pmod(xxhash64(doc), n_rows), across) AS row",
            "IF(seeking, across, pmod(xxhash64(doc), n_columns)) AS column",
            *("seeking", "doc", "root", "planes", "text"),
        )
    )
    return tiles.groupBy("leader", "row", "column").applyInArrow(
        lambda tile: _find_spanning_edges_in_tile(tile, threshold, width),
        f"one {DOC_TYPE}, other {DOC_TYPE}",
    )


def _find_spanning_edges_in_tile(
    tile: pa.Table, threshold: float, width: int
) -> pa.Table:
    """Return a spanning forest over the tile's matching clusters, with fewer edges than input rows."""
    docs, roots, planes, texts = (
        tile[name].combine_chunks() for name in ("doc", "root", "planes", "text")
    )
    is_query = tile["seeking"].to_numpy()
    shingles = Shingles.of(texts, width)
    doc_shingles = shingles.split()
    normalised_weights = shingles.shares
    planes = planes.flatten().to_numpy().view(np.uint64).reshape(len(tile), _PLANES, -1)
    labels = np.unique(np.column_stack(roots.flatten()), axis=0, return_inverse=True)[
        1
    ].ravel()
    mismatch_prob = (1 - threshold) * (1 - 2**-_PLANES)
    mismatch_std = math.sqrt(REGISTERS * mismatch_prob * (1 - mismatch_prob))
    max_mismatches = math.ceil(
        REGISTERS * mismatch_prob + ESTIMATE_MARGIN * mismatch_std
    )

    edges, cutoff = [], threshold - _ROUNDING
    for query in np.flatnonzero(is_query):
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(planes ^ planes[query], axis=1)
        ).sum(axis=1)
        targets = np.flatnonzero(
            ~is_query & (labels != labels[query]) & (mismatches <= max_mismatches)
        )
        for target in targets[
            similarity_upper_bounds(shingles, normalised_weights, query, targets)
            >= cutoff
        ]:
            if (
                labels[target] != labels[query]
                and similarity(doc_shingles[query], doc_shingles[target]) >= cutoff
            ):
                labels[labels == labels[target]] = labels[query]
                edges.append((query, target))
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": docs.take(endpoints[0]), "other": docs.take(endpoints[1])})
