"""Nearest neighbour search by inner product, using random rotation and one-bit quantization.

Each vector is centred on the corpus mean, randomly rotated and quantized to its sign bits. Two
scalars convert the product of those signs and a rotated query into an unbiased inner product
estimate and an error bound (RaBitQ; Gao and Long, 2024). Only vectors whose upper bound reaches a
query's top-k cutoff are rescored exactly. Both the queries and the index are partitioned into
blocks, and each task processes one block of each, so neither has to fit on one machine.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
)

from amparo.llm.arrays import lengths_to_segment_ids, concat_ranges
from amparo.llm.batches import Columns, with_computed_columns
from amparo.llm.frames import materialize
from amparo.operators.running import top_n_per_group

# Shorter vectors are rotated into this many dimensions; the error scales as 1 / sqrt(bits).
MIN_CODE_BITS = 256

# Limits the broadcast rotation matrix to 128 MB.
MAX_DIMENSIONS = 4096

# Target number of code bits per index block and queries per query block.
BLOCK_BITS = 2**22
BLOCK_QUERIES = 1024

# Maximum number of entries in any intermediate matrix within a task.
MATRIX_ENTRIES = 2**21


class QuantizedIndex(NamedTuple):
    """Materialized ``codes`` for ``size`` vectors, with their shared centroid and rotation matrix."""

    codes: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(vectors: DataFrame, seed: int = 0) -> QuantizedIndex:
    """Build a quantized index from the ``vec_id`` and ``embedding`` columns.

    Rows are excluded if the id is null, or the vector is null, all zeros or has a null or
    non-finite component. Duplicate rows are indexed once. Shorter vectors are zero-padded.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    size, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    centroid = np.zeros(dimensions or 1)
    if len(centroid) > MAX_DIMENSIONS:
        raise ValueError(f"a vector has more than {MAX_DIMENSIONS} components")
    for dim, total in (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        centroid[dim] = total / size
    n_bits = max(MIN_CODE_BITS, 64 * math.ceil(len(centroid) / 64))
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
    )[0].T
    rotation_bc = vectors.sparkSession.sparkContext.broadcast(rotation)

    def encode(embeddings: pa.Array) -> Columns:
        rotated = (_to_matrix(embeddings, len(centroid)) - centroid) @ rotation_bc.value
        sq_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            sq_norms, l1_norms, out=np.zeros_like(sq_norms), where=l1_norms > 0
        )
        errors = np.sqrt(
            np.maximum(n_bits * np.square(scales) - sq_norms, 0) / (n_bits - 1)
        )
        return [list(map(bytes, np.packbits(rotated > 0, axis=1))), scales, errors]

    schema = "signs binary, scale double, error double"
    codes = materialize(
        with_computed_columns(valid_vectors, [col("embedding")], encode, schema)
    )
    return QuantizedIndex(codes, size, centroid, rotation)


def search(
    index: QuantizedIndex, queries: DataFrame, count: int, confidence: float = 3.0
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the exact inner product in double precision, with ties broken by the smaller id. Results exclude
    the query's own id. Queries are filtered like indexed vectors, and rows with the same query id
    share one ranking. A true neighbour is missed only if its score is underestimated by more than
    ``confidence`` standard errors.
    """
    queries = materialize(_filter_valid_vectors(queries))
    n_query_blocks = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    n_index_blocks = math.ceil(index.size * index.rotation.shape[1] / BLOCK_BITS) or 1
    transform_bc = queries.sparkSession.sparkContext.broadcast(
        (index.centre, index.rotation)
    )

    def search_block(query_block: pa.Table, codes: pa.Table) -> pa.Table:
        return _search_block(query_block, codes, *transform_bc.value, count, confidence)

    tile_keys = ["query_block", "index_block"]
    tiled_queries = queries.withColumns(
        dict(zip(tile_keys, (_own(n_query_blocks), _explode_block_ids(n_index_blocks))))
    )
    tiled_codes = index.codes.withColumns(
        dict(zip(tile_keys, (_explode_block_ids(n_query_blocks), _own(n_index_blocks))))
    )
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_codes.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return (
        vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .distinct()
    )


def _own(n_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "embedding"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, dropping extra dimensions, which cannot affect the scores."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix[lengths_to_segment_ids(lengths), columns] = embeddings.flatten().to_numpy()
    return matrix[:, :dimensions]


def _search_block(
    query_block: pa.Table,
    codes: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    count: int,
    confidence: float,
) -> pa.Table:
    """Find each query's nearest neighbours within one block of ``codes``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(query_block) or not len(codes):
        return schema.empty_table()
    ids, scales, errors = (
        codes[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    vectors = _to_matrix(codes["embedding"].combine_chunks(), len(centroid))
    packed = np.frombuffer(b"".join(codes["signs"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    k, results = min(count, len(ids)), []

    for batch in query_block.combine_chunks().to_batches(
        max(1, MATRIX_ENTRIES // len(ids))
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["embedding"], len(centroid))
        norms = np.linalg.norm(queries, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        not_self = query_ids[:, None] != ids
        estimates = ((queries / norms @ rotation).astype(np.float32) @ signs.T) * scales
        upper_bounds = estimates + confidence * errors

        # Derive the pruning cutoff from the exact scores of the top-k estimates. Cap it at their
        # upper bounds so that those vectors and all their duplicates are rescored.
        top_k = np.argpartition(np.where(not_self, -estimates, np.inf), k - 1)[:, :k]
        exact_scores = _compute_inner_products(
            queries, vectors, np.arange(len(queries)).repeat(k), top_k.ravel()
        )
        exact_scores = (
            exact_scores.reshape(top_k.shape) - (queries @ centroid)[:, None]
        ) / norms
        cutoffs = np.minimum(
            exact_scores, np.take_along_axis(upper_bounds, top_k, 1)
        ).min(axis=1, keepdims=True)

        rows, columns = np.nonzero(~(upper_bounds < cutoffs) & not_self)
        scores = _compute_inner_products(queries, vectors, rows, columns)
        order = np.lexsort((ids[columns], -scores, rows))
        selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        results.append(
            pa.table([query_ids[rows], ids[columns], scores], schema=schema).take(
                selected
            )
        )
    return pa.concat_tables(results)


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, summing in dimension order so identical vectors tie."""
    scores = np.empty(len(rows))
    chunk_size = max(1, MATRIX_ENTRIES // queries.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            queries[rows[chunk]] * vectors[columns[chunk]], axis=1
        )[:, -1]
    return scores
