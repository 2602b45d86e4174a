"""Tests for nearest-neighbour search on binary-quantized vectors against exact inner products."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from amparo.llm import jobs, neighbours
from amparo.llm.neighbours import build_index, search
from tests.llm.support import with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def compute_recall(results, ids, vectors, query_ids, k):
    vectors_by_id, hits = dict(zip(ids, vectors)), 0
    for query in query_ids:
        ranked = sorted(
            (row for row in results if row.query_id == query),
            key=lambda row: row["rank"],
        )
        scores = dict(zip(ids, vectors @ vectors_by_id[query]))
        assert [row["rank"] for row in ranked] == list(range(1, k + 1))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12) for row in ranked
        )
        assert ranked == sorted(ranked, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = sorted(
            scores.keys() - {query}, key=lambda vec_id: -scores[vec_id]
        )[:k]
        hits += len({row.vec_id for row in ranked} & set(exact_top_k))
    return hits / k / len(query_ids)


def test_recall_across_blocks_with_varying_vector_norms(large_spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BITS", 256 * 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.5, (3000, 1)) + 0.7
    vectors_df = table(large_spark, list(enumerate(vectors.tolist())))
    results = search(
        build_index(vectors_df), vectors_df.filter("vec_id < 50"), 10
    ).collect()
    assert compute_recall(results, range(3000), vectors, range(50), 10) >= 0.99


def test_estimates_are_unbiased_and_match_reported_standard_error(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 300))
    query = rng.normal(size=300)
    index = build_index(table(spark, list(enumerate(vectors.tolist()))))
    codes = index.codes.sort("vec_id").select("signs", "scale", "error").collect()
    signs = (
        np.unpackbits([np.frombuffer(code.signs, np.uint8) for code in codes], 1) * 2.0
        - 1
    )
    estimates = signs @ (query @ index.rotation) * [code.scale for code in codes]
    errors = (estimates - (vectors - index.centre) @ query) / np.linalg.norm(query)
    z_scores = errors / [code.error for code in codes]
    assert abs(z_scores.mean()) < 0.1 and z_scores.std() == pytest.approx(1, abs=0.1)


def test_handles_edge_case_rows_and_ties(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [9.0, float("-inf")],
    ]
    rows = [
        *((-n - 1, vector) for n, vector in enumerate(invalid)),
        *((n, [1.0, 0.1]) for n in range(10, 300)),
        (None, [9.0, 9.0]),
        (1, [2.0]),
        (1, [2.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    vectors = with_clashing_columns(table(spark, rows), "score", "signs", "query_id")
    results = search(build_index(vectors), vectors.filter("vec_id <= 10"), 3).sort(
        "query_id", "rank"
    )
    assert [(row.query_id, row.vec_id, row.score) for row in results.collect()] == [
        *((1, n, 2.0) for n in (10, 11, 12)),
        *((2, n, -1.0) for n in (10, 11, 12)),
        (10, 1, 2.0),
        *((10, n, 1.01) for n in (11, 12)),
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = table(spark, [(n, [0.1, 0.7, -0.3]) for n in range(500)])
    results = search(build_index(vectors), vectors.filter("vec_id = 1"), 3).sort("rank")
    assert [row.vec_id for row in results.collect()] == [0, 2, 3]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    vectors = table(spark, [(n, [1.0, float(n)]) for n in range(size)])
    assert search(build_index(vectors), vectors, 20).count() == size * (size - 1)


def test_recall_on_sample_embeddings(spark, samples):
    embeddings = pq.read_table(samples / "sf0.1" / "embeddings.parquet").to_pydict()
    results = jobs.nearest_embeddings(spark, str(samples / "sf0.1")).collect()
    query_ids = [vec_id for vec_id in embeddings["vec_id"] if vec_id % 20 == 0]
    assert len(results) == 20 * len(query_ids)
    assert (
        compute_recall(
            results,
            embeddings["vec_id"],
            np.array(embeddings["embedding"]),
            query_ids,
            20,
        )
        >= 0.99
    )
