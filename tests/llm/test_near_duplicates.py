"""Tests for ProbMinHash and near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from amparo.llm import jobs, near_duplicates
from amparo.llm.frames import DOC_TYPE
from amparo.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from amparo.llm.probminhash import Shingles, compute_signatures, similarity
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    generate_text,
    read_documents,
    with_clashing_columns,
    words,
)


def weighted_shingles(text):
    tokens = text.lower().split()
    counts = Counter(tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weight_pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_near_dedup(texts):
    shingles, cluster_ids = list(map(weighted_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and not shingles[a].keys().isdisjoint(
            shingles[b]
        ):
            if probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [low if label == high else label for label in cluster_ids]
    return list(enumerate(cluster_ids))


def test_signatures_estimate_weighted_similarity():
    repeated = generate_text(8, 1)
    body = generate_text(30, 2)
    texts = [
        f"{repeated} " * 40 + body,
        f"{repeated} {body} {generate_text(10, 3)}",
        body,
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 8192)
    doc_shingles = shingles.split()
    for a, b in combinations(range(3), 2):
        exact = probability_jaccard(
            weighted_shingles(texts[a]), weighted_shingles(texts[b])
        )
        assert similarity(doc_shingles[a], doc_shingles[b]) == pytest.approx(exact)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = ["one", generate_text(5000, 1), "", generate_text(40, 2)]
    batched = compute_signatures(Shingles.of(pa.array(texts), 5), 192)
    unbatched = [
        compute_signatures(Shingles.of(pa.array([text]), 5), 192)[0].tolist()
        for text in texts
    ]
    assert batched.tolist() == unbatched


def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    large_spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_BYTES", 9 * near_duplicates.MEMBER_BYTES
    )
    rng = random.Random(2)
    base = words(120, 1)
    chain_words = words(400, 2)
    passage = generate_text(100, 3)
    variants = [" ".join(w for w in base if rng.random() > 0.025) for _ in range(120)]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    shared_prefix = [f"{passage} {generate_text(5 + n, 100 + n)}" for n in range(60)]
    near_threshold = [generate_text(length, 4) for length in (104, 84, 67)]
    texts = variants + chain + shared_prefix + near_threshold + variants[:3] * 30
    rng.shuffle(texts)
    actual = cluster_near_duplicates(
        documents(large_spark, texts).repartition(3)
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(texts))


def test_finds_pair_whose_only_bucket_has_dissimilar_leader(spark):
    texts = [
        generate_text(50, 1),
        generate_text(50, 2),
        generate_text(51, 2),
        generate_text(50, 3),
    ]
    rows = [((0, 0), (n, 0), 1, [0] * 12, text) for n, text in enumerate(texts)]
    schema = f"leader {DOC_TYPE}, doc {DOC_TYPE}, bytes int, planes array<bigint>, text string"
    members = spark.createDataFrame(rows, schema)
    groups = members.drop("planes", "text")
    candidates = members.drop("leader", "bytes")
    roots = near_duplicates._cluster_candidates(groups, candidates, 0.8, 5)
    assert to_multiset(
        roots.select("doc.doc_id", "root.doc_id").collect()
    ) == to_multiset([(1, 1), (2, 1)])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(60_000, 1)
    rows = [
        (1, None, None, None),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\nWORDS "),
        (5, "two words more"),
        (5, "two words more"),
        (5, "another text with that id"),
        (7, long_text),
        (8, f"{long_text} {generate_text(10_000, 2)}"),
        (9, f"{long_text} {generate_text(20_000, 3)}"),
        (None, "two words"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "class_id", "root")
    assert to_multiset(cluster_near_duplicates(docs).collect()) == to_multiset(
        [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (5, 5), (7, 7), (8, 7), (9, 9)]
    )
    deduplicated = drop_near_duplicates(docs)
    result = deduplicated.collect()
    assert Counter(row.doc_id for row in result) == Counter([1, 3, 5, 5, 7, 9, None])
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(result)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    docs = sorted(read_documents(small_dir), key=lambda doc: doc["doc_id"])
    expected = brute_force_near_dedup([doc["text"] for doc in docs])
    assert to_multiset(
        jobs.near_duplicate_documents(spark, small_dir).collect()
    ) == to_multiset(
        (docs[index]["doc_id"], docs[root]["doc_id"], index == root)
        for index, root in expected
    )
