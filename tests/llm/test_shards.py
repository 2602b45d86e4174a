"""Tests for stratified sharding: shard balance, source distribution and output files."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from amparo.llm import jobs
from amparo.llm.shards import assign_shards, write_shards
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    generate_text,
    read_documents,
    with_clashing_columns,
)

GROUP_SIZES = {"hot": 1203, "large": 700, "small": 91, None: 17, "single": 1}


@pytest.fixture(scope="module")
def corpus(large_spark):
    sources = [source for source, size in GROUP_SIZES.items() for _ in range(size)]
    return documents(
        large_spark, [(n, "same", "en", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows, shard_count):
    sizes = Counter(row.shard for row in rows)
    counts = [sizes[shard] for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_interleaves_sources_by_fractional_rank(corpus):
    assigned = assign_shards(corpus, 7)
    rows = assigned.sort("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 7)
    ranks = [
        ((n + 0.5) / size, name or "")
        for name, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    assert [row.source or "" for row in rows] == [source for _, source in sorted(ranks)]
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[k, source] - GROUP_SIZES[source] / 7) < 2
        for k in range(7)
        for source in GROUP_SIZES
    )
    assert "Python" not in get_executed_plan(
        assigned
    ) and "Arrow" not in get_executed_plan(assigned)


def test_assignment_depends_on_seed_but_not_partitioning(corpus):
    baseline = to_multiset(assign_shards(corpus, 4).collect())
    assert to_multiset(assign_shards(corpus.repartition(5), 4).collect()) == baseline
    assert len(to_multiset(assign_shards(corpus, 4, seed=1).collect()) & baseline) < 20


def test_writes_each_shard_in_slot_order(corpus, out):
    write_shards(assign_shards(corpus, 2), out)
    for shard in range(2):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(GROUP_SIZES.values()) // 2))


@pytest.mark.parametrize("shard_count", [1, 3, 100])
def test_handles_edge_case_rows(spark, shard_count):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, generate_text(100_000, 1)),
        *[(3, "again")] * 40,
    ]
    docs = with_clashing_columns(documents(spark, rows), "SHARD", "slot", "total")
    result = assign_shards(docs, shard_count).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        row[:2] for row in rows
    )
    assert_balanced_and_contiguous(result, shard_count)
    assert preserves_clashing_columns(result)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_manifest_includes_all_sample_documents(spark, small_dir):
    rows = jobs.shard_manifest(spark, small_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert to_multiset((row.doc_id, row["size"]) for row in rows) == to_multiset(
        (doc["doc_id"], len(doc["text"].encode()) + 1)
        for doc in read_documents(small_dir)
    )
