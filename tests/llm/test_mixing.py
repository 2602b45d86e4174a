"""Tests for hierarchical budget allocation against known values and an iterative reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from amparo.llm import bpe, jobs
from amparo.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from amparo.llm.vocabulary import read_vocabulary
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

LEVELS = [MixtureLevel("lang", {"en": 3}), MixtureLevel("source", {"spam": 0})]


def collect_budgets(spark, supplies, levels, budget):
    leaves = spark.createDataFrame(
        list(supplies.items()), "path array<string>, supply bigint"
    )
    return {
        tuple(path): tokens
        for path, tokens in allocate_leaf_budgets(leaves, levels, budget, 1).collect()
    }


def redistribute_budget(supplies, levels, budget, depth=0):
    if depth == len(levels):
        return dict.fromkeys(supplies, budget)
    children, shares = defaultdict(dict), {}
    for path, supply in supplies.items():
        children[path[depth]][path] = supply
    while pending := {
        n: levels[depth].weights.get(n, 1) for n in children - shares.keys()
    }:
        rate = (budget - sum(shares.values())) / sum(pending.values())
        capacities = {name: sum(children[name].values()) for name in pending}
        capped = {
            name: size
            for name, size in capacities.items()
            if size <= rate * pending[name]
        }
        shares |= capped or {name: rate * weight for name, weight in pending.items()}
    parts = [
        redistribute_budget(children[name], levels, shares[name], depth + 1)
        for name in children
    ]
    return {path: share for part in parts for path, share in part.items()}


def test_reallocates_shortfall_to_siblings_before_other_branches(spark):
    supplies = {
        ("en", "a"): 10,
        ("en", "b"): 500,
        ("de", "a"): 900,
        ("de", "spam"): 900,
    }
    within_english = {("en", "a"): 10, ("en", "b"): 290, ("de", "a"): 100}
    assert collect_budgets(spark, supplies, LEVELS, 400) == within_english
    across_languages = {("en", "a"): 10, ("en", "b"): 500, ("de", "a"): 490}
    assert collect_budgets(spark, supplies, LEVELS, 1000) == across_languages


@pytest.mark.parametrize("share", [0, 0.1, 0.8, 2])
def test_allocation_matches_reference_on_random_trees(spark, share):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", None]
    paths = (tuple(rng.choices(names, k=3)) for _ in range(70))
    supplies = {path: int(10 ** rng.uniform(1, 6)) for path in paths}
    levels = [
        MixtureLevel("", {name: rng.uniform(0.1, 5) for name in "abc"})
        for _ in range(3)
    ]
    budget = int(share * sum(supplies.values()))
    actual = collect_budgets(spark, supplies, levels, budget)
    assert actual == pytest.approx(redistribute_budget(supplies, levels, budget), abs=3)
    assert sum(actual.values()) == min(budget, sum(supplies.values()))


def test_allocates_exact_budget_across_many_equal_weight_sources(large_spark):
    supplies = {("en", f"host{n}"): 2 + n % 2 * 50 for n in range(20_000)} | {
        ("de", "a"): 10**6
    }
    actual = collect_budgets(large_spark, supplies, LEVELS, 100_004)
    assert Counter(actual.values()) == {2: 10_000, 5: 4997, 6: 5003, 25_001: 1}


def test_selects_full_epochs_then_seeded_partial_epoch(large_spark):
    rows = [(n, generate_text(10, n), "en", "rare") for n in range(10)]
    rows += [(n, generate_text(1 + n % 9, n), "de", "hot") for n in range(10, 900)]
    docs = documents(large_spark, rows)

    def collect_mixture(docs, seed):
        mixed = mix_sources(docs, LEVELS, 340, max_epochs=3, seed=seed)
        return mixed.select(
            "doc_id", "lang", "epoch", "n_tokens", "n_selected"
        ).collect()

    result = collect_mixture(docs, 0)
    totals = Counter()
    for row in result:
        totals[row.lang, row.epoch] += row.n_selected
    assert totals == {("en", 0): 100, ("en", 1): 100, ("en", 2): 55, ("de", 0): 85}
    assert len({(row.doc_id, row.epoch) for row in result}) == len(result)
    assert sum(row.n_selected < row.n_tokens for row in result) <= 2
    assert (
        to_multiset(collect_mixture(docs.repartition(5), 0))
        == to_multiset(result)
        != to_multiset(collect_mixture(docs, 1))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        None,
        " ",
        (None, "no id", None, None),
        *[(3, "a b c")] * 3,
        (4, generate_text(100_000, 1)),
    ]
    rows.append((5, "left out", "en", "spam"))
    docs = with_clashing_columns(documents(spark, rows), "epoch", "path", "budget")
    result = mix_sources(docs, LEVELS, 10**9).collect()
    assert to_multiset(
        (row.doc_id, row.epoch, row.n_selected) for row in result
    ) == to_multiset(
        (n, epoch, size)
        for n, size in ((None, 2), (3, 3), (4, 100_000))
        for epoch in (0, 1)
    )
    assert preserves_clashing_columns(result)


def test_accepts_precomputed_token_counts(spark):
    docs = documents(spark, [(None, "no count"), (7, "x")])
    (row,) = mix_sources(docs, LEVELS, tokens=col("doc_id")).collect()
    assert (row.doc_id, row.n_tokens, row.n_selected) == (7, 7, 7)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), LEVELS).collect() == []


def test_job_matches_default_domain_weights_on_sample_data(spark, medium_dir):
    encoded = bpe.encode(jobs.read_documents(spark, medium_dir), read_vocabulary())
    total = encoded.agg(F.sum(F.size("token_ids"))).first()[0]
    by_domain = (
        jobs.training_mixture(spark, medium_dir).groupBy("domain").sum("n_selected")
    )
    expected = {
        domain: weight * total for domain, weight in jobs.DOMAIN_WEIGHTS.items()
    }
    assert dict(by_domain.collect()) == pytest.approx(expected, abs=1)
