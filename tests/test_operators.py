"""Test each operator against a brute-force reference, using skewed keys and many ties."""

from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from itertools import accumulate, count, pairwise, product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from amparo.operators import graphs
from amparo.operators.graphs import connected_components, find_shortest_paths
from amparo.operators.lookup import lookup_join
from amparo.operators.near_texts import match_within_two_edits, match_within_one_edit
from amparo.operators.running import (
    MAX_SLICES,
    Measure,
    Slices,
    top_n_per_group,
    numbered,
    with_global_rank,
    with_running_aggregates,
)
from amparo.operators.shifting_list import get_members_as_of
from amparo.operators.timelines import (
    merge_spans,
    asof_join_requests,
    find_next_request_within,
)
from amparo.sources.sizes import estimate_size_bytes, fits_in_broadcast, measured_bytes
from amparo.sources.workspace import stage
from tests.support.service import key
from tests.support.tables import at, to_multiset, create_df, collect_rows

REQUEST_SCHEMA = "key string, seq long, requested_at timestamp"


@pytest.fixture
def random():
    return Random(1)


@pytest.fixture
def wide_spark(spark):
    """Return a session with many shuffle partitions and no AQE or auto-broadcast, to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_skewed_df(spark, hot_key):
    return spark.range(20_000).withColumn(
        "key", when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    )


def max_partition_fraction(df) -> float:
    rows = Counter(collect_rows(df.withColumn("task", spark_partition_id()))).elements()
    partition_counts = Counter(row[-1] for row in rows)
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast", ["table", "keys", "nothing"])
def test_lookup_join_matches_plain_join(spark, how, broadcast):
    session = spark.newSession()
    df = create_df(
        session, "id long, key int", enumerate([7] * 30 + [None] * 20 + [-1, 1, 2, 2])
    )
    lookup_df = session.range(2000).selectExpr("id AS key", "id * 2 AS twice")
    threshold = {"table": 2**30, "keys": measured_bytes(df), "nothing": -1}[broadcast]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold))
    assert to_multiset(
        lookup_join(df, lookup_df, "key", how, spread_by="id")
    ) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(wide_spark, hot):
    lookup_df = wide_spark.range(20_000).selectExpr("id AS key", "id AS found")
    joined_df = lookup_join(
        create_skewed_df(wide_spark, hot), lookup_df, "key", "left", spread_by="id"
    )
    assert max_partition_fraction(joined_df) < 0.15


def test_large_highly_compressed_table_is_not_broadcast(wide_spark):
    wide_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")
    lookup_df = stage(
        wide_spark.range(20_000).selectExpr("id AS key", "repeat('name', 500) AS name")
    )
    assert (
        estimate_size_bytes(lookup_df) < 200_000
        and measured_bytes(lookup_df) > 40_000_000
    )
    assert fits_in_broadcast(lookup_df.filter("key < 10")) and not fits_in_broadcast(
        lookup_df
    )
    joined_df = lookup_join(
        stage(create_skewed_df(wide_spark, 0)), lookup_df, "key", spread_by="id"
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert max_partition_fraction(joined_df.select("id")) < 0.15


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbering_distributes_skewed_group_across_partitions(wide_spark, groups):
    assert (
        max_partition_fraction(
            numbered(create_skewed_df(wide_spark, 0), "n", "id", groups)
        )
        < 0.15
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        create_skewed_df(spark, 0), ["key"], [desc("id")], 2, "place"
    )
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(top_df.filter("key = 0")) == to_multiset(
        [(19_998, 0, 1), (19_996, 0, 2)]
    )


def test_top_n_per_group_uses_two_phases_for_large_n(spark):
    top_df = top_n_per_group(create_skewed_df(spark, 0), ["key"], ["id"], 1500, "place")
    assert "_task" in top_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(top_df.filter("key = 0")) == to_multiset(
        (2 * n, 0, n + 1) for n in range(1500)
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slices", [None, Slices(()), Slices((-1e30, 0.5, 2.0**62))])
def test_running_aggregates_match_brute_force(spark, random, descending, slices):
    # Adjacent integers near 2^62 are indistinguishable when cast to double.
    sort_keys = [
        None,
        -(2**63),
        *range(-40, 40),
        *range(2**62 - 9, 2**62 + 9),
        2**63 - 1,
    ]
    groups = {
        group: [
            (sort_key, random.randint(-9, 9))
            for sort_key in sort_keys
            if random.random() < fraction
        ]
        for group, fraction in (("hot", 1), ("cold", 0.05), (None, 0.3))
    }
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    random.shuffle(rows)
    expected = []
    for group, group_rows in groups.items():
        group_rows = group_rows[::-1] if descending else group_rows
        values = [value for _, value in group_rows]
        for row, *running_values in zip(
            group_rows, accumulate(values), accumulate(values, max), strict=True
        ):
            expected.append((group, *row, *running_values, sum(values)))
    value = col("value")
    measures = {
        "sum": Measure(F.sum, value),
        "max": Measure(F.max, value),
        "total": Measure(F.sum, value, whole_group=True),
    }
    df = create_df(spark, "group string, place long, value int", rows)
    actual = with_running_aggregates(
        df, measures, ["place"], ["group"], descending=descending, slices=slices
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, MAX_SLICES - 1])
def test_slice_index_counts_boundaries_at_or_below_value(spark, n_cuts):
    boundaries = tuple(2.0 * i for i in range(n_cuts))
    values_df = spark.range(-2, 2 * n_cuts + 2).selectExpr("nullif(id, -2) AS value")
    expected = [
        (None, 0),
        *((n, bisect_right(boundaries, n)) for n in range(-1, 2 * n_cuts + 2)),
    ]
    assert to_multiset(
        Slices(boundaries).label(values_df, "value", "slice")
    ) == to_multiset(expected)


def test_global_rank_assigns_same_rank_to_ties(large_spark, random):
    values = [random.choice([0, random.randint(-20, 20)]) for _ in range(200)]
    df = create_df(large_spark, "id long, value long", enumerate(values))
    expected = [
        (n, v, 1 + sum(other > v for other in values)) for n, v in enumerate(values)
    ]
    assert to_multiset(
        with_global_rank(df, "rank", "value", spread_by="id")
    ) == to_multiset(expected)


def requests(random, seqs):
    return [
        (random.choice("aaab"), seq, at(minutes=random.randrange(90))) for seq in seqs
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_request(large_spark, random, forward):
    left_rows = requests(random, range(150))
    right_rows = requests(random, range(60)) * 2
    tolerance = timedelta(minutes=2)
    expected = []
    for join_key, seq, time in left_rows:
        start, end = (time, time + tolerance) if forward else (time - tolerance, time)
        candidates = [
            (t, s) for k, s, t in right_rows if k == join_key and start <= t <= end
        ]
        match_at, match_seq = (min if forward else max)(
            candidates, default=(None, None)
        )
        expected.append((join_key, seq, time, match_seq, match_at))
    left_df, right_df = (
        create_df(large_spark, REQUEST_SCHEMA, rows) for rows in (left_rows, right_rows)
    )
    assert to_multiset(
        asof_join_requests(left_df, right_df, ["key"], tolerance, forward=forward)
    ) == to_multiset(expected)


@pytest.mark.parametrize("minutes", [0, 25])
def test_finds_next_request_when_time_and_seq_order_differ(spark, random, minutes):
    left_rows = requests(random, range(0, 600, 2))
    right_rows = requests(random, range(0, 600, 3))
    tolerance = timedelta(minutes=minutes)
    candidates_by_seq = {
        seq: [
            s
            for k, s, t in right_rows
            if k == join_key and s > seq and time <= t <= time + tolerance
        ]
        for join_key, seq, time in left_rows
    }
    left_df, right_df = (
        create_df(spark, REQUEST_SCHEMA, rows) for rows in (left_rows, right_rows)
    )
    expected = [(seq, min(seqs)) for seq, seqs in candidates_by_seq.items() if seqs]
    assert to_multiset(
        find_next_request_within(left_df, right_df, ["key"], tolerance)
    ) == to_multiset(expected)


def test_merges_spans_within_max_gap(spark):
    minutes = [(0, 200), (40, 41), (100, 101), (230, 230), (261, 261), (261, 270)]
    spans = [("a", at(minutes=start), at(minutes=end), 1) for start, end in minutes]
    spans_df = create_df(
        spark, "key string, started_at timestamp, ended_at timestamp, n long", spans
    )
    assert to_multiset(
        merge_spans(spans_df, ["key"], timedelta(minutes=30), ["n"])
    ) == to_multiset(
        [("a", at(), at(minutes=230), 4), ("a", at(minutes=261), at(minutes=270), 2)]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, random):
    chain = random.sample(range(1000), 1000)
    edges = [
        *pairwise(chain),
        *((2500, n) for n in range(2000, 2500)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    expected = [(n, 0) for n in chain] + [(n, 2000) for n in range(2000, 2501)]
    expected += [(n, -3) for n in (-1, -2, -3)]
    assert to_multiset(
        connected_components(create_df(spark, "a long, b long", edges * 2))
    ) == to_multiset(expected)


def test_shortest_paths_break_ties_by_lowest_origin(spark, random):
    memberships = {(random.randrange(60), random.randrange(100)) for _ in range(150)}
    sources = [3, 11, 42]
    hub_origins = {hub: hub for hub in sources}
    best_paths = {}
    for hops in range(1, 100):
        for hub, node in memberships:
            if hub in hub_origins:
                best_paths[node] = min(
                    best_paths.get(node, (hops, hub_origins[hub])),
                    (hops, hub_origins[hub]),
                )
        candidates = sorted(
            ((best_paths[n], hub) for hub, n in memberships if n in best_paths),
            reverse=True,
        )
        hub_origins = {hub: origin for (_, origin), hub in candidates}
    actual = find_shortest_paths(
        create_df(spark, "hub int, node int", memberships),
        create_df(spark, "hub int", zip(sources)),
    )
    assert to_multiset(actual.select("node", "hops", "origin")) == to_multiset(
        (n, *path) for n, path in best_paths.items()
    )


def test_shortest_paths_converge_quickly_on_long_chain_and_cycle(
    spark, random, monkeypatch
):
    chain = random.sample(range(1001), 1001)
    cycle = [*range(2000, 2301), 2000]
    edges = [*pairwise(chain), *pairwise(cycle)]
    memberships = [
        (hub, node) for hub, endpoints in enumerate(edges) for node in endpoints
    ]
    memberships += [(-1, chain[0]), (-2, chain[-1]), (-3, cycle[0])]
    expected = [
        (node, *min((n + 1, -1), (1001 - n, -2))) for n, node in enumerate(chain)
    ]
    expected += [(node, min(n, 301 - n) + 1, -3) for n, node in enumerate(cycle[:-1])]
    concurrently_spy = Mock(wraps=graphs.concurrently)
    monkeypatch.setattr(graphs, "concurrently", concurrently_spy)
    sources_df = create_df(spark, "hub int", zip([-1, -2, -3]))
    actual = find_shortest_paths(
        create_df(spark, "hub int, node int", memberships), sources_df
    )
    assert to_multiset(actual.select("node", "hops", "origin")) == to_multiset(expected)
    assert concurrently_spy.call_count <= 12


def test_leaf_nodes_do_not_slow_shortest_path_convergence(spark, random, monkeypatch):
    chain = random.sample(range(201), 201)
    memberships = [
        (hub, n) for hub in range(200) for n in (*chain[hub : hub + 2], 1000 + hub)
    ]
    memberships.append((-1, 1000))
    hops, frontier = {}, {1000}
    for distance in count(1):
        hops |= dict.fromkeys(frontier, distance)
        hubs = {hub for hub, node in memberships if node in frontier}
        if not (
            frontier := {node for hub, node in memberships if hub in hubs} - hops.keys()
        ):
            break
    concurrently_spy = Mock(wraps=graphs.concurrently)
    monkeypatch.setattr(graphs, "concurrently", concurrently_spy)
    actual = find_shortest_paths(
        create_df(spark, "hub int, node int", memberships),
        create_df(spark, "hub int", [(-1,)]),
    )
    assert to_multiset(actual.select("node", "hops")) == to_multiset(hops.items())
    assert max(hops.values()) == 201 and concurrently_spy.call_count <= 12


def test_hot_key_counts_are_cached_across_joins(wide_spark):
    skewed_df = create_skewed_df(wide_spark, 0)
    lookup_df = wide_spark.range(20_000).toDF("key")
    first_df = lookup_join(skewed_df, lookup_df, "key", spread_by="id")
    skewed_df.groupBy = Mock(side_effect=AssertionError("the keys were counted again"))
    second_df = lookup_join(skewed_df, lookup_df, "key", "left", spread_by="id")
    assert max_partition_fraction(second_df) == max_partition_fraction(first_df) < 0.2


def compute_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def generate_random_string(random, alphabet: str, max_length: int) -> str:
    return "".join(random.choices(alphabet, k=random.randint(0, max_length)))


def test_candidates_within_one_edit_are_counted_once(spark, random):
    queries, references = (
        {generate_random_string(random, "1:=🙏", 5) for _ in range(200)}
        for _ in range(2)
    )
    expected = []
    for text in queries:
        matches = (
            [text]
            if text in references
            else [ref for ref in references if compute_edit_distance(text, ref) == 1]
        )
        if matches:
            expected.append(
                (text, int(text not in references), len(matches), min(matches))
            )
    dfs = (
        create_df(spark, "text string", zip(texts)) for texts in (queries, references)
    )
    assert to_multiset(match_within_one_edit(*dfs)) == to_multiset(expected)


@pytest.mark.parametrize("bucket_size", [1, 4, 1000])
def test_fuzzy_match_is_independent_of_bucket_size(spark, random, bucket_size):
    blocks = {
        "short": {
            generate_random_string(random, "abcdefghijklmnop🙏", 4) for _ in range(60)
        },
        "dense": {generate_random_string(random, "abc", 9) for _ in range(120)},
        "common words": {
            f"rede {generate_random_string(random, 'abcdefg', 5)} sp" for _ in range(80)
        },
        "numbered": {
            "lar " + "".join(digits) for digits in product("012345", repeat=2)
        },
        "apart": {"lar 00", "xlar 0", "ar 00yy", "other"},
    }
    texts = [
        (block, text) for block, members in blocks.items() for text in sorted(members)
    ]
    random.shuffle(texts)
    expected = []
    for text_id, (block, text) in enumerate(texts):
        candidates = [
            (compute_edit_distance(text, t), n)
            for n, (b, t) in enumerate(texts)
            if b == block and t != text
        ]
        distance, match_id = min(candidates)
        if distance <= 2:
            expected.append((text_id, match_id, distance))
    texts_df = create_df(
        spark,
        "id int, block string, text string",
        [(n, *t) for n, t in enumerate(texts)],
    )
    assert to_multiset(
        match_within_two_edits(stage(texts_df), bucket_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_fanout", [4, 64])
def test_get_members_as_of_returns_point_in_time_pages(spark, random, max_fanout):
    members = []
    for member_id in random.sample(range(-500, 500), 60):
        added_seq, removed_seq = sorted(random.sample(range(100), 2))
        members.append(
            (
                member_id,
                random.choice([None, added_seq, 0]),
                random.choice([None, removed_seq]),
            )
        )
    reads = [
        (seq, start, start + 5)
        for seq in range(101)
        for start in [random.randrange(50)]
    ]
    expected = []
    for seq, start, stop in reads:
        active_ids = [
            n
            for n, added, removed in members
            if (added is None or added < seq) and (removed is None or removed >= seq)
        ]
        expected += [(seq, member_id) for member_id in sorted(active_ids)[start:stop]]
    actual = get_members_as_of(
        create_df(spark, "id long, entered long, left long", members),
        create_df(spark, "seq long, start long, stop long", reads),
        max_fanout,
    )
    assert to_multiset(actual) == to_multiset(expected)
