"""Iterative graph algorithms for paths of any length. Iterations are staged to truncate lineage."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from amparo.operators.lookup import lookup_join
from amparo.session import concurrently
from amparo.sources.workspace import stage

# Caps shortcut doubling, which may never terminate on a cycle. No path exceeds two to this power.
MAX_SHORTCUT_LEVEL = 30


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the lowest node connected to it.

    ``edge_list`` has two columns, the endpoints of an undirected edge, and no self-loops. Each
    iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the graph. Reseeding the hash per iteration shrinks any graph by a constant factor on
    average, so even a long path takes a logarithmic number of iterations (randomised contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    edges = stage(edge_list.toDF("a", "b").distinct())
    contractions = []
    for iteration in count():
        representatives = stage(_pick_representatives(edges, iteration))
        contractions.append(representatives)
        edges = stage(_contract_edges(edges, representatives))
        if edges.isEmpty():
            break

    # Compose the contractions in reverse, smallest first, to keep the total work linear.
    roots = contractions.pop()
    for representatives in reversed(contractions):
        joined = lookup_join(
            representatives,
            roots.toDF("head", "root"),
            "head",
            "left",
            spread_by="node",
        )
        roots = stage(joined.select("node", coalesce("root", "head").alias("head")))
    component_ids = roots.groupBy("head").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "head", spread_by="node").select(
        "node", "component"
    )


def _pick_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("hash"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
        )
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("head"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = lookup_join(edges, representatives.toDF("a", "head_a"), "a", spread_by="b")
    edges = lookup_join(edges, representatives.toDF("b", "head_b"), "b", spread_by="a")
    return (
        edges.filter("head_a != head_b")
        .select(
            least("head_a", "head_b").alias("a"),
            greatest("head_a", "head_b").alias("b"),
        )
        .distinct()
    )


def find_shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find multi-source shortest paths in a graph where nodes sharing a hub are adjacent.

    ``memberships`` has distinct ``(hub, node)`` pairs and ``sources`` has distinct hubs. Returns
    each reachable ``node``, its distance in ``hops`` (1 for a member of a source hub) and its
    nearest source as ``origin``. Ties go to the lowest source.

    In each iteration, nodes with an improved path propagate it through their hubs, so a hub with n
    members costs n rows instead of n² edges. Paths also propagate over shortcut edges that double
    in length each iteration, so a chain takes a logarithmic number of iterations. Dead ends
    (degree-one vertices) would prevent chain detection, so they are pruned before the search and
    resolved afterwards. The result is exact because every shortcut represents a real walk and the
    search runs to convergence.
    """
    memberships = memberships.toDF("hub", "node")
    origins = sources.toDF("hub").selectExpr("hub", "0L AS hops", "hub AS origin")
    seed_paths = stage(
        _select_best_paths(_extend_paths(memberships, origins, "hub", "node", lit(1)))
    )
    shared_hub_edges = _drop_dead_ends(memberships, "hub", "node")
    core_edges = _drop_dead_ends(
        _drop_dead_ends(shared_hub_edges, "node", "hub"), "hub", "node"
    )
    paths = _search_from_frontier(
        core_edges,
        stage(
            _select_best_paths(
                seed_paths, _propagate_via_hubs(shared_hub_edges, seed_paths)
            )
        ),
    )
    paths = _select_best_paths(paths, _propagate_via_hubs(shared_hub_edges, paths))
    return paths.select("node", "origin", col("hops").cast("int").alias("hops"))


def _drop_dead_ends(
    memberships: DataFrame, vertex_col: str, other_col: str
) -> DataFrame:
    """Keep memberships whose ``vertex_col`` vertex has a degree greater than one."""
    non_leaves = stage(memberships.groupBy(vertex_col).count().filter("count > 1"))
    filtered = lookup_join(
        memberships, non_leaves, vertex_col, "left_semi", spread_by=other_col
    )
    return stage(filtered.select("hub", "node"))


def _search_from_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return every path that was a node's best in some iteration. Results are append-only."""
    next_shortcuts = partial(next, _generate_shortcuts(memberships), None)
    paths = frontier
    previous_shortcuts = []
    new_shortcuts = next_shortcuts()
    while not frontier.isEmpty():
        candidates = [_propagate_via_hubs(memberships, frontier)]
        if previous_shortcuts:
            candidates.append(
                _propagate_via_shortcuts(
                    reduce(DataFrame.union, previous_shortcuts), frontier
                )
            )
        if new_shortcuts is not None:
            candidates.append(_propagate_via_shortcuts(new_shortcuts, paths))
            previous_shortcuts.append(new_shortcuts)
        next_frontier = partial(
            _filter_improved_paths, _select_best_paths(*candidates), paths
        )
        frontier, new_shortcuts = concurrently(
            memberships.sparkSession, next_frontier, next_shortcuts
        )
        paths = paths.union(frontier)
    return paths


def _propagate_via_hubs(memberships: DataFrame, paths: DataFrame) -> DataFrame:
    hub_paths = stage(
        _select_best_paths(_extend_paths(memberships, paths, "node", "hub", lit(0)))
    )
    return _extend_paths(memberships, hub_paths, "hub", "node", lit(1))


def _propagate_via_shortcuts(shortcuts: DataFrame, paths: DataFrame) -> DataFrame:
    return _extend_paths(shortcuts, paths, "node", "end", col("length"))


def _filter_improved_paths(offers: DataFrame, found: DataFrame) -> DataFrame:
    """Stage and return the candidate paths that improve on every ``found`` path to their node."""
    offers = stage(offers)
    existing_paths = found.join(offers, "node", "left_semi")
    is_dominated = expr(
        "held.node = new.node AND (held.hops, held.origin) <= (new.hops, new.origin)"
    )
    return stage(
        offers.alias("new").join(
            existing_paths.alias("held"), is_dominated, "left_anti"
        )
    )


def _extend_paths(
    edges: DataFrame, paths: DataFrame, src_col: str, dst_col: str, length: Column
) -> DataFrame:
    """Extend ``paths`` along each edge from ``src_col`` to ``dst_col``, adding ``length`` hops."""
    joined = lookup_join(edges, paths, src_col, spread_by=dst_col)
    return joined.select(dst_col, (col("hops") + length).alias("hops"), "origin")


def _select_best_paths(*offers: DataFrame) -> DataFrame:
    """Return the candidate with the lowest ``(hops, origin)`` for each value of the first column."""
    key_col = offers[0].columns[0]
    best_path = F.min(struct("hops", "origin")).alias("best")
    return (
        reduce(DataFrame.union, offers)
        .groupBy(key_col)
        .agg(best_path)
        .select(key_col, "best.*")
    )


def _generate_shortcuts(memberships: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges ``(node, end, length)`` of doubling length: 2 hops, 4 hops, and so on."""
    shortcuts = _shortcut_degree_two_nodes(memberships)
    for level in range(1, MAX_SHORTCUT_LEVEL + 1):
        shortcuts = stage(_shortcut_degree_two_nodes(shortcuts))
        if shortcuts.isEmpty():
            return
        yield shortcuts.withColumn("length", lit(2**level))


def _shortcut_degree_two_nodes(edges: DataFrame) -> DataFrame:
    """Connect, in both directions, the neighbours of each vertex with two distinct out-edges."""
    return (
        edges.toDF("start", "end")
        .groupBy("start")
        .agg(
            F.min("end").alias("a"),
            F.max("end").alias("b"),
            F.count("*").alias("n_links"),
        )
        .filter("n_links = 2")
        .selectExpr("stack(2, a, b, b, a) AS (node, end)")
        .distinct()
    )
