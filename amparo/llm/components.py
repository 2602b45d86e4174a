"""Connected components of a document graph, computed by per-batch graph contraction."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, sort_array

from amparo.llm.arrays import mix64
from amparo.llm.batches import Columns, map_batches
from amparo.llm.frames import DOC_TYPE, salted_group_join, materialize
from amparo.operators.lookup import lookup_join


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``doc`` in a two-column edge list to its ``root``, the minimum of its component.

    Each batch of edges is processed independently and picks one local root (``head``) per
    component. A document with several local roots connects them, giving a smaller graph for the
    next level. Local roots are re-randomised at each level, so even a long chain converges in a
    logarithmic number of levels, and star graphs take one or two.
    """
    levels = []
    schema = f"doc {DOC_TYPE}, head {DOC_TYPE}"
    while not levels or not edges_df.isEmpty():
        edges_df = (
            edges_df.toDF("one", "other")
            .hint("rebalance", "one")
            .sortWithinPartitions("one")
        )
        labeled_df = map_batches(
            edges_df, partial(_find_local_roots, level=len(levels)), schema
        )
        local_roots_df = materialize(
            labeled_df.groupBy("doc").agg(
                sort_array(collect_set("head")).alias("heads")
            )
        )
        levels.append(local_roots_df.selectExpr("doc", "heads[0] AS head"))
        edges_df = local_roots_df.selectExpr(
            "heads[0]", "explode(slice(heads, 2, size(heads)))"
        )

    roots_df = levels.pop()
    for local_roots_df in reversed(levels):
        joined_df = lookup_join(
            local_roots_df,
            roots_df.toDF("head", "top"),
            "head",
            "left",
            spread_by="doc",
        )
        roots_df = materialize(
            joined_df.select("doc", coalesce("top", "head").alias("head"))
        )
    components_df = roots_df.groupBy("head").agg(
        F.min("doc").alias("root"), count("*").alias("size")
    )
    return salted_group_join(
        roots_df, materialize(components_df), ["head"], col("doc")
    ).select("doc", "root")


def _find_local_roots(one: pa.Array, other: pa.Array, level: int) -> Columns:
    """Run union-find on a batch of edges. Higher-degree documents are more likely to be roots."""
    endpoints = pa.concat_arrays([one, other.cast(one.type)])
    keys, first_idx, nodes, degrees = np.unique(
        np.column_stack(endpoints.flatten()), True, True, True, 0
    )
    ids, contents = keys.view(np.uint64).T
    priorities = (mix64(mix64(ids + np.uint64(level)) ^ contents) / degrees).tolist()
    parents = list(range(len(keys)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in nodes.reshape(2, -1).T.tolist():
        root, child = sorted(map(find_root, edge), key=priorities.__getitem__)
        parents[child] = root
    return [
        endpoints.take(first_idx),
        endpoints.take(first_idx[list(map(find_root, range(len(keys))))]),
    ]
