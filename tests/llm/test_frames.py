"""Tests for the shared DataFrame helpers."""

import random
from itertools import pairwise

from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from amparo.llm.components import find_component_roots
from amparo.llm.frames import DOC_TYPE, salted_group_join, materialize


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = session.range(30_000).selectExpr(
        "id", "IF(id % 2 = 0, -1, id DIV 4) AS key"
    )
    groups = materialize(skewed_df.groupBy("key").agg(count("*").alias("size")))
    joined = salted_group_join(skewed_df, groups, ["key"], col("id"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6000


def test_connected_components_merge_across_arrow_batches(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    chain_nodes = [(n, 0) for n in rng.sample(range(1000), 1000)]
    star_edges = [((1999, 0), (1500, n)) for n in range(500)]
    random_edges = [
        ((n, 0), (rng.randrange(2000, n), 0)) for n in [*range(2001, 2300)] * 3
    ]
    rows = [*pairwise(chain_nodes), *star_edges, *random_edges]
    edges = session.createDataFrame(rows, f"a {DOC_TYPE}, b {DOC_TYPE}")
    sizes = (
        find_component_roots(edges)
        .groupBy("root")
        .agg(count("*"), count_distinct("doc"))
        .collect()
    )
    assert sorted(sizes) == [
        ((0, 0), 1000, 1000),
        ((1500, 0), 501, 501),
        ((2000, 0), 300, 300),
    ]
