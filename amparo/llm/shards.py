"""Shards that each match the corpus's mixture, by proportional stratified interleaving.

The rows of each source are shuffled by a seed and ranked. The row of rank r among n stands at the
fraction (r - 1/2) / n, so sorting by that fraction spreads every source evenly over one sequence,
and cutting the sequence into equal parts gives the shards. Both rankings run in slices, so no task
sorts a whole source or shard. They read only narrow keys, and the rows are shuffled once, to meet
their places. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from amparo.llm.frames import uniform_slices, materialize
from amparo.operators.running import Measure, Slices, with_running_aggregates


def assign_shards(
    rows: DataFrame,
    shard_count: int,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both gapless from 0.

    The shards' row counts are at most one apart, and any stretch of slots holds the ``strata`` in
    their overall proportions. The result depends on the rows' values and the seed, not on their
    layout. Null is a stratum like any other. Each of several equal rows gets a slot of its own, and
    equal texts are spread like other rows. With fewer rows than shards, some shards stay empty.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    row = struct("*")
    drawn = materialize(
        rows.select(
            row.alias("row"),
            monotonically_increasing_id().alias("id"),
            struct(*strata).alias("stratum"),
            xxhash64(lit(seed), row.cast("string")).alias("draw"),
        )
    )
    ranked = _with_rank_and_total(
        drawn.drop("row"), ["draw"], ["stratum"], uniform_slices(rows)
    )
    spread = ranked.selectExpr("id", "stratum", "(rank - 0.5D) / total AS fraction")
    sequence = _with_rank_and_total(
        materialize(spread), ["fraction", "stratum"], [], uniform_slices(rows, 0, 1)
    )
    places = sequence.selectExpr(
        "id",
        f"int((rank - 1) * {shard_count} DIV total) AS shard",
        f"rank - 1 - (shard * total + {shard_count - 1}) DIV {shard_count} AS slot",
    )
    kept = col("row").dropFields("shard", "slot").alias("row")
    placed = drawn.select("id", kept).join(places.hint("merge"), "id")
    return placed.select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a folder ``shard=N`` for each shard under the new folder ``path``.

    Many tasks write each shard. Its files, in the order of their names, hold its rows by slot.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_rank_and_total(
    rows: DataFrame, order_by: list[str], within: list[str], slices: Slices
) -> DataFrame:
    """Add each row's ``rank`` from 1 in its group, and the group's ``total``."""
    one = lit(1)
    measures = {
        "rank": Measure(F.sum, one),
        "total": Measure(F.sum, one, whole_group=True),
    }
    return with_running_aggregates(rows, measures, order_by, within, slices=slices)
