"""Point-in-time positional lookups in a sorted list that changes through inserts and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
)

from amparo.functions.times import floor_div
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Measure, Slices, numbered, with_running_aggregates
from amparo.sources.workspace import stage

# Maximum number of subranges an id range is split into per level. Each one costs a column.
MAX_FANOUT = 24


def get_members_as_of(
    members: DataFrame, reads: DataFrame, max_fanout: int = MAX_FANOUT
) -> DataFrame:
    """Return ``(seq, id)`` for each member that a read sees in the list, which is sorted by id.

    ``members`` has a unique ``id`` and the seqs at which it ``entered`` (null: from the start) and
    later ``left`` (null: never). ``reads`` has a unique ``seq`` and requests the zero-based
    positions ``[start, stop)``, as of all changes with a lower seq.

    No snapshot of the list is materialized. The ids are split into equal ranges, and running sums
    over the merged timeline give each range's member count as of every read. Each read descends
    into the ranges that contain its positions, which are split again, down to single ids. The
    number of levels is logarithmic, and each level is linear in the changes and the reads.
    """
    indexed = stage(
        numbered(members, "place", "id").withColumn("place", col("place") - 1)
    )
    depth, fanout = _choose_depth_and_fanout(indexed.count(), max_fanout)
    inserts = indexed.select(
        "place", col("entered").alias("seq"), lit(1).alias("delta")
    )
    deletes = indexed.filter(col("left").isNotNull()).select(
        "place", col("left").alias("seq"), lit(-1).alias("delta")
    )
    changes = inserts.unionByName(deletes)
    slices = Slices.of(changes.select("seq").union(reads.select("seq")), "seq")

    reads = reads.select("seq", lit(0).cast("long").alias("range"), "start", "stop")
    for level in reversed(range(depth)):
        reads = stage(
            _narrow_read_ranges(reads, changes, fanout**level, fanout, slices)
        )
    ids = indexed.select(col("place").alias("range"), "id")
    return lookup_join(reads, ids, "range", spread_by="seq").select("seq", "id")


def _choose_depth_and_fanout(n_members: int, max_fanout: int) -> tuple[int, int]:
    """Return the minimum depth that reaches single members, and the smallest fanout for it."""
    depth = 1
    while max_fanout**depth < n_members:
        depth += 1
    return depth, next(
        size for size in range(2, max_fanout + 1) if size**depth >= n_members
    )


def _narrow_read_ranges(
    reads: DataFrame,
    changes: DataFrame,
    subrange_size: int,
    fanout: int,
    slices: Slices,
) -> DataFrame:
    """Replace each read's range with the subranges that contain its requested positions."""
    subrange = floor_div(col("place"), subrange_size)
    net_changes = changes.groupBy(
        floor_div(subrange, fanout).alias("range"),
        (subrange % fanout).alias("part"),
        "seq",
    ).agg(F.sum("delta").alias("delta"))
    # A read has a null part, so it sorts before changes with the same seq and does not see them.
    bounds = {
        f"before_{index}": Measure(F.sum, expr(f"IF(part < {index}, delta, 0)"))
        for index in range(fanout + 1)
    }
    timeline = reads.unionByName(net_changes, allowMissingColumns=True)
    reads_with_bounds = (
        with_running_aggregates(
            timeline, bounds, ["seq", "part"], ["range"], slices=slices
        )
        .filter("part IS NULL")
        .select("seq", "range", "start", "stop", array(*bounds).alias("bounds"))
    )

    def start(index: Column) -> Column:
        return greatest("start", get("bounds", index))

    def stop(index: Column) -> Column:
        return least("stop", get("bounds", index + 1))

    overlapping = F.filter(
        sequence(lit(0), lit(fanout - 1)), lambda i: start(i) < stop(i)
    )
    index = col("index")
    return reads_with_bounds.withColumn("index", explode(overlapping)).select(
        "seq",
        (col("range") * fanout + index).alias("range"),
        (start(index) - get("bounds", index)).alias("start"),
        (stop(index) - get("bounds", index)).alias("stop"),
    )
