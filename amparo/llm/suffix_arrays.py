"""Distributed suffix array, LCP array and repeated-substring detection over many sequences.

Every function takes a staged ``sequences`` DataFrame with a unique ``sequence`` number, which also
defines the sequence order, and a ``symbols`` array. Both hold non-negative integers. A suffix is
keyed by ``sequence`` and zero-based ``offset``. A task holds at most one sequence or array block.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
)

from amparo.llm.frames import materialize
from amparo.operators.running import numbered
from amparo.session import get_shuffle_partitions

# LCP intervals are merged within blocks of this many suffixes, then this many blocks, and so on.
BLOCK_SIZE = 1024

_SUFFIX_KEYS = ("sequence", "offset")
_ENTRY_COLUMNS = ("rank", *_SUFFIX_KEYS, "lcp")


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Assign each suffix a consecutive, 1-based lexicographic ``rank`` using prefix doubling.

    Each sequence ends in a unique sentinel that sorts before all symbols and counts as a suffix.
    In each iteration, suffixes tied on their first h symbols append a label to ``names``, ordered
    by the suffix h positions ahead, which doubles h. Sorting by ``names`` therefore sorts the
    suffixes. A resolved suffix is retained only while a tied suffix can still reference it. The
    result also includes each suffix's preceding symbol as ``before``.
    """
    entries = arrays_zip(
        _append_sentinel().alias("following"),
        array_prepend("symbols", lit(None).cast("long")).alias("before"),
    )
    tied = sequences.select(
        "sequence", posexplode(entries).alias("offset", "entry")
    ).selectExpr(
        "sequence", "offset", "entry.*", "CAST(array() AS array<bigint>) AS names"
    )
    steps = [materialize(_with_following_names(_assign_prefix_names(tied), 1))]
    while not (tied := steps[-1].filter("tied").drop("tied")).isEmpty():
        resolved = (
            steps[-1]
            .filter("reachable AND tied IS NOT TRUE")
            .select(*_SUFFIX_KEYS, "names")
        )
        named = _assign_prefix_names(tied).unionByName(
            resolved, allowMissingColumns=True
        )
        steps.append(materialize(_with_following_names(named, 2 ** len(steps))))

    sorted_df = reduce(DataFrame.union, steps).filter("NOT tied").orderBy("names")
    sorted_df = materialize(
        sorted_df.select(
            *_SUFFIX_KEYS, "before", "names", _monotonic_id().alias("order")
        )
    )
    return materialize(numbered(sorted_df, "rank", "order").drop("order"))


def build_lcp_array(sequences: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return each suffix's ``rank`` and ``lcp``, its common prefix length with the previous rank.

    If both suffixes are preceded by the same symbol, the LCP is one less than that of the suffix
    starting one position earlier. Only the remaining (irreducible) pairs are compared, up to the
    bound found by prefix doubling, for a total of O(n log n) symbol comparisons (Kärkkäinen,
    Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.select(
        (col("rank") + 1).alias("rank"), struct("*").alias("other")
    )
    irreducible_pairs = (
        suffixes.join(predecessors.hint("merge"), "rank")
        .filter("names[0] = other.names[0] AND (before = other.before) IS NOT TRUE")
        .selectExpr(
            "sequence",
            "offset",
            "other.sequence AS other_sequence",
            "other.offset AS other_offset",
            "size(filter(zip_with(names, other.names, (a, b) -> a = b), tie -> tie)) AS ties",
        )
    )
    symbols = sequences.select("sequence", _append_sentinel().alias("symbols")).hint(
        "merge"
    )
    first_mismatches = (
        irreducible_pairs.join(
            symbols.withColumnRenamed("sequence", "other_sequence"), "other_sequence"
        )
        .selectExpr(
            "*", "slice(symbols, other_offset + 1, shiftleft(1, ties)) AS theirs"
        )
        .drop("symbols")
        .join(symbols, "sequence")
        .withColumn("ours", expr("slice(symbols, offset + 1, size(theirs))"))
        .select(*_SUFFIX_KEYS, posexplode(arrays_zip("ours", "theirs")))
        .filter("col.ours != col.theirs")
        .groupBy(*_SUFFIX_KEYS)
        .agg((col("offset") + F.min("pos")).alias("mismatch"))
    )
    mismatch_offset = F.max("mismatch").over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    return (
        suffixes.unionByName(first_mismatches, allowMissingColumns=True)
        .withColumn("lcp", greatest(mismatch_offset - col("offset"), lit(0)))
        .filter(col("rank").isNotNull())
        .select(*_ENTRY_COLUMNS)
    )


def find_longest_previous_factors(
    sequences: DataFrame, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``length`` of each suffix's longest prefix that also occurs earlier, if any.

    An LCP interval is a range of the suffix array whose suffixes share a prefix. Intervals are
    merged bottom-up: the earliest suffix of each propagates to the parent interval, and the rest
    are emitted as matches. A block forwards only the few intervals that cross its boundaries, so
    even an interval spanning a third of the array is processed by many tasks.
    """
    entries = materialize(build_lcp_array(sequences, build_suffix_array(sequences)))
    num_entries, span, levels = entries.count(), 1, []
    while span < num_entries or not levels:
        span *= block
        levels.append(
            materialize(
                _merge_intervals_by_block(entries, span, whole=span >= num_entries)
            )
        )
        entries = levels[-1].filter("NOT matched")
    matches = reduce(DataFrame.union, levels).filter("matched")
    return matches.selectExpr("sequence", "int(offset)", "int(lcp) AS length")


def _append_sentinel() -> Column:
    return array_append("symbols", -1 - col("sequence"))


def _monotonic_id() -> Column:
    """Return order-preserving ids, stable across task retries if the preceding sort has no ties."""
    return monotonically_increasing_id()


def _assign_prefix_names(suffixes: DataFrame) -> DataFrame:
    """Append a label for each ``(names, following)`` pair and flag suffixes that remain ``tied``.

    Only distinct pairs are sorted. Each is replicated for its suffixes' salts and joined back.
    """
    pair_cols = ["names", "following"]
    num_salts = get_shuffle_partitions(suffixes.sparkSession)
    suffixes = suffixes.withColumn("salt", pmod(F.hash(*_SUFFIX_KEYS), num_salts))
    pairs = (
        suffixes.groupBy(pair_cols)
        .agg((count("*") > 1).alias("tied"), collect_set("salt").alias("salts"))
        .orderBy(pair_cols)
        .withColumn("name", _monotonic_id())
        .withColumn("salt", explode("salts"))
    )
    return suffixes.join(pairs.hint("merge"), [*pair_cols, "salt"]).selectExpr(
        *_SUFFIX_KEYS, "before", "array_append(names, name) AS names", "tied"
    )


def _with_following_names(suffixes: DataFrame, distance: int) -> DataFrame:
    """Add the ``following`` and ``reachable`` columns for the next doubling iteration.

    For a tied suffix, ``following`` holds the names of the suffix ``distance`` positions ahead.
    ``reachable`` flags suffixes that a later iteration may reference.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    following_names = first("names").over(
        sequence_window.rangeBetween(distance, distance)
    )
    first_tied_offset = F.min(when(col("tied"), col("offset"))).over(sequence_window)
    return suffixes.withColumns(
        {
            "following": when(col("tied"), following_names),
            "reachable": col("offset") >= first_tied_offset + 2 * distance,
        }
    )


def _merge_intervals_by_block(entries: DataFrame, span: int, whole: bool) -> DataFrame:
    blocks = entries.withColumn("block", expr(f"(rank - 1) DIV {span}")).groupBy(
        "block"
    )
    schema = "rank bigint, sequence bigint, offset bigint, lcp bigint, matched boolean"
    return blocks.applyInArrow(lambda block: _merge_lcp_intervals(block, whole), schema)


def _merge_lcp_intervals(block: pa.Table, whole: bool) -> pa.Table:
    """Merge adjacent entries whose LCP is at least their LCP with either outer neighbour.

    The later suffix is emitted as ``matched`` with that LCP, and the earlier one represents the
    merged interval.
    """
    stack, matches = [], []

    def close_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][2] >= max(next_lcp, stack[-2][2]):
            _, right, match_length = stack.pop()
            rank, left, lcp = stack.pop()
            stack.append((rank, min(left, right), lcp))
            if match_length:
                matches.append((rank, *max(left, right), match_length, True))

    block = block.sort_by("rank")
    for rank, sequence, offset, lcp in zip(
        *(block[name].to_pylist() for name in _ENTRY_COLUMNS)
    ):
        close_intervals(lcp)
        stack.append((rank, (sequence, offset), lcp))
    if whole:
        close_intervals(0)
    rows = matches + [(rank, *suffix, lcp, False) for rank, suffix, lcp in stack]
    return pa.table(list(map(pa.array, zip(*rows))), names=[*_ENTRY_COLUMNS, "matched"])
