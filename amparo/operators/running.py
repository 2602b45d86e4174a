"""Row numbers, running totals and ranks that never sort a whole table or group in one task.

The ordering column is range-partitioned into slices at its quantiles. Each slice of each group is
aggregated, these partial aggregates give every slice its initial value, and a regular window
function runs within each slice. Rows are shuffled once. A row's slice depends only on its own
value, so the assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    lit,
    spark_partition_id,
)

from amparo.operators.lookup import lookup_join
from amparo.session import get_shuffle_partitions
from amparo.sources.workspace import stage

# Slices are hashed to tasks; several per task even out collisions.
SLICES_PER_TASK = 4

# Bounds the quantile summary size and the number of rows in any group's window over its slices.
MAX_SLICES = 16_384

_SLICE = "_slice"
_OPENING = "_opening"


@dataclass(frozen=True)
class Measure:
    """A cumulative ``F.sum``, ``F.min`` or ``F.max``, or a group-wide one if ``whole_group``."""

    aggregate: Callable[[str], Column]
    value: Column
    whole_group: bool = False


@dataclass(frozen=True)
class Slices:
    """Range boundaries for a numeric column. Any are correct; quantiles balance the load."""

    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str, num_slices: int | None = None) -> Slices:
        """Compute boundaries for about ``num_slices`` equal-frequency slices in a single pass."""
        num_slices = num_slices or min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        quantiles = [i / num_slices for i in range(1, num_slices)]
        boundaries = (
            df.approxQuantile(column, quantiles, min(0.01, 1 / num_slices))
            if quantiles
            else []
        )
        return cls(tuple(sorted(set(filter(math.isfinite, boundaries)))))

    def label(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add each row's slice index, which is non-decreasing in ``column``.

        Uses a binary search with one projection per step to stay within whole-stage codegen.
        """
        depth = len(self.cuts).bit_length()
        boundaries = [f"{float(bound)!r}D" for bound in self.cuts] + ["NULL"] * (
            2**depth - len(self.cuts)
        )
        step_exprs = ["0 AS _step0"]
        for step in range(depth):
            stride = 2 ** (depth - step)
            pivot = f"array({', '.join(boundaries[stride // 2 - 1 :: stride])})[_step{step}]"
            in_upper_half = f"IF(double(`{column}`) >= {pivot}, 1, 0)"
            step_exprs.append(f"2 * _step{step} + {in_upper_half} AS _step{step + 1}")
        slice_index = col(f"_step{depth}").alias(output_col)
        return df.selectExpr("*", *step_exprs).select(*df.columns, slice_index)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, Measure],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    descending: bool = False,
    slices: Slices | None = None,
) -> DataFrame:
    """Add a column per measure, aggregated over the group up to and including the current row.

    The first ordering column must be numeric, and nulls sort lowest. Rows that tie on it within a
    group go to the same task, so pre-aggregate heavily repeated values. Pass ``slices`` if the
    column's distribution can be computed from a cheaper DataFrame than ``df``.
    """
    direction = desc if descending else asc
    slices = slices or Slices.of(df, order_by[0])
    sliced_df = slices.label(df, order_by[0], _SLICE).withColumns(
        {name: measure.value for name, measure in measures.items()}
    )

    group_window = Window.partitionBy(*partition_by).orderBy(direction(_SLICE))
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*partition_by, _SLICE)
        .orderBy(desc_nulls_last(_OPENING), *map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_aggs = []
    initial_values = []
    output_cols = {}
    for name, measure in measures.items():
        agg_expr = measure.aggregate(name)
        slice_aggs.append(agg_expr.alias(name))
        initial_values.append(
            agg_expr.over(
                all_slices if measure.whole_group else preceding_slices
            ).alias(name)
        )
        output_cols[name] = (first(name) if measure.whole_group else agg_expr).over(
            running_window
        )

    initial_df = (
        sliced_df.groupBy(*partition_by, _SLICE)
        .agg(*slice_aggs)
        .select(*partition_by, _SLICE, *initial_values, lit(True).alias(_OPENING))
    )
    return (
        sliced_df.unionByName(initial_df, allowMissingColumns=True)
        .withColumns(output_cols)
        .filter(col(_OPENING).isNull())
        .drop(_SLICE, _OPENING)
    )


def numbered(
    df: DataFrame,
    output_col: str,
    order_by: str,
    partition_by: Sequence[str] = (),
    *,
    slices: Slices | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, ordered by a numeric column unique within it."""
    row_count = Measure(F.sum, lit(1))
    return with_running_aggregates(
        df, {output_col: row_count}, [order_by], partition_by, slices=slices
    )


def with_global_rank(
    df: DataFrame, output_col: str, value_col: str, *, spread_by: str
) -> DataFrame:
    """Add a global SQL ``RANK`` by descending ``value_col``. Any number of rows may tie."""
    value_counts = df.groupBy(value_col).agg(count("*").alias("_ties"))
    measures = {"_at_least": Measure(F.sum, col("_ties"))}
    ranks = with_running_aggregates(
        value_counts, measures, [value_col], descending=True
    ).select(value_col, (col("_at_least") - col("_ties") + 1).alias(output_col))
    return lookup_join(df, stage(ranks), value_col, spread_by=spread_by).select(
        *df.columns, output_col
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, optionally with a 1-based row number in ``rank_col``.

    Each task shuffles at most ``n`` rows per group, even for a hot key. Spark applies this window
    group limit itself for small ``n``; for larger ``n``, rows are first ranked within each task.
    """

    def take_top_n(
        df: DataFrame, group_cols: Sequence[str], rank_col: str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return (
            df.withColumn(rank_col, row_number)
            .filter(col(rank_col) <= n)
            .drop("_place", "_task")
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = take_top_n(with_partition_id, [*partition_by, "_task"], "_place")
    return take_top_n(df, partition_by, rank_col or "_place")
