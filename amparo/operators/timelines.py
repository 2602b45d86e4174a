"""Time-based joins and aggregations that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from amparo.functions.times import to_micros, micros_between, period_number
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Measure, Slices, with_running_aggregates
from amparo.sources.workspace import stage


def asof_join_requests(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tolerance: timedelta,
    *,
    forward: bool,
) -> DataFrame:
    """As-of join two DataFrames of requests, each with ``seq`` and ``requested_at``.

    Adds ``match_seq`` and ``match_at`` from the nearest ``right`` row with the same join key, or
    null if none is within ``tolerance``. A forward join takes the first row at or after the left
    timestamp (lowest seq on ties). A backward join takes the last at or before it (highest seq).
    """
    nearest = F.min if forward else F.max
    event_time = unix_micros("requested_at")
    timeline = stage(
        left.select(*on, event_time.alias("_at"), lit(True).alias("_asked"))
        .unionByName(
            right.select(*on, event_time.alias("_at"), "seq"), allowMissingColumns=True
        )
        .groupBy(*on, "_at")
        .agg(nearest("seq").alias("seq"), bool_or("_asked").alias("_asked"))
    )
    match = Measure(nearest, when(col("seq").isNotNull(), struct("_at", "seq")))
    matches = (
        with_running_aggregates(
            timeline, {"_match": match}, ["_at"], on, descending=forward
        )
        .filter(
            col("_asked")
            & (F.abs(col("_match._at") - col("_at")) <= to_micros(tolerance))
        )
        .select(
            *on,
            "_at",
            col("_match.seq").alias("match_seq"),
            timestamp_micros("_match._at").alias("match_at"),
        )
    )
    return lookup_join(
        left.withColumn("_at", event_time),
        matches,
        [*on, "_at"],
        "left",
        spread_by="seq",
    ).select(*left.columns, "match_seq", "match_at")


def find_next_request_within(
    left: DataFrame, right: DataFrame, on: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Return each ``left`` row's ``seq`` and its ``next_seq`` in ``right`` by join key, if any.

    The match is the lowest greater seq whose ``requested_at`` is between the left timestamp and
    ``tolerance`` later. Event time and seq order may differ, so a single sort is not enough. Each
    key's timestamps are indexed and covered by aligned blocks of 1, 2, 4, ... timestamps. A left
    row queries the few blocks that cover its interval, and within a block the match is simply the
    next seq. A key with n rows costs O(n log n).
    """
    event_time = unix_micros("requested_at")

    def point(role: str, at: Column) -> Column:
        return struct(lit(role).alias("role"), at.alias("at"))

    span = array(
        point("from", event_time), point("until", event_time + to_micros(tolerance) + 1)
    )
    points = stage(
        left.select(*on, "seq", inline(span)).unionByName(
            right.select(*on, "seq", inline(array(point("offer", event_time))))
        )
    )
    counts = {
        "place": Measure(F.sum, lit(1)),
        "places": Measure(F.sum, lit(1), whole_group=True),
    }
    timestamps = points.select(*on, "at").distinct()
    ranks = with_running_aggregates(
        timestamps, counts, ["at"], on, slices=Slices.of(points, "at")
    )
    ranked_points = stage(lookup_join(points, ranks, [*on, "at"], spread_by="seq"))

    def get_rank(role: str) -> Column:
        return F.max(when(col("role") == role, col("place"))).alias(role)

    candidates = (
        ranked_points.filter("role = 'offer'")
        .withColumn("level", _explode_levels(col("places")))
        .select(*on, "level", _block_index(col("place")).alias("block"), "seq")
        .withColumn("asks", lit(False))
    )
    queries = (
        ranked_points.filter("role != 'offer'")
        .groupBy(*on, "seq")
        .agg(get_rank("from"), get_rank("until"))
        .withColumn("level", _explode_levels(col("until") - col("from")))
        .select(
            *on,
            "level",
            _explode_boundary_blocks(col("from"), col("until")).alias("block"),
            "seq",
        )
        .withColumn("asks", lit(True))
    )
    next_seq = {"next_seq": Measure(F.min, when(~col("asks"), col("seq")))}
    block_matches = with_running_aggregates(
        candidates.unionByName(queries),
        next_seq,
        ["seq", "asks"],
        [*on, "level", "block"],
        descending=True,
        slices=Slices.of(ranked_points, "seq"),
    )
    return (
        block_matches.filter("asks AND next_seq IS NOT NULL")
        .groupBy("seq")
        .agg(F.min("next_seq").alias("next_seq"))
    )


def _explode_levels(length: Column) -> Column:
    """Generate one row for each level whose block size is at most ``length``."""
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))


def _block_index(position: Column) -> Column:
    return call_function("shiftright", position, col("level"))


def _explode_boundary_blocks(start: Column, stop: Column) -> Column:
    """Generate one row per block at this level that is in [start, stop) while its parent is not."""
    first = _block_index(start - 1) + 1
    end = _block_index(stop)
    edges = array(when(first % 2 == 1, first), when(end % 2 == 1, end - 1))
    return explode(when(first < end, array_compact(edges)))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    count_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's spans, ``started_at`` to ``ended_at``, that are at most ``max_gap`` apart.

    The ``count_columns`` are summed. Spans that start in the same time bucket of length
    ``max_gap`` always merge, so they are pre-aggregated before the shuffle. Even for a hot key,
    the window then processes at most one row per bucket.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in count_columns],
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy(*keys, period_number(col("started_at"), max_gap).alias("_period"))
        .agg(*aggregates)
        .withColumn(
            "_after_gap",
            micros_between(prev_end, col("started_at")) > to_micros(max_gap),
        )
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )


def time_range(df: DataFrame, column: str, margin: timedelta) -> tuple[Column, Column]:
    """Return a column's min and max timestamps, widened by ``margin``; null for empty input.

    The bounds are literals, so filters on them are pushed down to the scan and can skip files.
    """
    micros = unix_micros(column)
    bounds = df.agg(
        F.min(micros) - to_micros(margin), F.max(micros) + to_micros(margin)
    ).first()
    earliest, latest = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return earliest, latest
