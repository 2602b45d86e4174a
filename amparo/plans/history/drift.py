"""Pagination drift: incidents missed or repeated when writes shift the feed between requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_size,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    zeroifnull,
)

from amparo.functions.paging import PAGE_SIZE
from amparo.operators.lookup import lookup_join
from amparo.operators.running import numbered
from amparo.operators.shifting_list import get_members_as_of
from amparo.plans.feed.requests import feed_requests
from amparo.plans.history.replay import get_feed_intervals
from amparo.plans.writes.changes import load_changes
from amparo.plans.writes.registry import DEFAULT_SEED
from amparo.session import concurrently
from amparo.sources.tables import DataDir, read_table
from amparo.sources.workspace import stage


def find_page_transitions(reads: DataFrame) -> DataFrame:
    """Find feed requests one page after the device's previous valid request, ``previous_seq``."""
    requests = feed_requests(reads, "device").dropna()
    ordered = stage(numbered(requests, "nth", "seq", ["device"]))
    previous = ordered.selectExpr(
        "device", "nth + 1 AS nth", "page + 1 AS page", "seq AS previous_seq"
    )
    transitions = ordered.join(previous, ["device", "nth", "page"])
    return transitions.select("seq", "device", "previous_seq", "page")


def _get_page_snapshots(transitions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the sorted ``cases`` on the page and the next, as of both requests of a transition."""
    requests = transitions.selectExpr(
        "stack(2, seq, page, previous_seq, page - 1) AS (seq, page)"
    )
    start = (col("page") - 1) * PAGE_SIZE
    positions = requests.distinct().select(
        "seq", start.alias("start"), (start + 2 * PAGE_SIZE).alias("stop")
    )
    return (
        lookup_join(
            stage(get_members_as_of(intervals, positions)),
            intervals,
            "id",
            spread_by="seq",
        )
        .groupBy("seq")
        .agg(sort_array(collect_list(struct("id", "left"))).alias("cases"))
    )


def feed_paging_drift(
    spark: SparkSession, data_dir: DataDir, *, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Count the incidents that a reader missed or saw twice because the feed shifted between pages.

    Returns one row each time a device advanced to the next page. ``n_missed`` counts the incidents
    that were expected on that page and are still open, but have shifted to an earlier one.
    ``n_repeated`` counts the incidents from the previous page that are shown again.
    """
    intervals, transitions = concurrently(
        spark,
        lambda: stage(get_feed_intervals(load_changes(spark, data_dir, seed))),
        lambda: stage(
            find_page_transitions(read_table(spark, data_dir, "read_requests"))
        ),
    )
    snapshots = stage(_get_page_snapshots(transitions, intervals))

    def is_missed(incident: Column) -> Column:
        still_open = isnull(incident["left"]) | (incident["left"] >= col("seq"))
        return still_open & (isnull("now") | (incident["id"] < array_min("now.id")))

    missed = F.filter(F.slice("before", PAGE_SIZE + 1, PAGE_SIZE), is_missed)
    repeated = array_intersect(
        *[F.slice(ids, 1, PAGE_SIZE) for ids in ("before.id", "now.id")]
    )
    return (
        transitions.join(
            snapshots.toDF("previous_seq", "before"), "previous_seq", "left"
        )
        .join(snapshots.toDF("seq", "now"), "seq", "left")
        .select(
            *transitions.columns,
            zeroifnull(array_size(missed)).alias("n_missed"),
            zeroifnull(array_size(repeated)).alias("n_repeated"),
        )
    )
