"""Replay historical reads against the point-in-time state of the tables.

A read sees every write with a lower seq, regardless of event time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from amparo.functions.paging import PAGE_SIZE, concat_sorted_ids
from amparo.operators.deliveries import deduplicate_requests
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Measure, with_running_aggregates
from amparo.operators.shifting_list import get_members_as_of
from amparo.plans.feed.requests import feed_requests
from amparo.plans.history.lifetimes import history
from amparo.plans.writes.changes import Changes, load_changes
from amparo.plans.writes.registry import DEFAULT_SEED
from amparo.schemas import READ_ROUTES
from amparo.sources.tables import DataDir, read_table, read_tables
from amparo.sources.workspace import stage


def _compute_count_deltas(changes: Changes) -> DataFrame:
    """Compute each write's change to the row count that a ``route`` returns for a ``subject``.

    Pre-existing rows are deltas with a null seq. The two public routes use an empty subject.
    """

    def to_deltas(
        df: DataFrame, seq: str, delta: int, public_route: str, owner_route: str
    ) -> DataFrame:
        def make_key(route: str, subject: Column) -> Column:
            return struct(lit(route).alias("route"), subject.alias("subject"))

        keys = array(
            make_key(public_route, lit("")), make_key(owner_route, col("ong_id"))
        )
        return df.select(inline(keys), col(seq).alias("seq"), lit(delta).alias("delta"))

    deltas = [
        to_deltas(changes.ong_arrivals, "registered_seq", 1, "ongs", "sessions"),
        to_deltas(changes.lifetimes, "created_seq", 1, "incidents", "profile"),
        to_deltas(changes.deleted, "seq", -1, "incidents", "profile"),
    ]
    return (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("route", "subject", "seq")
        .agg(F.sum("delta").alias("delta"))
    )


def replay_service(
    spark: SparkSession, data_dir: DataDir, *, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Count the rows that each login and read matched as of its position in the change log.

    A login, under the route ``sessions``, matches its organisation if it exists. A profile matches
    the caller's incidents. The list and the feed match all organisations and all incidents.
    """
    changes = load_changes(spark, data_dir, seed)
    logins, reads = read_tables(spark, data_dir, "logins", "read_requests")
    subject = (
        when(col("route") == "profile", col("caller")).otherwise("").alias("subject")
    )
    requests = deduplicate_requests(
        reads.filter(col("route").isin(*READ_ROUTES)), "route", subject
    ).union(deduplicate_requests(logins, lit("sessions"), "login"))
    timeline = stage(
        requests.unionByName(_compute_count_deltas(changes), allowMissingColumns=True)
    )
    # A read or login has a null delta, so it sorts before a write with the same seq.
    measures = {"n_found": Measure(F.sum, zeroifnull("delta"))}
    return (
        with_running_aggregates(
            timeline, measures, ["seq", "delta"], ["route", "subject"]
        )
        .filter("delta IS NULL")
        .select("route", "seq", "n_found")
    )


def get_feed_intervals(changes: Changes) -> DataFrame:
    """Return the seqs at which each incident ``entered`` and ``left`` the feed; null if unbounded.

    An incident enters once both it and its owner exist, unless it has been deleted by then.
    """
    entered = greatest("created_seq", "registered_seq").alias("entered")
    return (
        lookup_join(history(changes), changes.ong_arrivals, "ong_id", spread_by="id")
        .select("id", entered, col("deleted_seq").alias("left"))
        .filter(~(col("left") < col("entered")).eqNullSafe(True))
    )


def get_shown_incidents(requests: DataFrame, changes: Changes) -> DataFrame:
    """Return ``(seq, id)`` for each incident on a request's ``page`` as of that request."""
    stop = col("page") * PAGE_SIZE
    positions = requests.select(
        "seq", (stop - PAGE_SIZE).alias("start"), stop.alias("stop")
    )
    return get_members_as_of(stage(get_feed_intervals(changes)), positions)


def replay_feed_pages(
    spark: SparkSession, data_dir: DataDir, *, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Reconstruct the page returned for each feed request, given earlier creates and deletes."""
    changes = load_changes(spark, data_dir, seed)
    requests = stage(
        feed_requests(read_table(spark, data_dir, "read_requests")).dropna()
    )
    return (
        requests.unionByName(
            get_shown_incidents(requests, changes), allowMissingColumns=True
        )
        .groupBy("seq")
        .agg(
            F.max("page").alias("page"),
            concat_sorted_ids(col("id")).alias("incident_ids"),
        )
    )
