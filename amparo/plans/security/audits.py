"""Log audits that detect possible impersonation of an organisation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from amparo.functions.times import millis_between
from amparo.operators.graphs import find_shortest_paths
from amparo.operators.running import top_n_per_group
from amparo.operators.timelines import asof_join_requests
from amparo.plans.owners.logins import filter_registered, with_registered
from amparo.plans.writes.deletes import with_target
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage

LISTING_WINDOW = timedelta(hours=1)

# Flag a device with at least this many unknown ids, if above this percentage of all ids it tried.
MIN_GUESSES = 10
MIN_GUESS_PERCENT = 80


def get_attempted_logins(logins: DataFrame, ongs: DataFrame) -> DataFrame:
    """Return the distinct (``device``, ``login``) pairs attempted, with a ``registered`` flag."""
    attempts = logins.select("device", "login").dropna().distinct()
    return stage(with_registered(attempts, ongs, "login", spread_by="device"))


def find_id_guessing_devices(attempts: DataFrame) -> DataFrame:
    """Return the devices from ``get_attempted_logins`` that mostly try unregistered ids."""
    n_guesses = count_if(~col("registered"))
    is_guessing = (n_guesses >= MIN_GUESSES) & (
        n_guesses * 100 > count("*") * MIN_GUESS_PERCENT
    )
    return (
        attempts.groupBy("device")
        .agg(is_guessing.alias("guesses"))
        .filter("guesses")
        .select("device")
    )


def forbidden_delete_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report callers who try to delete other owners' incidents, with attempt and victim counts."""
    deletes, incidents, ongs = read_tables(
        spark, data_dir, "delete_requests", "incidents", "ongs"
    )

    def when_not_owner(column: str) -> Column:
        return when(col("owner") != col("caller"), col(column))

    metrics = {
        "n_requests": count("*"),
        "n_foreign": count(when_not_owner("seq")),
        "n_targets": count_distinct(when_not_owner("incident_id")),
        "n_victims": count_distinct(when_not_owner("owner")),
        "first_at": F.min(when_not_owner("requested_at")),
        "last_at": F.max(when_not_owner("requested_at")),
    }
    callers = (
        with_target(deletes.dropna(subset="caller").distinct(), incidents)
        .groupBy("caller")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter("n_foreign > 0")
    )
    return callers.join(ongs.select("id"), col("caller") == col("id"), "left").select(
        "caller", isnotnull("id").alias("registered"), *metrics
    )


def exposed_id_logins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find possible account takeovers: first logins soon after fetching the organisation list.

    The public list exposes every id. A device's first login as an organisation is reported with
    its latest preceding request for that list, if that request was at most an hour earlier.
    """
    logins, reads, ongs = read_tables(
        spark, data_dir, "logins", "read_requests", "ongs"
    )
    attempts = logins.dropna(subset=["device", "login"])
    first_attempts = top_n_per_group(
        attempts, ["device", "login"], ["requested_at", "seq"]
    )
    first_logins = stage(filter_registered(first_attempts, ongs, "login"))
    list_requests = reads.filter("route = 'ongs' AND device IS NOT NULL")
    return (
        asof_join_requests(
            first_logins, list_requests, ["device"], LISTING_WINDOW, forward=False
        )
        .filter("match_seq IS NOT NULL")
        .select(
            "seq",
            "device",
            col("login").alias("ong_id"),
            col("match_seq").alias("listing_seq"),
            millis_between(col("match_at"), col("requested_at")).alias("gap_ms"),
        )
    )


def guessing_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the organisations reachable from id-guessing devices through shared devices.

    An organisation that a guessing device logged in as is 1 hop away. The fewer the hops, the
    sooner its id should be rotated.
    """
    attempts = get_attempted_logins(*read_tables(spark, data_dir, "logins", "ongs"))
    edges = attempts.filter("registered").select("device", "login")
    return find_shortest_paths(edges, stage(find_id_guessing_devices(attempts))).select(
        col("node").alias("ong_id"), "hops", col("origin").alias("origin_device")
    )
