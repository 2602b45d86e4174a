"""Reconstruct the incident lifecycle history that is lost to the service's hard deletes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from amparo.functions.money import cast_total
from amparo.functions.times import millis_between, utc_day
from amparo.operators.running import Measure, Slices, with_running_aggregates
from amparo.plans.writes.changes import Changes, load_changes
from amparo.plans.writes.registry import Registry, build_counter_table
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir
from amparo.sources.workspace import stage

DAILY_COUNTS = ("n_registered", "n_created", "n_deleted", "n_refused")


def history(changes: Changes) -> DataFrame:
    """Return every incident that ever existed, with its create and delete requests, if any."""
    deleted = changes.deleted.select(
        "id", col("seq").alias("deleted_seq"), col("requested_at").alias("deleted_at")
    )
    return changes.lifetimes.join(deleted, "id", "left")


def incident_history(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Record when each incident was created and deleted, and how long it was open.

    Late-arriving requests can make ``open_ms`` negative. Publishes the table ``history``.
    """
    open_ms = millis_between(col("created_at"), col("deleted_at"))
    df = history(load_changes(spark, data_dir, with_ongs=False)).withColumn(
        "open_ms", open_ms
    )
    return Output(spark, output_dir).publish({"history": df}).read("history")


def aggregate_daily_writes(changes: Changes) -> DataFrame:
    """Return counts by outcome and the ``net_value`` opened for each UTC ``day`` with requests."""
    day = utc_day(col("requested_at")).alias("day")
    status = col("status")
    daily_requests = changes.requests.groupBy(day).agg(
        count("*").alias("n_requests"),
        count_if(status == "registered").alias("n_registered"),
        count_if(status == "created").alias("n_created"),
        F.sum(when(status == "created", col("value"))).alias("opened"),
    )
    daily_deletes = changes.deleted.groupBy(day).agg(
        count("*").alias("n_deleted"), F.sum("value").alias("closed")
    )
    return (
        daily_requests.join(daily_deletes, "day", "left")
        .fillna(0, ["n_deleted"])
        .withColumn(
            "n_refused", expr("n_requests - n_registered - n_created - n_deleted")
        )
        .withColumn("net_value", zeroifnull("opened") - zeroifnull("closed"))
        .select("day", *DAILY_COUNTS, "net_value")
    )


def daily_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report daily writes by outcome, with the end-of-day count and value of open incidents.

    A request is counted on the UTC date of its event time, however late it arrived.
    """
    changes = load_changes(spark, data_dir, with_ongs=False)
    daily_writes = stage(aggregate_daily_writes(changes))
    date_spine = daily_writes.agg(
        sequence(unix_date(F.min("day")), unix_date(F.max("day"))).alias("days")
    ).select(explode(transform("days", date_from_unix_date)).alias("day"))

    def balance(initial: Column, delta: Column) -> Column:
        # There is only one row per calendar day, so an unpartitioned window is safe.
        running_total = F.sum(delta).over(Window.orderBy("day"))
        return changes.before.incidents.agg(initial).scalar() + zeroifnull(
            running_total
        )

    return (
        date_spine.join(daily_writes, "day", "left")
        .fillna(0, DAILY_COUNTS)
        .select(
            "day",
            *DAILY_COUNTS,
            balance(count("*"), col("n_created") - col("n_deleted")).alias(
                "open_count"
            ),
            cast_total(balance(cast_total(F.sum("value")), col("net_value"))).alias(
                "open_value"
            ),
        )
    )


def incident_id_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the ranges of ids that were issued but are no longer stored.

    These gaps are the only record of deletes that predate the change log.
    """
    registry = Registry.load(spark, data_dir, with_ongs=False)
    ids = registry.incidents.select("id").filter("id > 0")
    # A gap ends just below a stored id, or at the counter, and starts after the previous stored id.
    gap_ends = ids.selectExpr("id - 1 AS last_id").union(
        build_counter_table(spark, registry.last_id)
    )
    points = gap_ends.withColumn("is_end", lit(True)).union(
        ids.select("id", lit(False))
    )
    prev_id = {"before": Measure(F.max, expr("IF(is_end, 0, last_id)"))}
    return (
        with_running_aggregates(
            points, prev_id, ["last_id", "is_end"], slices=Slices.of(ids, "id")
        )
        .filter("is_end AND before < last_id")
        .selectExpr(
            "before + 1 AS first_id", "last_id", "last_id - before AS n_missing"
        )
    )
