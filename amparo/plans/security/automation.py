"""Detection of automated traffic: id enumeration and crawlers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from amparo.functions.paging import parse_page_parameter
from amparo.functions.times import utc_day, utc_hour
from amparo.operators.deliveries import deduplicate_requests
from amparo.operators.running import Slices, numbered
from amparo.sources.tables import DataDir, read_table


def delete_sweeps(
    spark: SparkSession, data_dir: DataDir, *, min_targets: int = 5
) -> DataFrame:
    """Find runs of consecutive incident ids that one caller tried to delete.

    Incident ids are sequential, so an attacker can enumerate them. Each maximal run of at
    least ``min_targets`` ids is reported, whether or not they exist or belong to the caller.
    """
    deletes = read_table(spark, data_dir, "delete_requests").dropna()
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    targets = (
        deletes.withColumns(dict.fromkeys(("first_at", "last_at"), col("requested_at")))
        .groupBy("caller", "incident_id")
        .agg(*time_range_aggs)
    )
    # Gaps and islands: the id minus its per-caller row number is constant within a run.
    run_key = (col("incident_id").cast("decimal(20,0)") - col("place")).alias("run")
    slices = Slices.of(deletes, "incident_id")
    return (
        numbered(targets, "place", "incident_id", ["caller"], slices=slices)
        .groupBy("caller", run_key)
        .agg(
            F.min("incident_id").alias("first_id"),
            F.max("incident_id").alias("last_id"),
            count("*").alias("n_targets"),
            *time_range_aggs,
        )
        .filter(col("n_targets") >= min_targets)
        .drop("run")
    )


def find_crawlers(
    spark: SparkSession, data_dir: DataDir, *, min_hours: int = 12
) -> DataFrame:
    """Find likely crawlers, which inflate audience metrics, by their active hours per day.

    A device is reported if it sent read requests in at least ``min_hours`` clock hours of a UTC day.
    """
    reads = read_table(spark, data_dir, "read_requests").dropna(subset="device")
    page = when(col("route") == "incidents", parse_page_parameter(col("page"))).alias(
        "page"
    )
    return (
        deduplicate_requests(
            reads, "device", utc_hour(col("requested_at")).alias("hour"), page
        )
        .groupBy("device", utc_day(col("hour")))
        .agg(
            count("*").alias("n_requests"),
            count_distinct("hour").alias("n_hours"),
            F.max("page").alias("page"),
        )
        .groupBy("device")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            count("*").alias("n_days"),
            count_if(col("n_hours") >= min_hours).alias("n_long_days"),
            F.max("page").alias("deepest_page"),
        )
        .filter("n_long_days > 0")
    )
