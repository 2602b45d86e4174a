"""Audit the service's logs for duplicate and late-arriving records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from amparo.functions.times import floor_div, to_micros, micros_between, utc_day
from amparo.operators.running import Measure, Slices, with_running_aggregates
from amparo.sources.tables import DataDir, read_table, union_tables

LIVE_LOGS = ("change_log", "logins", "read_requests")
LATENESS_THRESHOLD = timedelta(seconds=60)


def log_delivery_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure duplicate and late deliveries per log and day, to show when results become final.

    A request's lag is how far its event time trails the maximum event time seen when it arrived.
    """
    deliveries = union_tables(
        {
            name: read_table(spark, data_dir, name).select("seq", "requested_at")
            for name in LIVE_LOGS
        }
    )
    requests = deliveries.groupBy("table_name", "seq", "requested_at").count()
    measures = {"latest": Measure(F.max, col("requested_at"))}
    lag = micros_between(col("requested_at"), col("latest"))
    return (
        with_running_aggregates(
            requests,
            measures,
            ["seq"],
            ["table_name"],
            slices=Slices.of(deliveries, "seq"),
        )
        .groupBy("table_name", utc_day(col("requested_at")).alias("day"))
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_requests"),
            count_if(lag > to_micros(LATENESS_THRESHOLD)).alias("n_late"),
            floor_div(F.max(lag), 1000).alias("max_lag_ms"),
        )
    )
