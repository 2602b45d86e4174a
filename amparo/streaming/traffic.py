"""Streaming jobs that measure service usage. Requests may arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from amparo.functions.times import utc_hour
from amparo.operators.deliveries import count_deliveries, filter_new_requests
from amparo.operators.timelines import merge_spans, time_range
from amparo.schemas import READ_ROUTES, WRITE_OPS
from amparo.sources.outputs import Merge, Version
from amparo.sources.tables import DataDir, union_tables
from amparo.sources.workspace import stage
from amparo.streaming.job import StreamJob, BatchUpdate
from amparo.streaming.totals import compute_updated_totals

VISIT_GAP = timedelta(minutes=30)


class RouteTrafficStream(StreamJob):
    """Count requests per route and hour. A seq identifies a request only within its own log."""

    logs = ("change_log", "logins", "read_requests")
    request = ["table_name", "seq"]
    key = ["hour_start", "route"]

    def initial(self) -> BatchUpdate:
        return BatchUpdate(
            {
                "traffic": self.empty(
                    "hour_start timestamp, route string, n_requests bigint"
                )
            }
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        def classify_route(column: str, known_routes: tuple[str, ...]) -> Column:
            return when(col(column).isin(*known_routes), col(column)).otherwise("other")

        routes = (
            classify_route("op", WRITE_OPS),
            lit("sessions"),
            classify_route("route", READ_ROUTES),
        )
        hour = utc_hour(col("requested_at")).alias("hour_start")
        deliveries = {
            log: stream.select("seq", hour, route.alias("route"))
            for log, stream, route in zip(self.logs, streams, routes, strict=True)
        }
        return count_deliveries(union_tables(deliveries), self.request)

    def apply(self, batch: DataFrame, current: Version) -> BatchUpdate:
        requests = filter_new_requests(batch, self.request).select(
            *self.key, lit(1).alias("n_requests")
        )
        hourly_counts = compute_updated_totals(current, "traffic", requests, self.key)
        return BatchUpdate({"traffic": Merge(self.key, hourly_counts)})


class VisitStream(StreamJob):
    """Sessionize new read requests by merging them into overlapping or nearby published visits.

    Spark's built-in session windows would require a watermark outside complete output mode, and
    would send all of a crawler's requests to a single task.
    """

    logs = ("read_requests",)
    key = ["device", "started_at"]
    counts = ["n_requests", "n_feed", "n_profile"]

    def initial(self) -> BatchUpdate:
        span_schema = "device string, started_at timestamp, ended_at timestamp"
        counts_schema = "n_requests bigint, n_feed bigint, n_profile bigint"
        return BatchUpdate({"visits": self.empty(f"{span_schema}, {counts_schema}")})

    def transform(self, reads: DataFrame) -> DataFrame:
        single_request_visits = reads.dropna(subset="device").select(
            "seq",
            "device",
            col("requested_at").alias("started_at"),
            col("requested_at").alias("ended_at"),
            lit(1).cast("long").alias("n_requests"),
            col("route").eqNullSafe("incidents").cast("long").alias("n_feed"),
            col("route").eqNullSafe("profile").cast("long").alias("n_profile"),
        )
        return count_deliveries(single_request_visits)

    def apply(self, batch: DataFrame, current: Version) -> BatchUpdate:
        reads = stage(filter_new_requests(batch).drop("seq"))
        earliest, latest = time_range(reads, "started_at", VISIT_GAP)
        overlaps_range = (col("ended_at") >= earliest) & (col("started_at") <= latest)
        devices = reads.select("device").distinct()
        existing_visits = stage(
            current.read("visits", only=devices).filter(overlaps_range)
        )
        merged = stage(
            merge_spans(
                existing_visits.unionByName(reads), ["device"], VISIT_GAP, self.counts
            )
        )
        superseded = existing_visits.join(merged, self.key, "left_anti")
        return BatchUpdate({"visits": Merge(self.key, merged, superseded)})


def stream_route_traffic(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count requests to each of the seven routes per UTC hour, across the three streaming logs.

    Unrecognised routes count as ``other``. Each micro-batch upserts the affected hourly counts
    into ``traffic``.
    """
    return (
        RouteTrafficStream(spark, data_dir, output_dir, inbox_dir).run().read("traffic")
    )


def stream_visits(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Sessionize each device's read requests into visits, split by gaps of over 30 minutes.

    A late-arriving request can extend a visit or merge two. The merged visit then replaces the
    originals in ``visits``.
    """
    return VisitStream(spark, data_dir, output_dir, inbox_dir).run().read("visits")
