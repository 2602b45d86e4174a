"""Streaming jobs that monitor logins. Requests may arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window

from amparo.functions.times import millis_between
from amparo.operators.deliveries import count_deliveries, filter_new_requests
from amparo.operators.lookup import lookup_join
from amparo.operators.timelines import asof_join_requests, time_range
from amparo.plans.owners.logins import filter_registered, with_registered
from amparo.sources.outputs import Append, Merge, Partitioned, Version
from amparo.sources.tables import DataDir, union_tables
from amparo.sources.workspace import stage
from amparo.streaming.job import StreamJob, BatchUpdate
from amparo.streaming.totals import compute_updated_totals

GUESSING_WINDOW = timedelta(minutes=10)
GUESSING_SLIDE = timedelta(minutes=5)
MIN_FAILURES = 10

FOLLOW_UP_WINDOW = timedelta(minutes=5)


class LoginGuessingStream(StreamJob):
    """Count login attempts per device in sliding windows.

    Counts only increase, so alerts are never retracted. Window state is partitioned by day, so
    each micro-batch reads only the partitions its logins fall in. A stream-static join would
    shuffle all organisations on every micro-batch.
    """

    logs = ("logins",)
    key = ["device", "window_start"]

    def initial(self) -> BatchUpdate:
        counts = self.empty(
            "device string, window_start timestamp, n_failed bigint, n_ok bigint"
        )
        counts_by_day = Partitioned(counts, "unix_seconds(window_start) DIV 86400")
        return BatchUpdate({"windows": counts_by_day, "alerts": counts})

    def transform(self, logins: DataFrame) -> DataFrame:
        return count_deliveries(logins.dropna(subset="device"))

    def apply(self, batch: DataFrame, current: Version) -> BatchUpdate:
        duration, slide = (
            f"{delta.seconds} seconds" for delta in (GUESSING_WINDOW, GUESSING_SLIDE)
        )
        logins = stage(filter_new_requests(batch))
        attempts = with_registered(logins, self.table("ongs"), "login").select(
            "device",
            window("requested_at", duration, slide).start.alias("window_start"),
            (~col("registered")).cast("long").alias("n_failed"),
            col("registered").cast("long").alias("n_ok"),
        )
        windows = stage(compute_updated_totals(current, "windows", attempts, self.key))
        alerts = windows.filter(col("n_failed") >= MIN_FAILURES)
        return BatchUpdate(
            {"windows": Merge(self.key, windows), "alerts": Merge(self.key, alerts)}
        )


class FollowUpStream(StreamJob):
    """Match logins to profile requests, regardless of arrival order.

    A stream-stream join would pair every login with every request from the same device. Instead,
    each micro-batch runs an as-of join for its new logins and for stored logins that its profile
    requests could follow. Duplicates produce the same match, so no deduplication state is needed.
    """

    logs = ("logins", "read_requests")
    sender = ["device", "ong_id"]
    # seq alone is unique. Including the timestamp in the key lets time filters skip old changes too.
    key = ["seq", "requested_at"]

    def initial(self) -> BatchUpdate:
        request_schema = (
            "seq bigint, requested_at timestamp, device string, ong_id string"
        )
        followups = self.empty(f"{request_schema}, profile_seq bigint, delay_ms bigint")
        return BatchUpdate(
            {"followups": followups, "profile_requests": self.empty(request_schema)}
        )

    def transform(self, logins: DataFrame, reads: DataFrame) -> DataFrame:
        request_cols = ("seq", "requested_at", "device")
        profiles = reads.filter("route = 'profile'")
        return union_tables(
            {
                "logins": logins.select(*request_cols, col("login").alias("ong_id")),
                "profiles": profiles.select(
                    *request_cols, col("caller").alias("ong_id")
                ),
            }
        ).dropna()

    def apply(self, batch: DataFrame, current: Version) -> BatchUpdate:
        def get_batch_rows(table: str) -> DataFrame:
            return (
                batch.filter(col("table_name") == table).drop("table_name").distinct()
            )

        def read_stored_rows(
            table: str, time_filter: Column, requests: DataFrame
        ) -> DataFrame:
            join_keys = requests.select(self.sender).distinct()
            stored_df = current.read(table).filter(time_filter).select(requests.columns)
            return lookup_join(
                stored_df, join_keys, self.sender, "left_semi", spread_by="seq"
            )

        # Rematch a stored login only if its entire follow-up window is within the scanned range.
        earliest, latest = time_range(batch, "requested_at", FOLLOW_UP_WINDOW)
        profile_filter = col("requested_at").between(earliest, latest)
        login_filter = col("requested_at").between(
            earliest, latest - lit(FOLLOW_UP_WINDOW)
        )

        profiles = get_batch_rows("profiles")
        logins = filter_registered(
            get_batch_rows("logins"), self.table("ongs"), "ong_id"
        )
        logins = stage(
            logins.unionByName(
                read_stored_rows("followups", login_filter, profiles)
            ).distinct()
        )
        candidates = profiles.unionByName(
            read_stored_rows("profile_requests", profile_filter, logins)
        )
        matched = asof_join_requests(
            logins, candidates, self.sender, FOLLOW_UP_WINDOW, forward=True
        )
        followups = matched.select(
            *profiles.columns,
            col("match_seq").alias("profile_seq"),
            millis_between(col("requested_at"), col("match_at")).alias("delay_ms"),
        )
        writes = {
            "followups": Merge(self.key, followups),
            "profile_requests": Append(profiles),
        }
        return BatchUpdate(writes)


def stream_login_guessing(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a device has at least ten failed logins in a ten-minute window.

    The window slides every five minutes. Each micro-batch upserts into ``alerts``.
    """
    return (
        LoginGuessingStream(spark, data_dir, output_dir, inbox_dir).run().read("alerts")
    )


def stream_login_followups(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Match each successful login to the first profile request that follows within five minutes.

    ``followups`` contains both matched and unmatched logins. A high unmatched rate indicates a
    broken login flow.
    """
    followups = (
        FollowUpStream(spark, data_dir, output_dir, inbox_dir).run().read("followups")
    )
    return followups.select("seq", "ong_id", "profile_seq", "delay_ms")
