"""Streaming output must be unaffected by batch boundaries, duplicates, late data and restarts."""

import os
import re
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from amparo.jobs import JOBS
from amparo.sources.outputs import Output, Version
from amparo.streaming import sql
from amparo.streaming.logins import stream_login_followups
from amparo.streaming.registry import stream_new_incidents
from amparo.streaming.traffic import RouteTrafficStream, VisitStream, stream_visits
from tests.support.awkward import HOT_KEY
from tests.support.tables import at, to_multiset, collect_rows, write_parquet_file

ORDER_INDEPENDENT_JOBS = {
    "stream_new_incidents": ["incident_submissions"],
    "stream_route_traffic": ["change_log", "logins", "read_requests"],
    "stream_login_guessing": ["logins"],
    "stream_visits": ["read_requests"],
    "stream_login_followups": ["logins", "read_requests"],
}


def split_into_three_batches(rows: list[tuple], in_order: bool) -> list[list[tuple]]:
    """Split rows into up to three batches, adding duplicates sampled from earlier batches."""
    rows = sorted(rows, key=lambda row: row[0]) if in_order else rows
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] + Random(0).sample(rows[:start], start // 4)
        for start in range(0, len(rows), batch_size)
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_login_guessing", "windows"),
    ],
)
def test_micro_batch_uses_partition_pruning(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    original_read = Version.read
    partition_filters = []

    def read_and_capture_filters(version, table_name, only=None):
        df = original_read(version, table_name, only)
        if table_name == table and only is not None:
            plan = df._jdf.queryExecution().sparkPlan().toString()
            scans = re.findall(
                rf"file:([^],]*/{table}/[^],]*).*?PartitionFilters: \[(.*?)]", plan
            )
            partition_filters.extend(
                predicate for folder, predicate in scans if os.listdir(folder)
            )
        return df

    monkeypatch.setattr(Version, "read", read_and_capture_filters)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for seq in (1, 2):
        delete = (seq, at(), "delete", HOT_KEY, 0, None)
        login = (seq, at(days=seq), "device", "guess")
        write_parquet_file(
            tmp_path / "change_log" / f"{seq}.parquet", "change_log", [delete]
        )
        write_parquet_file(tmp_path / "logins" / f"{seq}.parquet", "logins", [login])
        JOBS[name](session, awkward_dir, str(tmp_path / "out"), inbox_dir=str(tmp_path))
    assert partition_filters and all(
        "_partition" in predicate for predicate in partition_filters
    )


def test_every_submission_is_published_or_quarantined(spark, awkward, awkward_dir, out):
    published_df = stream_new_incidents(spark, awkward_dir, out).select("seq")
    quarantine_df = Output(spark, out).latest().read("quarantine")
    submitted_seqs = {row[:1] for row in awkward["incident_submissions"]}
    assert to_multiset(published_df) + to_multiset(
        quarantine_df.select("seq")
    ) == to_multiset(submitted_seqs)
    assert ("unknown_owner",) in collect_rows(quarantine_df.select("status"))


def deliver_reads(inbox_dir, *minutes) -> None:
    rows = [
        (minute, at(minutes=minute), "device", None, None, None) for minute in minutes
    ]
    temp_file = inbox_dir / "draft"
    write_parquet_file(temp_file, "read_requests", rows)
    (inbox_dir / "read_requests").mkdir(exist_ok=True)
    temp_file.rename(inbox_dir / "read_requests" / f"{minutes[0]}.parquet")


def test_late_read_request_merges_two_visits(spark, empty_dir, tmp_path, out):
    def run_and_collect_visits():
        visits_df = stream_visits(spark, empty_dir, out, inbox_dir=str(tmp_path))
        return sorted(collect_rows(visits_df.select("started_at", "n_requests")))

    assert run_and_collect_visits() == []
    deliver_reads(tmp_path, 0, 60)
    assert run_and_collect_visits() == [(at(), 1), (at(minutes=60), 1)]
    deliver_reads(tmp_path, 30, -30)
    assert run_and_collect_visits() == [(at(minutes=-30), 4)]


def test_late_profile_request_replaces_match_only_if_sooner_after_login(
    spark, awkward_dir, tmp_path, out
):
    write_parquet_file(
        tmp_path / "logins" / "0.parquet",
        "logins",
        [(0, at(minutes=4), "device", HOT_KEY)],
    )
    for minute, expected_match in [(8, 8), (0, 8), (9, 8), (5, 5)]:
        read_request = (minute, at(minutes=minute), "device", "profile", HOT_KEY, None)
        write_parquet_file(
            tmp_path / "read_requests" / f"{minute}.parquet",
            "read_requests",
            [read_request],
        )
        followups_df = stream_login_followups(
            spark, awkward_dir, out, inbox_dir=str(tmp_path)
        )
        assert collect_rows(followups_df) == [
            (0, HOT_KEY, expected_match, (expected_match - 4) * 60_000)
        ]


def test_processing_time_trigger_picks_up_new_files(spark, empty_dir, tmp_path, out):
    job = RouteTrafficStream(spark, empty_dir, out, str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        for minute in (1, 2):
            deliver_reads(tmp_path, minute)
            query.processAllAvailable()
            assert collect_rows(job.output.latest().read("traffic")) == [
                (at(), "other", minute)
            ]
    finally:
        query.stop()


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, empty_dir, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("amparo.streaming.job.MAX_BATCH_BYTES", 1)
    for minute in (1, 2, 3):
        deliver_reads(tmp_path, minute, 0)
    version = RouteTrafficStream(spark, empty_dir, out, str(tmp_path)).run()
    assert version.marks["batch"] == 2
    assert collect_rows(version.read("traffic")) == [(at(), "other", 4)]


def test_files_are_ingested_regardless_of_age(spark, empty_dir, tmp_path, out):
    job = RouteTrafficStream(spark, empty_dir, out, str(tmp_path))
    deliver_reads(tmp_path, 1)
    job.run()
    deliver_reads(tmp_path, 2)
    os.utime(tmp_path / "read_requests" / "2.parquet", (1e9, 1e9))
    assert collect_rows(job.run().read("traffic")) == [(at(), "other", 2)]


def test_job_fails_when_output_does_not_match_checkpoint(
    spark, empty_dir, tmp_path, out
):
    job = VisitStream(spark, empty_dir, out, str(tmp_path))
    job.output.publish(job.initial().writes, {"batch": 0, "query": "another"})
    deliver_reads(tmp_path, 0)
    with pytest.raises(StreamingQueryException, match="does not match"):
        job.run()
