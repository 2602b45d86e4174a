"""Tests for the request archive with overlapping, repeated and failed loads."""

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from amparo.plans.transfer.archive import Archive, archive_request_logs
from amparo.schemas import SCHEMAS
from amparo.sources.outputs import Output
from tests.support.tables import at, to_multiset, create_df, collect_rows


def test_out_of_order_and_repeated_loads_reproduce_log(spark, awkward, out):
    archive = Archive(Output(spark, out))
    log = awkward["logins"]
    for batch in (2, 0, 1, 0):
        archive.add(
            f"part {batch}",
            "logins",
            create_df(spark, SCHEMAS["logins"], log[batch::3]),
        )
    archived = collect_rows(
        archive.read().select(*SCHEMAS["logins"].names, "n_deliveries")
    )
    assert to_multiset(archived) == to_multiset(
        (*row, count) for row, count in Counter(log).items()
    )


def test_load_rewrites_only_affected_partitions_and_failed_load_is_noop(spark, out):
    def create_logins_df(*days):
        return create_df(
            spark, SCHEMAS["logins"], [(day, at(days=day), "", None) for day in days]
        )

    archive = Archive(Output(spark, out))
    monday = [at().date()]
    archive.add("first", "logins", create_logins_df(0, 1))
    files = archive.read(monday).inputFiles()
    archive.add("late", "logins", create_logins_df(1, 2))
    with pytest.raises(Exception, match="stopped"):
        archive.add(
            "broken",
            "logins",
            create_logins_df(0).withColumn("login", raise_error("stopped")),
        )
    assert archive.read(monday).inputFiles() == files and all(
        "2024-03-04" in f for f in files
    )
    assert to_multiset(archive.read().select("seq", "n_deliveries")) == to_multiset(
        [(0, 1), (1, 2), (2, 1)]
    )


def test_archiving_is_idempotent(spark, awkward_dir, out):
    first_run = to_multiset(archive_request_logs(spark, awkward_dir, out))
    assert to_multiset(archive_request_logs(spark, awkward_dir, out)) == first_run
