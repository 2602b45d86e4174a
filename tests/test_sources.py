"""Tests for versioned outputs, staged tables and reading from data directories."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from amparo.session import concurrently, default_settings
from amparo.sources import outputs, retention, workspace
from amparo.sources.outputs import Append, AsJson, Merge, Output, Partitioned
from amparo.sources.tables import read_table
from amparo.sources.workspace import scratch_scope, get_shared_folder, stage
from tests.support.tables import to_multiset, create_df, write_json_lines


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_publish_overwrites_given_tables_and_preserves_others(spark, out):
    first = Output(spark, out).publish(
        {"a": spark.range(3), "b": spark.range(1)}, {"x": 1, "y": 1}
    )
    Output(spark, out).publish({"a": spark.range(5, 6)}, {"y": 2})
    second = Output(spark, out).latest()
    assert (second.number, second.marks) == (2, {"x": 1, "y": 2})
    assert (to_multiset(second.read("a")), to_multiset(second.read("b"))) == (
        to_multiset([(5,)]),
        to_multiset([(0,)]),
    )
    assert first.read("a").count() == 3


def test_failed_write_publishes_nothing(spark, out):
    output = Output(spark, out)
    output.publish({"a": spark.range(3)})
    with pytest.raises(Exception, match="stopped"):
        output.publish(
            {
                "a": spark.range(9),
                "b": spark.range(1).filter(raise_error("stopped").isNull()),
            }
        )
    assert output.latest().number == 1
    assert output.latest().read("a").count() == 3
    assert len(list(Path(out, "a").iterdir())) == 1


def test_retention_deletes_only_superseded_folders_from_current_run(
    spark, out, monkeypatch
):
    monkeypatch.setattr(retention, "GRACE_VERSIONS", 1)
    previous_run_version = Output(spark, out).publish({"a": spark.range(1)})
    output = Output(spark, out)
    versions = [output.publish({"a": spark.range(1), "kept": spark.range(1)})]
    versions += [output.publish({"a": spark.range(1)}) for _ in range(3)]
    folder_exists = [
        local(version.folders("a")[0]).exists()
        for version in (previous_run_version, *versions)
    ]
    assert folder_exists == [True, False, False, True, True]
    assert versions[-1].read("kept").count() == 1


def test_publish_archives_previous_export_and_preserves_unmanaged_folders(
    spark, tmp_path
):
    unmanaged_dir = tmp_path / "t" / "0000000001-mine"
    unmanaged_dir.mkdir(parents=True)
    for _ in range(2):
        version = Output(spark, str(tmp_path)).publish({"t": AsJson(spark.range(1))})
    assert set((tmp_path / "t").iterdir()) == {
        unmanaged_dir,
        local(version.folders("t")[0]),
    }
    assert list((tmp_path / retention.SUPERSEDED / "t").rglob("*.json"))


def test_compaction_preserves_partition_layout(spark, out, monkeypatch):
    monkeypatch.setattr(outputs, "FOLD_EVERY", 2)
    output = Output(spark, out)
    output.publish({"t": Partitioned(spark.range(0), "id DIV 10")})
    for start in (-20, 0, 20):
        merge = Merge(
            ["id"], spark.range(start, start + 20), spark.range(start - 1, start)
        )
        version = output.publish({"t": merge})
    assert to_multiset(version.read("t")) == to_multiset(
        zip(set(range(-20, 40)) - {-1, 19})
    )
    assert to_multiset(version.read("t", only=spark.range(18, 21))) == to_multiset(
        zip([18, 20])
    )
    assert all("/_partition=" in file for file in version.read("t").inputFiles())


def test_append_preserves_unmanaged_files_in_output_folder(spark, tmp_path):
    unmanaged_file = tmp_path / "a" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    for _ in range(2):
        version = Output(spark, str(tmp_path)).publish({"a": Append(spark.range(2))})
    assert version.read("a").count() == 4
    assert unmanaged_file.read_text() == "keep"


@pytest.mark.parametrize(
    "size", [10, 20_000], ids=["changes outweigh table", "table outweighs changes"]
)
def test_compaction_preserves_upserts_and_deletes(spark, out, monkeypatch, size):
    monkeypatch.setattr(outputs, "FOLD_EVERY", 2)
    output = Output(spark, out)
    initial_version = output.publish(
        {"t": spark.range(size).withColumn("step", lit(0))}
    )
    expected = dict.fromkeys(range(size), 0)
    steps = [([1, -1], [2, 3]), ([2], [1, -7]), ([], [-1]), ([1, 4], []), ([], [])]
    for step, (upserts, deletes) in enumerate(steps, 1):
        upserts_df = create_df(
            spark, "id long, step int", [(key, step) for key in upserts]
        )
        version = output.publish(
            {"t": Merge(["id"], upserts_df, create_df(spark, "id long", zip(deletes)))}
        )
        expected = {k: v for k, v in expected.items() if k not in deletes}
        expected |= dict.fromkeys(upserts, step)
        assert to_multiset(version.read("t")) == to_multiset(expected.items())
        assert len(version.tables["t"].changes) <= 2
    assert (version.tables["t"].folders == initial_version.tables["t"].folders) == (
        size > 10
    )


def test_small_key_lookup_filters_table_before_applying_changes(spark, out):
    output = Output(spark, out)
    output.publish({"t": spark.range(100)})
    version = output.publish(
        {"t": Merge(["id"], spark.range(100, 110), spark.range(2))}
    )
    matched_df = version.read("t", only=spark.range(4))
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Join LeftSemi")
    assert to_multiset(matched_df) == to_multiset([(2,), (3,)])


def test_compaction_preserves_appended_rows(spark, out, monkeypatch):
    monkeypatch.setattr(outputs, "FOLD_EVERY", 2)
    for count in range(1, 7):
        version = Output(spark, out).publish(
            {"t": Append(spark.range(count - 1, count))}
        )
        assert len(version.tables["t"].folders) == count.bit_count()
    assert to_multiset(version.read("t")) == to_multiset(zip(range(6)))


def test_json_preserves_nulls_and_empty_strings(spark, out):
    rows = [("", None), ("007", 'a\n"b" 🙏')]
    version = Output(spark, out).publish(
        {"t": AsJson(create_df(spark, "a string, b string", rows))}
    )
    (folder,) = version.folders("t")
    files = local(folder).glob("*.json")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    assert to_multiset(
        tuple(json.loads(line).values()) for line in lines
    ) == to_multiset(rows)
    assert to_multiset(version.read("t")) == to_multiset(rows)


def test_read_table_uses_first_folder_containing_table(
    spark, out, awkward, awkward_dir
):
    ongs_df = read_table(spark, awkward_dir, "ongs")
    Output(spark, out).publish({"ongs": ongs_df.limit(2).withColumn("extra", lit(1))})
    assert read_table(spark, [out, awkward_dir], "ongs").count() == 2
    assert read_table(spark, [out, awkward_dir], "ongs").columns == ongs_df.columns
    assert read_table(spark, [out, awkward_dir], "logins").count() == len(
        awkward["logins"]
    )
    with pytest.raises(FileNotFoundError, match="logins"):
        read_table(spark, out, "logins")


@pytest.mark.parametrize("table", ["ongs", "incidents", "change_log"])
def test_read_table_supports_json_lines(spark, awkward, tmp_path, table):
    write_json_lines(tmp_path / f"{table}.json", table, awkward[table])
    assert to_multiset(read_table(spark, tmp_path, table)) == to_multiset(
        awkward[table]
    )


def test_read_table_fails_on_malformed_json_record(spark, tmp_path):
    (tmp_path / "incident_counter.json").write_text(
        '{"last_id": 1}\n{"last_id": "many"}\n'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, tmp_path, "incident_counter").collect()


def test_staged_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_file = local(stage(spark.range(1)).inputFiles()[0])
    with scratch_scope(spark):
        (staged_df,) = concurrently(spark, lambda: stage(spark.range(1)))
        scoped_file = local(staged_df.inputFiles()[0])
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(local(get_shared_folder(spark).uri))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        get_shared_folder(spark)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("mine", "own")
    with default_settings(
        session, {"mine": "default", "spark.sql.ansi.enabled": "false"}
    ):
        assert session.conf.get("mine") == "own"
        assert session.conf.get("spark.sql.ansi.enabled") == "false"
    assert (session.conf.get("mine"), session.conf.get("spark.sql.ansi.enabled")) == (
        "own",
        "true",
    )
