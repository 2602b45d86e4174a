"""Tests for the published output of the validation, deduplication and ID rotation jobs."""

import re
from collections import defaultdict

from amparo.plans.matching.ongs import merge_duplicate_ongs
from amparo.plans.quality.stored import strict_migration
from amparo.plans.quality.submissions import screen_submissions
from amparo.plans.security.rotation import rotate_ong_ids
from amparo.sources.outputs import Output
from tests.support.awkward import HOT_KEY
from tests.support.service import key
from tests.support.tables import to_multiset, create_df, collect_rows, write_tables


def test_screening_splits_submissions_into_valid_and_quarantined(
    spark, awkward, awkward_dir, out
):
    invalid_keys = set(
        collect_rows(
            screen_submissions(spark, awkward_dir, out).select("table_name", "seq")
        )
    )
    version = Output(spark, out).latest()
    quarantined = set()
    for table in ("ong_submissions", "incident_submissions"):
        valid_rows = {
            row for row in awkward[table] if (table, row[0]) not in invalid_keys
        }
        assert valid_rows
        assert to_multiset(version.read(table)) == to_multiset(valid_rows)
        quarantined |= {
            (table, row[0], row[-1]) for row in awkward[table] if row not in valid_rows
        }
    assert to_multiset(
        version.read("quarantine").select("table_name", "seq", "body")
    ) == to_multiset(quarantined)


def test_migration_accounts_for_all_rows_and_enforces_referential_integrity(
    spark, awkward, awkward_dir, out
):
    strict_migration(spark, awkward_dir, out)
    version = Output(spark, out).latest()
    for table in ("ongs", "incidents"):
        rejected_df = version.read(f"refused_{table}").drop("verdict")
        assert to_multiset(version.read(table)) + to_multiset(
            rejected_df
        ) == to_multiset(awkward[table])
    incidents_df = version.read("incidents")
    ongs_df = version.read("ongs")
    assert dict(incidents_df.dtypes)["value"] == "decimal(8,2)"
    assert set(collect_rows(incidents_df.select("ong_id"))) <= set(
        collect_rows(ongs_df.select("id"))
    )


def test_merge_reassigns_incidents_to_surviving_ongs(spark, awkward, awkward_dir, out):
    survivor_ids = dict(
        collect_rows(
            merge_duplicate_ongs(spark, awkward_dir, out).select("id", "survivor_id")
        )
    )
    version = Output(spark, out).latest()
    assert to_multiset(version.read("ongs")) == to_multiset(
        o for o in awkward["ongs"] if survivor_ids[o[0]] == o[0]
    )
    reassigned = [
        (*row, survivor_ids.get(owner, owner)) for *row, owner in awkward["incidents"]
    ]
    assert to_multiset(version.read("incidents")) == to_multiset(reassigned)


def test_rotation_avoids_collisions_with_existing_ids(
    large_spark, awkward, tmp_path, out
):
    # With this dummy secret, one organisation's first two candidate IDs are already in use.
    first_id, second_id, third_id = (
        key(HOT_KEY, attempt, "secret") for attempt in range(3)
    )
    ongs = [*awkward["ongs"], (first_id, "", "", "", "", "")]
    incidents = [*awkward["incidents"], (999, *awkward["incidents"][0][1:4], second_id)]
    data_dir = write_tables(tmp_path, ongs=ongs, incidents=incidents)
    result = collect_rows(rotate_ong_ids(large_spark, data_dir, out, secret="secret"))

    id_map = {row[0]: row[1] for row in result}
    values_by_owner = defaultdict(list)
    for *_, value, owner in incidents:
        values_by_owner[owner].append(value)
    assert id_map[HOT_KEY] == third_id
    assert len(set(id_map.values()) - set(id_map) - set(values_by_owner)) == len(ongs)
    assert all(re.fullmatch("[0-9a-f]{8}", new_id) for new_id in id_map.values())
    assert to_multiset(result) == to_multiset(
        (o, id_map[o], name, len(values_by_owner[o]), sum(values_by_owner[o]))
        for o, name, *_ in ongs
    )
    version = Output(large_spark, out).latest()
    assert to_multiset(version.read("ongs")) == to_multiset(
        (id_map[old_id], *row) for old_id, *row in ongs
    )
    assert to_multiset(version.read("incidents")) == to_multiset(
        (*row, id_map.get(o, o)) for *row, o in incidents
    )


def test_rotation_reuses_published_ids_and_randomises_new_ids(spark, awkward_dir, out):
    def run_rotation(output_dir):
        return dict(
            collect_rows(
                rotate_ong_ids(spark, awkward_dir, output_dir).select(
                    "old_id", "new_id"
                )
            )
        )

    partial_id_map_df = create_df(
        spark, "old_id string, new_id string", [(HOT_KEY, "11111111")]
    )
    Output(spark, out).publish({"id_map": partial_id_map_df})
    resumed_id_map = run_rotation(out)
    assert resumed_id_map[HOT_KEY] == "11111111"
    assert run_rotation(out) == resumed_id_map
    assert not run_rotation(None).items() & resumed_id_map.items()


def test_rotation_secret_does_not_leak_into_query_plans(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.ui.explainMode", "extended")
    # Dummy secret used only for this test.
    rotate_ong_ids(session, small_dir, secret="sesame").collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(60)
    )
    plans = str(
        [
            executions.apply(n).physicalPlanDescription()
            for n in range(executions.size())
        ]
    )
    assert "old_id" in plans and "sha2" in plans and "sesame" not in plans
