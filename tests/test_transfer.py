from decimal import Decimal

import pytest
from amparo.plans.transfer.extracts import (
    create_registry,
    extract_database,
    import_incidents,
    import_ongs,
    reconcile_extracts,
)
from amparo.schemas import SCHEMAS
from amparo.sources.database import URL_SETTING, Database
from amparo.sources.outputs import Output
from amparo.sources.tables import read_table
from tests.support.awkward import LAST_ID
from tests.support.service import parse_decimal_amount
from tests.support.tables import to_multiset, create_df, collect_rows, write_tables


@pytest.mark.parametrize("job", [import_ongs, import_incidents])
def test_import_is_idempotent(spark, awkward_dir, out, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, out))
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "unchanged"}
    assert to_multiset(job(spark, [out, awkward_dir], out)) == to_multiset(
        (*row[:-1], "unchanged") for row in first_run_rows
    )


def test_import_quarantines_invalid_rows_and_advances_id_counter(
    spark, awkward, awkward_dir, out
):
    import_incidents(spark, awkward_dir, out)
    version = Output(spark, out).latest()
    expected = []
    for row in awkward["incident_extracts"]:
        fields = dict(zip(SCHEMAS["incident_extracts"].names, row, strict=True))
        if None in row:
            expected.append(
                (*row, "missing " + ", ".join(f for f in fields if fields[f] is None))
            )
        elif parse_decimal_amount(fields["value"]) is None:
            expected.append((*row, "bad value"))
    assert to_multiset(version.read("quarantine")) == to_multiset(expected)
    assert collect_rows(version.read("incident_counter")) == [(LAST_ID + 1,)]


def test_reconciliation_reports_exactly_the_rows_updated_by_import(spark, awkward_dir):
    mismatches_df = reconcile_extracts(spark, awkward_dir).select(
        "table_name", "row_id"
    )
    assert set(collect_rows(mismatches_df)) == {
        (table, str(row.id))
        for table, job in (("ongs", import_ongs), ("incidents", import_incidents))
        for row in job(spark, awkward_dir).filter("action = 'updated'").collect()
    }


def test_reconciliation_compares_rounded_amounts_and_exact_strings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incidents=[(n, "t", "d", Decimal(5), "o") for n in (1, 2)],
        incident_extracts=[
            (1, 1, "superseded", "d", "5", "o"),
            (2, 1, "t ", "d", "4.999", "o"),
            (3, 1, "rejected", "d", "5,00", "o"),
            (4, 2, "t", "d", "-0.001", "o"),
            (5, 3, "not stored", "d", "5", "o"),
        ],
    )
    assert to_multiset(reconcile_extracts(spark, data_dir)) == to_multiset(
        [
            ("incidents", "1", "title", 2, "t", "t "),
            ("incidents", "2", "value", 4, "5.00", "0.00"),
        ]
    )


def test_new_registry_counter_can_start_above_deleted_ids(spark, small_dir, out):
    create_registry(spark, out, last_id=2**40)
    import_incidents(spark, [out, small_dir], out)
    assert collect_rows(read_table(spark, out, "incident_counter")) == [(2**40,)]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_database_migration_to_new_registry_preserves_all_rows(
    request, spark, tmp_path, out, data
):
    source_dir = request.getfixturevalue(data)
    extracts_dir = str(tmp_path / "extracts")
    import_jobs = {"ongs": import_ongs, "incidents": import_incidents}
    for table in import_jobs:
        Database.configured(spark).export(
            f"live_{table}", read_table(spark, source_dir, table)
        )
    extract_database(spark, extracts_dir, prefix="live_", connections=3)
    create_registry(spark, out)
    for table, job in import_jobs.items():
        job(spark, [out, extracts_dir], out)
    for table in import_jobs:
        assert to_multiset(read_table(spark, out, table)) == to_multiset(
            read_table(spark, source_dir, table)
        )
    with pytest.raises(ValueError, match="already holds"):
        create_registry(spark, out)


def test_extract_preserves_raw_database_rows(spark, awkward, out):
    tables = {"ong_extracts": "dirty_ongs", "incident_extracts": "dirty_incidents"}
    # Database rows always have a primary key, even if other columns are null.
    source_rows = {
        name: [row for row in awkward[name] if row[1] is not None] for name in tables
    }
    for name, table in tables.items():
        source_df = create_df(spark, SCHEMAS[name], source_rows[name]).drop("line_no")
        jdbc_properties = (
            {"createTableColumnTypes": "id VARCHAR(500)"}
            if name == "ong_extracts"
            else {}
        )
        Database.configured(spark, properties=jdbc_properties).append(table, source_df)
    counts_df = extract_database(spark, out, prefix="dirty_")
    assert to_multiset(counts_df) == to_multiset(
        (name, len(source_rows[name])) for name in tables
    )
    for name in tables:
        extracted_rows = collect_rows(read_table(spark, out, name))
        assert to_multiset(row[1:] for row in extracted_rows) == to_multiset(
            row[1:] for row in source_rows[name]
        )
        assert len({row[0] for row in extracted_rows}) == len(extracted_rows)


def test_cluster_requires_configured_jdbc_url(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.configured(session)
    # Placeholder URL; no connection is opened.
    session.conf.set(URL_SETTING, "jdbc:postgresql://db.example/registry")
    assert Database.configured(session).url == "jdbc:postgresql://db.example/registry"
