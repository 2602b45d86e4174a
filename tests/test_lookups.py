import pytest

from amparo.plans.owners.lookups import (
    lookup_incident_owner,
    lookup_ong_name,
    scan_incidents,
)
from tests.support.awkward import HOT_KEY
from tests.support.tables import to_multiset, collect_rows


@pytest.mark.parametrize(
    "login", ["00000001", "12e45678", "", "1", "00000001 ", HOT_KEY.upper()]
)
def test_ong_ids_are_compared_as_strings(spark, awkward, awkward_dir, login):
    expected = [row[:2] for row in awkward["ongs"] if row[0] == login]
    assert collect_rows(lookup_ong_name(spark, awkward_dir, login=login)) == expected


@pytest.mark.parametrize("incident_id", [0, 2**60, 2**60 + 1])
def test_looks_up_owner_by_incident_id(spark, awkward, awkward_dir, incident_id):
    expected = [
        (row[0], row[-1]) for row in awkward["incidents"] if row[0] == incident_id
    ]
    assert (
        collect_rows(lookup_incident_owner(spark, awkward_dir, incident_id=incident_id))
        == expected
    )


@pytest.mark.parametrize("owner", [HOT_KEY, HOT_KEY.upper(), "nobody"])
def test_owner_filter_is_pushed_down_to_scan(spark, awkward, awkward_dir, owner):
    incidents_df = scan_incidents(spark, awkward_dir, owner=owner)
    assert (
        "EqualTo(ong_id" in incidents_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(incidents_df) == to_multiset(
        row for row in awkward["incidents"] if row[-1] == owner
    )
