import json
from decimal import Decimal

import pytest

from amparo.plans.owners.profiles import publish_profiles
from amparo.schemas import INCIDENT_COLUMNS
from tests.support.tables import collect_rows


def test_profile_json_round_trips_incidents_per_owner(
    large_spark, awkward, awkward_dir
):
    incidents = [
        dict(zip(INCIDENT_COLUMNS, row, strict=True))
        for row in sorted(awkward["incidents"])
    ]
    expected = []
    for owner in sorted({incident["ong_id"] for incident in incidents}):
        owner_incidents = [
            incident for incident in incidents if incident["ong_id"] == owner
        ]
        parts = [
            owner_incidents[start : start + 7]
            for start in range(0, len(owner_incidents), 7)
        ]
        expected += [
            (owner, part_number, len(part), part)
            for part_number, part in enumerate(parts, 1)
        ]
    published = sorted(
        collect_rows(publish_profiles(large_spark, awkward_dir, part_size=7))
    )
    assert [
        (*row[:-1], json.loads(row[-1], parse_float=Decimal)) for row in published
    ] == expected
    assert max(part_number for _, part_number, *_ in expected) > 1


def test_rejects_zero_part_size(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one"):
        publish_profiles(spark, awkward_dir, part_size=0)
