"""Test write job output against a reference service that applies requests sequentially."""

import pytest
from amparo.plans.writes.submissions import INVALID_STATUSES
from tests.support.service import Service, key
from tests.support.tables import at


def test_edge_case_change_log_covers_all_statuses(awkward):
    outcomes = Service(awkward).apply(awkward["change_log"]).outcomes
    processed_statuses = {"registered", "created", "deleted", "forbidden", "not_found"}
    assert {status for _, _, status, *_ in outcomes} == {
        *processed_statuses,
        *INVALID_STATUSES,
    }
