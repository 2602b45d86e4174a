import json
import re
from decimal import Decimal

import pytest

from amparo.plans.feed import pages, sql
from amparo.plans.feed.pages import (
    FEED_COLUMNS,
    feed_page,
    feed_page_with_total,
    build_full_feed,
    publish_feed_pages,
)
from amparo.plans.feed.refresh import merge_feed_changes, refresh_feed
from amparo.plans.feed.search import search_feed
from amparo.plans.history.drift import feed_paging_drift
from amparo.sources.outputs import Output
from amparo.sources.tables import read_tables
from tests.support.service import Service, key
from tests.support.tables import (
    at,
    to_multiset,
    collect_rows,
    collect_sql_rows,
    write_tables,
)


@pytest.mark.parametrize("top_k_pages", [0, 100], ids=["numbered", "top-k"])
def test_page_matches_feed_slice(spark, awkward, awkward_dir, monkeypatch, top_k_pages):
    monkeypatch.setattr(pages, "MAX_TOP_K_PAGE", top_k_pages)
    feed = sorted(collect_sql_rows(sql.INCIDENT_FEED, awkward_dir))
    last_page = (len(feed) + 4) // 5
    for page in (2, last_page, last_page + 1, 10**30):
        expected = [
            (*row, len(awkward["incidents"])) for row in feed[5 * page - 5 : 5 * page]
        ]
        assert (
            collect_rows(feed_page_with_total(spark, awkward_dir, page=page))
            == expected
        )


@pytest.mark.parametrize("n_orphans", [30, 31, 200])
def test_first_page_skips_leading_orphan_incidents(spark, tmp_path, n_orphans):
    owners = ["nobody"] * n_orphans + ["owner"] * 7
    incidents = [
        (incident_id, "t", "d", Decimal(1), owner)
        for incident_id, owner in enumerate(owners)
    ]
    data_dir = write_tables(
        tmp_path, ongs=[("owner", "", "", "", "", "")], incidents=incidents[::-1]
    )
    page_df = feed_page_with_total(spark, data_dir).select("id", "total_count")
    assert collect_rows(page_df) == [
        (n_orphans + offset, len(owners)) for offset in range(5)
    ]


def test_keyset_pagination_starts_after_given_id(spark, awkward_dir):
    feed = sorted(collect_sql_rows(sql.INCIDENT_FEED, awkward_dir))
    for offset in (1, 62, len(feed) - 1, len(feed)):
        page_df = feed_page(spark, awkward_dir, after=feed[offset - 1][0])
        assert collect_rows(page_df) == feed[offset : offset + 5]


def test_page_filters_are_pushed_down_to_scans(spark, small_dir):
    plan = (
        feed_page_with_total(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "struct<>" not in line
    ]
    assert len(scans) == 2
    assert all("In(id" in scan or "EqualTo(id" in scan for scan in scans)


def test_full_feed_shuffles_text_columns_once(large_spark, awkward_dir, capsys):
    tables = read_tables(large_spark, awkward_dir, "incidents", "ongs")
    build_full_feed(*tables).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    assert sum("description" in columns for columns in shuffle_inputs) == 1


def test_rejects_invalid_page_number(spark, small_dir):
    with pytest.raises(ValueError, match="at least 1"):
        feed_page_with_total(spark, small_dir, page=0)


def test_published_json_pages_match_feed(large_spark, awkward, awkward_dir):
    feed = sorted(collect_sql_rows(sql.INCIDENT_FEED, awkward_dir))
    published = sorted(collect_rows(publish_feed_pages(large_spark, awkward_dir)))
    assert [row[0] for row in published] == list(range(1, (len(feed) + 4) // 5 + 1))
    for page, *metadata, document in published:
        rows = feed[5 * page - 5 : 5 * page]
        assert metadata == [
            len(rows),
            rows[0][0],
            rows[-1][0],
            len(awkward["incidents"]),
        ]
        incidents = [dict(zip(FEED_COLUMNS, row, strict=True)) for row in rows]
        assert json.loads(document, parse_float=Decimal) == {"incidents": incidents}


def test_publishing_shorter_feed_removes_stale_pages(
    spark, awkward_dir, empty_dir, out
):
    assert publish_feed_pages(spark, awkward_dir, out).count() > 0
    assert publish_feed_pages(spark, empty_dir, out).count() == 0


@pytest.mark.parametrize("terms", [["FILHOTES", "racao", "Ração"], "filhotes, RAÇÃO"])
def test_search_ignores_case_accents_and_term_order(spark, awkward_dir, terms):
    expected = collect_sql_rows(sql.SEARCH_FEED, awkward_dir)
    assert to_multiset(search_feed(spark, awkward_dir, terms=terms)) == to_multiset(
        expected
    )


def test_search_requires_at_least_one_word(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one word"):
        search_feed(spark, awkward_dir, terms=["", "?"])


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward, awkward_dir, tmp_path, out
):
    service = Service(awkward).apply(awkward["change_log"])
    updated_dir = write_tables(
        tmp_path, ongs=service.table("ongs"), incidents=service.table("incidents")
    )
    expected = to_multiset(collect_sql_rows(sql.INCIDENT_FEED, updated_dir))
    refresh_feed(spark, awkward_dir, out)
    output = Output(spark, out)
    assert to_multiset(output.latest().read("feed")) == expected
    rerun_version = merge_feed_changes(output, output.latest().read("feed_changes"))
    assert to_multiset(rerun_version.read("feed")) == expected


def test_paging_drift_counts_skips_from_deletes_and_repeats_from_resolved_orphans(
    spark, tmp_path
):
    owners = [key(21), *["owner"] * 17]
    registration = json.dumps(
        dict.fromkeys(("name", "email", "whatsapp", "city", "uf"), "")
    )
    deletes = [
        (10 + target, at(), "delete", "owner", target, None) for target in (1, 2, 3, 7)
    ]
    data_dir = write_tables(
        tmp_path,
        ongs=[("owner", "", "", "", "", "")],
        incidents=[
            (incident_id, "t", "d", Decimal(1), owner)
            for incident_id, owner in enumerate(owners)
        ],
        change_log=[*deletes, (21, at(), "register", None, None, registration)],
        read_requests=[
            (10 * n, at(), "reader", "incidents", None, str(n)) for n in (1, 2, 3, 5)
        ],
    )
    # Deletes shift incidents 6, 8 and 9 to page 1; the resolved orphan later shifts 14 to page 3.
    expected = [(20, "reader", 10, 2, 3, 0), (30, "reader", 20, 3, 0, 1)]
    assert to_multiset(feed_paging_drift(spark, data_dir)) == to_multiset(expected)
