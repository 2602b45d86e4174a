"""Boundary tests for reports and audits, checked against hand-computed rows or a service replay.

All organisations, devices and requests are synthetic.
"""

import json
import re
from datetime import date
from decimal import Decimal

from amparo.jobs import JOBS
from amparo.sources.outputs import Output
from tests.support.service import Service, key
from tests.support.tables import at, to_multiset, collect_rows, write_tables

TOTAL_TYPE = "decimal(38,2)"


def ong(ong_id, city="", uf=""):
    return ong_id, "", f"{ong_id}@x.example", "", city, uf


def incident(number, value, owner):
    return number, "t", "d", Decimal(value), owner


def case(value="1", title="t"):
    return json.dumps({"title": title, "description": "d", "value": value})


def create(seq, caller, value="1", **offset):
    return seq, at(**offset), "create", caller, None, case(value)


def delete(seq, caller, target, **offset):
    return seq, at(**offset), "delete", caller, target, None


def register(seq, **offset):
    body = json.dumps(dict.fromkeys(["name", "email", "whatsapp", "city", "uf"], ""))
    return seq, at(**offset), "register", None, None, body


def march_date(day):
    return date(2024, 3, day)


def assert_result_equals(result_df, expected_types, expected_rows):
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    assert to_multiset(result_df) == to_multiset(expected_rows)


def replay_service_states(tables, seqs):
    """Yield (seq, service) in ascending seq order, with all earlier changes applied."""
    service = Service(tables)
    log = sorted(set(tables["change_log"]), key=lambda row: -row[0])
    for seq in sorted(seqs):
        while log and log[-1][0] < seq:
            service.apply([log.pop()])
        yield seq, service


def test_replayed_logins_and_reads_match_service_state(spark, awkward, awkward_dir):
    logins = {seq: ("sessions", login) for seq, *_, login in awkward["logins"]}
    routes = ("ongs", "incidents", "profile")
    reads = {row[0]: row[3:5] for row in awkward["read_requests"] if row[3] in routes}
    expected = [
        (requests[seq][0], seq, service.rows_found(*requests[seq]))
        for requests in (logins, reads)
        for seq, service in replay_service_states(awkward, requests)
    ]
    assert_result_equals(
        JOBS["replay_service"](spark, awkward_dir), "string bigint bigint", expected
    )


def test_replayed_pages_match_service_state(spark, awkward, awkward_dir):
    raw_pages = {
        row[0]: row[5] for row in awkward["read_requests"] if row[3] == "incidents"
    }
    page_params = {
        seq: "1" if page is None else page for seq, page in raw_pages.items()
    }
    pages = {
        seq: int(page)
        for seq, page in page_params.items()
        if re.fullmatch("[0-9]{1,18}", page)
    }
    expected = [
        (
            seq,
            pages[seq],
            ",".join(map(str, service.feed()[5 * pages[seq] - 5 : 5 * pages[seq]])),
        )
        for seq, service in replay_service_states(awkward, pages)
        if pages[seq]
    ]
    assert_result_equals(
        JOBS["replay_feed_pages"](spark, awkward_dir), "bigint bigint string", expected
    )


def test_funnel_steps_must_occur_in_order(spark, tmp_path):
    completes_funnel, posts_early, logs_in_early, deletes_early = map(key, (1, 2, 3, 4))
    data_dir = write_tables(
        tmp_path,
        logins=[
            (0, at(), None, logs_in_early),
            *(
                (20 + n, at(), None, o)
                for n, o in enumerate((completes_funnel, posts_early, deletes_early))
            ),
        ],
        change_log=[
            register(1),
            register(2, days=7, microseconds=-1),
            register(3, days=7),
            register(4, days=7),
            create(10, posts_early),
            create(11, deletes_early),
            delete(30, deletes_early, 2),
            create(31, deletes_early),
            create(32, completes_funnel),
            create(33, posts_early, "free"),
            create(34, logs_in_early),
            delete(35, completes_funnel, 4, days=-99),
            delete(36, deletes_early, 1),
        ],
    )
    expected = [(march_date(4), 2, 2, 1, 1), (march_date(11), 2, 1, 1, 0)]
    assert_result_equals(
        JOBS["onboarding_funnel"](spark, data_dir), "date" + " bigint" * 4, expected
    )


def test_backlog_and_history_handle_delete_timestamped_before_create(spark, tmp_path):
    log = [
        create(1, "a", "-2.50", days=3),
        delete(2, "b", 8, days=3),
        delete(3, "a", 8, days=1, microseconds=-1),
        delete(4, "a", 8, days=1),
        register(5, days=1),
    ]
    data_dir = write_tables(
        tmp_path, incidents=[incident(7, 10, "orphan")], change_log=log + log
    )
    assert_result_equals(
        JOBS["daily_backlog"](spark, data_dir),
        f"date bigint bigint bigint bigint bigint {TOTAL_TYPE}",
        [
            (march_date(4), 0, 0, 1, 0, 0, Decimal("12.50")),
            (march_date(5), 1, 0, 0, 1, 0, Decimal("12.50")),
            (march_date(6), 0, 0, 0, 0, 0, Decimal("12.50")),
            (march_date(7), 0, 1, 0, 1, 1, Decimal(10)),
        ],
    )
    deletion_fields = (3, at(days=1, microseconds=-1), -172_800_001)
    assert_result_equals(
        JOBS["incident_history"](spark, data_dir),
        "bigint string decimal(18,2) bigint timestamp bigint timestamp bigint",
        [
            (7, "orphan", 10, *[None] * 5),
            (8, "a", Decimal("-2.5"), 1, at(days=3), *deletion_fields),
        ],
    )


def test_retry_must_follow_within_one_day_with_same_title(spark, tmp_path):
    submissions = [
        (1, at(), "a", case("1", "sent before")),
        *(
            (2 + n, at(), "a", case("x", t))
            for n, t in enumerate(["sent before", "day", "late"])
        ),
        (5, at(), "a", case(None, "day")),
        (6, at(), "a", case("1", None)),
        (7, at(), "unknown", case("x")),
        (8, at(microseconds=-1), "a", case("1", "day")),
        (9, at(days=1), "a", case("1", "day")),
        (10, at(), "a", case("1", "day")),
        (11, at(days=1, microseconds=1), "a", case("1", "late")),
        (12, at(), "a", case("1", "Late")),
    ]
    data_dir = write_tables(tmp_path, ongs=[ong("a")], incident_submissions=submissions)
    assert_result_equals(
        JOBS["lost_submissions"](spark, data_dir),
        "bigint string string string string bigint boolean",
        [
            (2, "bad_value", "a", "a@x.example", "sent before", None, True),
            (3, "bad_value", "a", "a@x.example", "day", 9, False),
            (4, "bad_value", "a", "a@x.example", "late", None, True),
            (5, "missing_field", "a", "a@x.example", "day", 9, False),
        ],
    )


def test_only_first_login_within_one_hour_of_listing_is_flagged_as_exposed(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ongs=list(map(ong, "abcd")),
        read_requests=[
            *((seq, at(), "phone", "ongs", None, None) for seq in (1, 2)),
            (3, at(minutes=5), "phone", "incidents", None, None),
        ],
        logins=[
            (10, at(), "phone", "a"),
            (11, at(hours=1), "phone", "b"),
            (12, at(hours=1, microseconds=1), "phone", "c"),
            (13, at(minutes=1), "phone", "d"),
            (14, at(microseconds=-1), "phone", "d"),
            (15, at(), "phone", "A"),
            (16, at(), "other", "c"),
        ],
    )
    expected = [(10, "phone", "a", 2, 0), (11, "phone", "b", 2, 3_600_000)]
    assert_result_equals(
        JOBS["exposed_id_logins"](spark, data_dir),
        "bigint string string bigint bigint",
        expected,
    )


def test_undo_hijacked_writes_restores_incidents_as_of_login(spark, tmp_path, out):
    before_login = [delete(1, "a", 1), create(2, "a", "4")]
    after_login = [
        delete(11, "a", 4),
        delete(12, "a", 2),
        create(13, "a", "5"),
        create(14, "a", "6"),
    ]
    data_dir = write_tables(
        tmp_path,
        ongs=list(map(ong, "ab")),
        incidents=[incident(1, 1, "a"), incident(2, 2, "a"), incident(3, 3, "b")],
        read_requests=[(9, at(days=1), "thief", "ongs", None, None)],
        logins=[(10, at(days=1), "thief", "a")],
        change_log=[
            *before_login,
            *after_login,
            delete(15, "a", 6),
            delete(16, "b", 3),
            create(17, "b", "7"),
        ],
    )
    assert_result_equals(
        JOBS["undo_hijacked_writes"](spark, data_dir, out),
        "bigint string string string decimal(18,2) string bigint bigint",
        [
            (2, "restored", "t", "d", 2, "a", 10, 12),
            (4, "restored", "t", "d", 4, "a", 10, 11),
            (5, "removed", "t", "d", 5, "a", 10, 13),
        ],
    )
    version = Output(spark, out).latest()
    expected_incidents = [incident(2, 2, "a"), incident(4, 4, "a"), incident(7, 7, "b")]
    assert to_multiset(version.read("incidents")) == to_multiset(expected_incidents)
    assert collect_rows(version.read("quarantine")) == [incident(5, 5, "a")]
    assert collect_rows(version.read("incident_counter")) == [(7,)]


def test_retention_includes_every_week_through_last_login(spark, tmp_path):
    events = [(at(), "a"), (at(days=7, microseconds=-1), "b"), (at(days=7), "c")]
    events += [(at(days=14), "a"), (at(days=15), "a"), (at(days=99), "unknown")]
    logins = [(seq, time, None, login) for seq, (time, login) in enumerate(events)]
    assert_result_equals(
        JOBS["owner_retention"](
            spark, write_tables(tmp_path, ongs=map(ong, "abc"), logins=logins)
        ),
        "date int bigint bigint double",
        [
            (march_date(4), 0, 2, 2, 1.0),
            (march_date(4), 1, 2, 0, 0.0),
            (march_date(4), 2, 2, 1, 0.5),
            (march_date(11), 0, 1, 1, 1.0),
            (march_date(11), 1, 1, 0, 0.0),
        ],
    )


def test_request_is_late_when_delay_exceeds_one_minute(spark, tmp_path):
    times = [at(), at(seconds=-60), at(seconds=-60, microseconds=-999)]
    times += [at(seconds=5), at(seconds=4)]
    logins = [(seq, time, None, None) for seq, time in enumerate(times)]
    data_dir = write_tables(
        tmp_path, logins=logins + logins[2:3], change_log=[create(9, "a", days=-1)]
    )
    assert_result_equals(
        JOBS["log_delivery_audit"](spark, data_dir),
        "string date bigint bigint bigint bigint",
        [
            ("logins", march_date(3), 3, 2, 1, 60_000),
            ("logins", march_date(4), 3, 3, 0, 1000),
            ("change_log", march_date(3), 1, 1, 0, 0),
        ],
    )


def test_outlier_threshold_is_factor_of_fifty_from_lower_median(spark, tmp_path):
    values_by_owner = {
        "six": ["1.99", "2", "100", "101", "5000", "5000.01", "0"],
        "four": ["1", "1", "1", "9999", "-1"],
    }
    rows = [
        (value, owner) for owner in values_by_owner for value in values_by_owner[owner]
    ]
    data_dir = write_tables(
        tmp_path, incidents=[incident(n, *row) for n, row in enumerate(rows)]
    )
    assert_result_equals(
        JOBS["amount_outliers"](spark, data_dir),
        "bigint string decimal(18,2) decimal(18,2) string",
        [
            (0, "six", Decimal("1.99"), 100, "too_low"),
            (5, "six", Decimal("5000.01"), 100, "too_high"),
            (6, "six", 0, 100, "not_positive"),
            (11, "four", -1, None, "not_positive"),
        ],
    )


def test_locations_are_grouped_by_normalised_city_and_state(spark, tmp_path):
    ongs = [
        ong("a", "Belém", "PA"),
        ong("b", " BELE\u0301M ", "pa "),
        ong("c", "Belém", "PB"),
    ]
    ongs.append(ong("d"))
    incidents = list(map(incident, range(4), (10, -3, 5, 9), "aadA"))
    assert_result_equals(
        JOBS["need_by_location"](
            spark, write_tables(tmp_path, ongs=ongs, incidents=incidents)
        ),
        f"string string string bigint bigint bigint {TOTAL_TYPE}",
        [
            ("city", "PA", "belem", 2, 1, 2, 7),
            ("city", "PB", "belem", 1, 0, 0, 0),
            ("city", "", "", 1, 1, 1, 5),
            ("state", "PA", "", 2, 1, 2, 7),
            ("state", "PB", "", 1, 0, 0, 0),
            ("state", "", "", 1, 1, 1, 5),
            ("all", "", "", 4, 2, 3, 12),
        ],
    )


def test_delete_sweep_requires_five_consecutive_ids_from_one_caller(spark, tmp_path):
    targets = [("a", n) for n in (2, 0, -2, 1, -1, 1, 4, 5, 6, 7)] + [
        ("b", 3),
        ("a", None),
    ]
    targets += [(None, n) for n in range(9)]
    requests = [(seq, at(seconds=seq), *row) for seq, row in enumerate(targets)]
    assert_result_equals(
        JOBS["delete_sweeps"](spark, write_tables(tmp_path, delete_requests=requests)),
        "string bigint bigint bigint timestamp timestamp",
        [("a", -2, 2, 5, at(), at(seconds=5))],
    )


def test_crawler_requires_twelve_active_hours_in_one_day(spark, tmp_path):
    hours = {
        "crawler": [*range(12, 24), 24],
        "overnight": range(13, 35),
        None: range(24),
    }
    requests = [
        (at(hours=hour), device, str(hour))
        for device in hours
        for hour in hours[device]
    ]
    reads = [
        (seq, *row, "incidents", None, page)
        for seq, (*row, page) in enumerate(requests)
    ]
    assert_result_equals(
        JOBS["find_crawlers"](
            spark, write_tables(tmp_path, read_requests=reads + reads)
        ),
        "string bigint bigint bigint bigint",
        [("crawler", 13, 2, 1, 24)],
    )


def test_id_gaps_are_detected_from_one_through_counter(spark, tmp_path):
    incidents = [incident(incident_id, 1, "a") for incident_id in (-4, 0, 3, 4, 6)]
    data_dir = write_tables(tmp_path, incidents=incidents, incident_counter=[(10,)])
    expected = [(1, 2, 2), (5, 5, 1), (7, 10, 4)]
    assert_result_equals(
        JOBS["incident_id_gaps"](spark, data_dir), "bigint bigint bigint", expected
    )
