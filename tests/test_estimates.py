"""Tests comparing sketch estimates with exact results at cardinalities above sketch capacity."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from amparo.plans.estimates.sketches import (
    approx_active_devices,
    approx_amount_quantiles,
    approx_heavy_callers,
    estimate_audience_between,
)
from amparo.sources.outputs import Output
from tests.support.awkward import HOT_KEY
from tests.support.tables import at, collect_rows, write_tables


def test_distinct_device_estimates_are_within_five_percent(
    spark, awkward, tmp_path, out
):
    rng = Random(2)
    reads = awkward["read_requests"] + [
        (
            seq,
            at(days=seq % 9),
            f"device{rng.randrange(90_000)}",
            "incidents",
            None,
            None,
        )
        for seq in range(150_000)
    ]
    devices = defaultdict(set)
    for _, time, device, route, *_ in reads:
        if None not in (device, route):
            devices[route, time.date()].add(device)

    def expected_count(route, end_date, window_days):
        daily_devices = [
            devices.get((route, end_date - timedelta(offset)), ())
            for offset in range(window_days)
        ]
        return pytest.approx(len(set().union(*daily_devices)), rel=0.05)

    result = collect_rows(
        approx_active_devices(spark, write_tables(tmp_path, read_requests=reads), out)
    )
    assert sorted(result) == [
        (*key, expected_count(*key, 1), expected_count(*key, 7))
        for key in sorted(devices)
    ]
    audiences_df = Output(spark, out).latest().read("daily_audiences")
    range_estimates = dict(
        collect_rows(
            estimate_audience_between(
                audiences_df, at(days=2).date(), at(days=4).date()
            )
        )
    )
    assert range_estimates["incidents"] == expected_count(
        "incidents", at(days=4).date(), 3
    )


def test_quantiles_are_input_values_within_rank_tolerance(
    large_spark, awkward, tmp_path
):
    rng = Random(3)
    incidents = awkward["incidents"] + [
        (incident_id, "", "", Decimal(rng.randrange(-(10**17), 10**18)) / 100, HOT_KEY)
        for incident_id in range(1000, 150_000)
    ]
    state_by_owner = {row[0]: row[-1].strip(" ").upper() for row in awkward["ongs"]}
    values_by_state = defaultdict(list)
    for *_, value, owner in incidents:
        if owner in state_by_owner:
            values_by_state[state_by_owner[owner]].append(value)
    data_dir = write_tables(tmp_path, ongs=awkward["ongs"], incidents=incidents)
    result = collect_rows(approx_amount_quantiles(large_spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (s, len(v)) for s, v in values_by_state.items()
    )
    for state, n, *estimates in result:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((q - 0.002) * n))
            max_rank = math.ceil((q + 0.002) * n)
            assert estimate in sorted(values_by_state[state])[min_rank - 1 : max_rank]


def test_heavy_callers_are_detected_in_long_tail_distribution(spark, awkward, tmp_path):
    callers = [f"once{n}" for n in range(200_000)] + [""] * 90_000
    callers += [f"busy{n}" for n in range(100, 400, 10) for _ in range(n)]
    Random(4).shuffle(callers)
    reads = [
        (seq, at(), None, None, caller, None) for seq, caller in enumerate(callers)
    ]
    counts = Counter(
        callers + [row[3] for row in awkward["change_log"] if row[3] is not None]
    )
    total = counts.total()
    data_dir = write_tables(
        tmp_path, read_requests=reads, change_log=awkward["change_log"]
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    result = collect_rows(approx_heavy_callers(small_partition_session, data_dir))
    assert {row[0] for row in result} >= {
        c for c, n in counts.items() if n >= 0.001 * total
    }
    for caller, n_estimated, n_total in result:
        assert counts[caller] >= 0.0005 * total
        assert abs(n_estimated - counts[caller]) <= 0.0005 * total
        assert n_total == total
