import math
from collections import Counter
from datetime import timedelta

import pytest

from meterledger.operators.continuity import daily_completeness
from meterledger.operators.requests import FetchRun
from tests.helpers import NAN, to_multiset, day, readings_of
from tests.odd_snapshot import generate_edge_case_tables


def compute_expected_outages(rows: list[tuple], run: FetchRun) -> list[tuple]:
    reported = {
        row[:4]
        for row in rows
        if None not in row and math.isfinite(row[4]) and row[3] in run.energy_types
    }
    offsets = [timedelta(days=n + 1) for n in range(run.lookback_days)]
    expected = {
        (code, location, dt + offset, energy_type)
        for code, location, dt, energy_type in reported
        for offset in offsets
    }
    expected_counts, missing_counts = (
        Counter((energy_type, dt) for _, _, dt, energy_type in meter_days)
        for meter_days in (expected, expected - reported)
    )
    return [
        (*key, n, missing_counts[key], missing_counts[key] > n / 2)
        for key, n in expected_counts.items()
        if key[1] <= run.run_date
    ]


@pytest.mark.parametrize(
    "run",
    [
        FetchRun(day(31)),
        FetchRun(day(10), 1, ["Water", "Heat"]),
        FetchRun(day(200), 100),
        FetchRun(day(9), 0),
    ],
)
def test_daily_completeness_matches_brute_force(spark, run):
    rows = generate_edge_case_tables()["stored_readings"]
    assert to_multiset(
        daily_completeness(readings_of(spark, rows), run)
    ) == to_multiset(compute_expected_outages(rows, run))


def test_flags_empty_day_as_outage_but_not_half_missing_day(spark):
    rows = [("A", "L", day(n), "Heat", 0.0) for n in (1, 1, 2, 4)]
    rows += [("B", "L", day(1), "Heat", -1.0), ("B", "L", day(2), "Heat", NAN)]
    expected = [(2, 2, 1, False), (3, 2, 2, True), (4, 1, 0, False), (5, 1, 1, True)]
    completeness_df = daily_completeness(readings_of(spark, rows), FetchRun(day(5), 2))
    assert to_multiset(completeness_df) == to_multiset(
        [("Heat", day(n), *counts) for n, *counts in expected]
    )
