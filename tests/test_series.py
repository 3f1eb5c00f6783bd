"""Tests for the meter time series operators, using parameters that the built-in queries do not cover."""

import random
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from meterledger.operators import continuity, usage
from meterledger.operators.series import get_daily_values_by_meter
from tests.helpers import INF, NAN, to_multiset, day, create_properties_df, readings_of

ONE_DAY = timedelta(days=1)


def heat(code, recorded_date, value=1.0):
    return (code, "L", recorded_date, "Heat", value)


@pytest.fixture(scope="module")
def histories():
    """Generate synthetic meter histories, from dense to sparse, that span the Unix epoch."""
    rng = random.Random(9)
    dates = [date(1969, 6, 1) + timedelta(days=offset) for offset in range(500)]
    return {
        str(density): {
            dt: float(rng.random() < 0.2) for dt in dates if rng.random() < density
        }
        for density in (1, 0.97, 0.5, 0.02)
    }


@pytest.fixture(scope="module")
def readings(spark, histories):
    rows = [
        heat(code, *entry)
        for code, values in histories.items()
        for entry in values.items()
    ]
    provisional_rows = [
        (*row[:4], value) for row in rows[::7] for value in (-1.0, NAN, INF, None)
    ]
    return readings_of(
        spark,
        rows + rows[::3] + provisional_rows + [heat("1", None), heat(None, day(1))],
    )


def test_keeps_max_finite_value_per_day(readings, histories):
    expected = [
        heat(code, *entry)
        for code, values in histories.items()
        for entry in values.items()
    ]
    assert to_multiset(get_daily_values_by_meter(readings)) == to_multiset(expected)


def test_finds_gaps_across_block_boundaries(readings, histories):
    expected = [
        (
            code,
            "L",
            "Heat",
            prev_date + ONE_DAY,
            next_date - ONE_DAY,
            (next_date - prev_date).days - 1,
        )
        for code, values in histories.items()
        for prev_date, next_date in pairwise(values)
        if next_date - prev_date > ONE_DAY
    ]
    assert to_multiset(continuity.find_meter_gaps(readings)) == to_multiset(expected)


@pytest.mark.parametrize("min_days", [1, 2, 9])
def test_finds_flatline_runs_of_at_least_min_days(readings, histories, min_days):
    expected = []
    for code, values in histories.items():
        runs = groupby(
            enumerate(values),
            lambda item: (item[1] - item[0] * ONE_DAY, values[item[1]]),
        )
        for (_, value), run in runs:
            dates = [dt for _, dt in run]
            if len(dates) >= min_days:
                expected.append(
                    (code, "L", "Heat", dates[0], dates[-1], len(dates), value)
                )
    assert to_multiset(
        continuity.find_flatline_runs(readings, min_days)
    ) == to_multiset(expected)


def test_interpolates_only_short_gaps(spark):
    rows = [heat("A", day(1), 0.0), heat("A", day(4), 3.0), heat("A", day(8), 5.0)]
    interpolated_rows = [
        (*heat("A", day(2), 1.0), True),
        (*heat("A", day(3), 2.0), True),
    ]
    result_df = continuity.interpolate_gaps(readings_of(spark, rows), max_gap_days=2)
    assert to_multiset(result_df) == to_multiset(
        [(*row, False) for row in rows] + interpolated_rows
    )


def test_backfill_requests_cover_only_missing_days(spark):
    properties_df = create_properties_df(
        spark, [("A", "L", None), ("A", "M", None), ("B", "L", None), ("", "L", None)]
    )
    stored = [
        heat("A", day(1)),
        ("A", None, day(7), "Heat", 0.0),
        heat("A", day(3), NAN),
    ]
    stored += [heat("unlisted", day(2)), heat("unlisted", day(5)), heat("B", day(9))]
    requests_df = continuity.build_backfill_requests(
        properties_df, readings_of(spark, stored), day(1), day(8), ["Heat"], 4
    )
    ranges = {"A": [(2, 5), (6, 6), (8, 8)], "B": [(1, 4), (5, 8)]}
    assert to_multiset(requests_df) == to_multiset(
        [(c, "Heat", day(a), day(b)) for c in ranges for a, b in ranges[c]]
    )


def test_year_over_year_excludes_leap_days_and_non_consecutive_years(spark):
    values = {date(2021, 2, 28): 7.0, date(2023, 2, 28): 2.0, date(2023, 3, 1): 9.0}
    values |= {date(2024, 2, 28): 3.0, date(2024, 2, 29): 50.0, date(2024, 3, 2): 1.0}
    yoy_df = usage.compute_year_over_year(
        readings_of(spark, [heat("A", *entry) for entry in values.items()])
    )
    assert to_multiset(yoy_df) == to_multiset(
        [("A", "L", "Heat", date(2024, 2, 1), 1, 3.0, 2.0, 1.5)]
    )


def test_equal_totals_tie_exactly_and_are_ordered_by_code(spark):
    rows = [
        heat("C", day(1), 0.1),
        heat("C", day(2), 0.2),
        heat("B", day(1), 0.295),
        heat("D", day(1), 0.3),
    ]
    top_df = usage.rank_top_consumers(readings_of(spark, rows), count=2)
    assert to_multiset(top_df.select("place", "property_code", "total")) == to_multiset(
        [(1, "B", 0.3), (2, "C", 0.3)]
    )
