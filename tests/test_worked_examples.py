"""Small boundary cases for each rule, with hand-computed results. The malformed response bodies are synthetic."""

import json
from datetime import date

import pytest

from meterledger.queries import properties, quality, service, usage
from tests.helpers import NAN, at, to_multiset, day, record, make_response
from tests.odd_snapshot import write_snapshot


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: to_multiset(
        query(spark, write_snapshot(tmp_path, tables))
    )


def heat(day_number, value, code="A", location="L", energy_type="Heat"):
    return (code, location, day(day_number), energy_type, float(value))


def body(*day_numbers):
    fields = {"locationName": "L", "reportingGroup": "Heat", "value": 1}
    return json.dumps(
        [fields | {"timestamp": str(day(number))} for number in day_numbers]
    )


def test_spike_requires_fourteen_prior_days_and_more_than_four_times_lower_median(
    result,
):
    def make_meter_history(code, baseline_days, last_value):
        return [heat(n, 1 if n % 2 else 2, code) for n in baseline_days] + [
            heat(29, last_value, code)
        ]

    stored = make_meter_history("spike", range(1, 15), 4.01) + make_meter_history(
        "exactly four", range(1, 15), 4
    )
    stored += make_meter_history("one day too early", range(0, 14), 99)
    assert result(usage.usage_spikes, stored_readings=stored) == to_multiset(
        [(*heat(29, 4.01, "spike"), 1.0)]
    )


def test_rolling_window_spans_fourteen_calendar_days(result):
    stored = [heat(1, 1), heat(1, 0.5), heat(14, 2), heat(15, 4), heat(15, NAN)]
    assert result(usage.rolling_fortnight_use, stored_readings=stored) == to_multiset(
        [
            (*heat(1, 1), 1, 1.0, 1.0),
            (*heat(14, 2), 2, 3.0, 1.5),
            (*heat(15, 4), 2, 6.0, 3.0),
        ]
    )


def test_weekday_profile_is_normalized_by_overall_daily_mean(result):
    monday, sunday = 4, 3
    stored = [
        heat(monday, 1),
        heat(monday + 7, 3),
        heat(sunday, 8),
        heat(monday, 0, "idle"),
    ]
    assert result(usage.weekday_profile, stored_readings=stored) == to_multiset(
        [
            ("A", "L", "Heat", 1, 2, 2.0, 0.5),
            ("A", "L", "Heat", 7, 1, 8.0, 2.0),
            ("idle", "L", "Heat", 1, 1, 0.0, None),
        ]
    )


def test_base_load_of_eleven_days_is_second_lowest_value(result):
    stored = [
        heat(n, value) for n, value in enumerate([1, 2, 8, 8, 3, 3, 3, 4, 4, 4, 4], 1)
    ] + [heat(-70, -1)]
    assert result(usage.peak_and_base_load, stored_readings=stored) == to_multiset(
        [
            ("A", "L", "Heat", 2024, 11, 8.0, day(3), 2.0, 0.5),
            ("A", "L", "Heat", 2023, 1, -1.0, day(-70), -1.0, None),
        ]
    )


def test_portfolio_rollup_deduplicates_locations_across_codes(result):
    stored = [heat(1, 2), heat(1, 5, "B"), heat(0, 1), heat(0, 3, location="M")]
    assert result(usage.portfolio_rollup, stored_readings=stored) == to_multiset(
        [
            ("Heat", "month", 2024, 3, 5.0, 1, 1),
            ("Heat", "month", 2024, 2, 4.0, 2, 2),
            ("Heat", "year", 2024, None, 9.0, 3, 2),
            ("Heat", "all", None, None, 9.0, 3, 2),
        ]
    )


def test_wide_table_sums_non_null_values_and_matches_energy_type_exactly(result):
    stored = [
        heat(1, 1),
        heat(1, 2),
        heat(1, 4, energy_type="Electricity"),
        heat(2, 3),
        heat(3, 9, energy_type="heat"),
    ]
    assert result(usage.daily_energy_wide, stored_readings=stored) == to_multiset(
        [("A", "L", day(1), 4.0, 2.0, 6.0), ("A", "L", day(2), None, 3.0, 3.0)]
    )


def test_leap_year_february_is_complete_with_twenty_nine_days(result):
    stored = [heat(n, 1) for n in range(-28, 1)] + [heat(1, -2), heat(1, 7, "unlisted")]
    property_rows = [("A", "L", "b"), ("A", "L", "B"), ("A", "L", None)]
    assert result(
        usage.monthly_property_totals,
        stored_readings=stored,
        stored_properties=property_rows,
    ) == to_multiset(
        [
            ("A", "L", "Heat", date(2024, 2, 1), "B", 29, 29.0, True),
            ("A", "L", "Heat", day(1), "B", 1, -2.0, False),
        ]
    )


def test_meter_is_fresh_from_first_day_of_lookback_window(result):
    stored = [
        heat(17, 1),
        heat(17, 2),
        heat(16, 3, energy_type="Electricity"),
        heat(32, 4, energy_type="Electricity"),
    ]
    property_rows = [("A", "L", None), ("A", "L", "again"), (None, "L", None)]
    assert result(
        quality.meter_freshness, stored_readings=stored, stored_properties=property_rows
    ) == to_multiset(
        [
            ("A", "L", "Heat", day(17), 2.0, "fresh"),
            ("A", "L", "Electricity", day(16), 3.0, "stale"),
        ]
        + [
            (None, "L", energy_type, None, None, "never")
            for energy_type in ("Heat", "Electricity")
        ]
    )


def test_only_equal_non_zero_values_are_flagged_as_double_counted(result):
    values = {1: [5, 5, 5, 1, 1], 2: [0, 0], 3: [1, 2]}
    stored = [
        heat(n, value, code) for n in values for code, value in zip("ABCDE", values[n])
    ]
    assert result(
        quality.double_counted_locations, stored_readings=stored
    ) == to_multiset([("L", "Heat", 1, 5, 11.0)])


def test_exact_duplicates_are_not_restatements(result):
    stored = [
        heat(1, 1),
        heat(1, 1),
        heat(1, NAN),
        heat(2, 1),
        heat(2, 1),
        heat(2, 1.0000001),
    ]
    assert result(quality.restated_readings, stored_readings=stored) == to_multiset(
        [("A", "L", day(2), "Heat", 2, 3, 1.0, 1.0000001)]
    )


def test_reconciliation_accepts_any_stored_value_matching_latest_fetch(result):
    fetches = [
        (11, 25, 9.0),
        (11, 26, 2.675),
        (12, 25, 1.0),
        (13, 25, 1.0),
        (10, 25, 1.0),
        (25, 25, 1.0),
    ]
    records = [
        record(n, at(run_day), str(day(reading_day)), value)
        for n, (reading_day, run_day, value) in enumerate(fetches)
    ]
    stored = [heat(11, 2.68), heat(11, 50), heat(12, 2), heat(12, 3), heat(24, 4)]
    assert result(
        quality.reconcile_store_with_service,
        api_records=records,
        stored_readings=stored,
    ) == to_multiset(
        [
            ("A", "L", day(12), "Heat", "differs", 1.0, 3.0),
            ("A", "L", day(13), "Heat", "missing_in_store", 1.0, None),
            ("A", "L", day(24), "Heat", "missing_at_service", None, 4.0),
        ]
    )


def test_reading_counts_as_new_only_in_first_run_that_fetches_it(result):
    def make_run_response(response_id, end_day, status, response_body):
        return (
            response_id,
            "A",
            "Heat",
            day(end_day - 14),
            day(end_day),
            at(end_day),
            status,
            response_body,
            None,
        )

    responses = [
        make_run_response(1, 27, 200, body(20, 21, 21)),
        make_run_response(2, 29, 200, body(21, 22)),
        make_run_response(3, 31, 206, body(23)),
    ]
    assert result(
        service.load_run_summary, api_responses=responses, stored_readings=[heat(20, 1)]
    ) == to_multiset(
        [(day(27), 1, 3, 2, 1), (day(29), 1, 2, 2, 1), (day(31), 1, 0, 0, 0)]
    )


def test_arrival_delay_counts_only_observed_arrivals(result):
    fetches = [(24, 25), (25, 25), (25, 28), (26, 28), (27, 29), (28, 30), (31, 30)]
    records = [
        record(n, at(run_day, 23), str(day(reading_day)), 1.0)
        for n, (reading_day, run_day) in enumerate(fetches)
    ]
    delays = result(service.reading_arrival_delay, api_records=records)
    assert delays == to_multiset([("Heat", 0, 1, 0.25), ("Heat", 2, 3, 1.0)])


def test_most_common_unit_ignores_case_and_duplicates_and_breaks_ties_by_name(result):
    units = [(1, "kWh"), (2, "KWH"), (3, "MWh"), (3, "MWh"), (4, "mwh"), (5, None)]
    records = [record(n, at(25), "2024-03-20", 1.0, unit=unit) for n, unit in units]
    assert result(service.unusual_unit_meters, api_records=records) == to_multiset(
        [("A", "L", "Heat", "mwh", "kwh", 2)]
    )


def test_units_are_converted_before_rounding(result):
    records = [
        record(1, at(25), "2024-03-20", 0.01234, unit=" MWh"),
        record(2, at(25), "2024-03-20", 5.0, unit="cal"),
    ]
    assert result(service.convert_reading_units, api_records=records) == to_multiset(
        [(1, True, *heat(20, 12.34)), (2, False, *heat(20, 5))]
    )


def test_property_list_changes_compare_min_names_and_untrimmed_codes(result):
    old_rows = [
        ("A", "L", "Hall"),
        ("A", "L", "Zoo"),
        ("B", "L", None),
        ("C", None, "Gone"),
    ]
    new_rows = [("A ja B, B", "L", "Hall"), ("", "L", "No code")]
    assert result(
        properties.property_list_changes,
        stored_properties=old_rows,
        raw_properties=new_rows,
    ) == to_multiset(
        [
            ("B", "L", "renamed", None, "Hall"),
            (" B", "L", "added", None, "Hall"),
            ("C", None, "removed", "Gone", None),
        ]
    )


def test_not_found_and_empty_array_responses_are_not_retried(result):
    responses = [
        make_response(1, 404, None, "unknown"),
        make_response(2, 200, "[]", "empty"),
        make_response(3, 500, None, "empty"),
    ]
    responses += [
        make_response(5, None, None, error="timeout"),
        make_response(4, 200, "[{"),
    ]
    responses += [make_response(6, 206, "[]", fetched_at=at(30))]
    assert result(
        service.retry_failed_requests, api_responses=responses
    ) == to_multiset([("A", "Heat", day(17), day(31), 3, at(31), None, "timeout")])


def test_retries_and_pagination_increase_only_call_count(result):
    responses = [
        make_response(1, 200, body(20)),
        make_response(2, 200, body(21)),
        make_response(3, 200, "[]", "B"),
    ]
    assert result(service.energy_type_coverage, api_responses=responses) == to_multiset(
        [(day(31), "Heat", 3, 2, 1, 0.5)]
    )
