import re

import pytest
from meterledger.queries import reports as report_queries
from tests.helpers import day, readings_of

LISTED_PROPERTIES = [("A", "L", "Hall")] * 2 + [
    ("A", "M", "Annex"),
    ("B", None, "Nowhere"),
    (None, "L", None),
]
STORED_READINGS = [
    ("A", "L", day(2), "Heat", 1.0),
    ("A", "L", day(2), "Electricity", 2.0),
    ("A", "L", None, "heat", None),
    ("A", "Other", day(1), "Heat", 3.0),
    ("B", None, day(1), "Heat", 4.0),
    (None, "L", day(1), "Heat", 5.0),
]


@pytest.mark.parametrize(
    "query",
    [
        report_queries.property_energy_report,
        report_queries.heat_series,
        report_queries.electricity_series,
        report_queries.first_five_report,
        report_queries.matched_property_report,
    ],
)
def test_rows_are_sorted_by_date_with_nulls_first(spark, snapshot_dir, query):
    dates = query(spark, snapshot_dir).toArrow()["recorded_date"].to_pylist()
    assert dates and dates == [None] * dates.count(None) + sorted(filter(None, dates))


def test_report_filters_are_pushed_down(spark, snapshot_dir, capsys):
    report_df = report_queries.property_energy_report(spark, snapshot_dir)
    report_df.where("energy_type = 'Heat' AND recorded_date >= '2024-03-01'").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    (pushed_filters,) = [
        line for line in re.findall("PushedFilters: .*", plan) if "energy_type" in line
    ]
    assert (
        "EqualTo(energy_type,Heat)" in pushed_filters
        and "GreaterThanOrEqual(recorded_date" in pushed_filters
    )
    assert "LeftAnti" not in plan


def test_report_scans_readings_once(spark, snapshot_dir):
    report_df = report_queries.property_energy_report(spark, snapshot_dir)
    report_df.collect()
    final_plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        "ReusedExchange" in final_plan
        and len(re.findall(r"FileScan parquet \[[^]]*recorded_date", final_plan)) == 1
    )
    assert len(re.findall("FileScan parquet", final_plan)) == 3
