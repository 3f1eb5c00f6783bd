"""Tests for filtering unbucketed readings by property code range."""

import pytest
from pyspark.sql import functions as F

from meterledger.plans import maintenance
from meterledger.schemas import PROPERTY_KEY
from meterledger.sources import reading_table, tables
from meterledger.sources.code_ranges import CodeRanges
from meterledger.sources.days import Days
from tests.helpers import (
    to_multiset,
    day,
    create_properties_df,
    readings_of,
    sum_node_rows,
    settings,
    collect_plan_metrics,
)

EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "A",
    "A ",
    "a",
    "O'Neil",
    "\\",
    "${x}",
    "\0",
    "Ä",
    "￿",
    "😀",
    "x" * 5_000,
]
ROWS, CODES = 60_000, 20_000
SMALL_PAGES = {"parquet.page.row.count.limit": "200"}


def selection(spark, codes):
    return create_properties_df(spark, [(code, "L", None) for code in codes])


def three_day_readings(spark):
    """Return one reading per property code per day, not sorted by code."""
    return spark.range(ROWS, numPartitions=1).selectExpr(
        f"string(id * 7919 % {CODES}) AS property_code",
        "'L' AS location_name",
        f"date_add(DATE '2024-03-01', int(id div {CODES})) AS recorded_date",
        "'Heat' AS energy_type",
        "double(id) AS reading_value",
    )


@pytest.fixture
def scanned(monkeypatch):
    """Record the number of rows each lookup scans from files."""
    scan_counts = []
    original_materialize = reading_table.materialize

    def materialize_with_metrics(df, label):
        scan_counts.append(
            sum_node_rows(collect_plan_metrics(df), "scan", "reading_value")
        )
        return original_materialize(df, label)

    monkeypatch.setattr(reading_table, "materialize", materialize_with_metrics)
    return scan_counts


@pytest.mark.parametrize("origin", ["appended", "rewritten", "adopted"])
def test_five_property_lookup_scans_under_ten_percent_without_buckets(
    spark, tmp_path, scanned, origin
):
    table = tables.reading_table(spark, str(tmp_path / "table"))
    readings_df = three_day_readings(spark)
    with settings(spark, SMALL_PAGES):
        if origin == "adopted":
            readings_df.sortWithinPartitions("property_code").write.parquet(
                str(tmp_path / "history")
            )
            table.adopt(str(tmp_path / "history"))
        else:
            table.append(readings_df)
        if origin == "rewritten":
            maintenance.compact(table, Days(((day(1), day(3)),)))
    selected_df = selection(spark, ["10", "13579", "19999", "4242", "987"])
    assert to_multiset(table.read_for(selected_df)) == to_multiset(
        table.conform(readings_df.join(selected_df, PROPERTY_KEY, "left_semi"))
    )
    assert 15 <= scanned[0] < ROWS / 10


@pytest.mark.parametrize(
    "chosen", [EDGE_CASE_CODES[::2], EDGE_CASE_CODES[1::2], [None], []]
)
def test_small_selection_matches_edge_case_codes_exactly(spark, tmp_path, chosen):
    table = tables.reading_table(spark, str(tmp_path))
    with settings(spark, SMALL_PAGES):
        table.append(
            readings_of(
                spark,
                [(code, "L", day(1), "Heat", 1.0) for code in EDGE_CASE_CODES] * 300,
            ).coalesce(1)
        )
    matched_df = table.read().where(
        CodeRanges.of(selection(spark, chosen * 2)).condition()
    )
    assert dict(matched_df.groupBy("property_code").count().collect()) == dict.fromkeys(
        chosen, 300
    )


def test_large_selection_caps_range_count_and_covers_all_codes(spark):
    readings_df = three_day_readings(spark)
    selected_df = readings_df.where("property_code LIKE '7%3'")
    ranges = CodeRanges.of(selected_df, most_ranges=5)
    assert len(ranges.spans) == 5 and not ranges.uncoded
    assert selected_df.where(ranges.condition()).count() == selected_df.count()
    assert readings_df.where(
        ranges.condition() & ~F.col("property_code").startswith("7")
    ).isEmpty()
