"""Tests that loads and compactions avoid shuffling rows that are already bucketed."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from meterledger.plans import maintenance
from meterledger.sources import tables
from meterledger.sources.buckets import History, Layout
from meterledger.sources.days import Days
from tests.helpers import (
    NAN,
    to_multiset,
    day,
    readings_of,
    sum_node_rows,
    collect_plan_metrics,
)
from tests.odd_snapshot import generate_edge_case_tables

EDGE_CASE_READINGS = generate_edge_case_tables()["stored_readings"]
STORED, BUCKETS = 40_000, 8


def create_distinct_readings(
    spark,
    start: int,
    end: int,
    step: int = 1,
    code: str = "if(id % 3 = 0, 'hot', string(id % 500))",
):
    """Create distinct readings. The code ``hot`` has a null location, so an equi-join on the property key would miss it."""
    return spark.range(start, end, step, 2).selectExpr(
        f"{code} AS property_code",
        f"if({code} = 'hot', NULL, 'L') AS location_name",
        "date_add(DATE '2024-02-01', int(id % 50)) AS recorded_date",
        "'Heat' AS energy_type",
        "sqrt(id) AS reading_value",
    )


def create_bucketed_table(spark, path, readings_df, num_buckets: int = BUCKETS):
    table = tables.reading_table(spark, str(path))
    table.overwrite_in_buckets(
        readings_df, Layout.fit(readings_df, num_buckets, least_stripe_rows=1)
    )
    return table


@pytest.fixture
def table(spark, tmp_path):
    return create_bucketed_table(
        spark, tmp_path, create_distinct_readings(spark, 0, STORED)
    )


def test_incremental_compaction_shuffles_only_appended_rows(spark, table):
    layout = table.history().buckets.layout
    appended_df = create_distinct_readings(spark, STORED - 500, STORED + 1_000)
    for _ in range(2):
        table.append(appended_df)
    plan_metrics = collect_plan_metrics(
        maintenance.compact_into_buckets(table.history(), BUCKETS).rows
    )
    assert (
        0
        < sum_node_rows(plan_metrics, "shuffle", "reading_value")
        <= 3 * appended_df.count()
    )

    assert maintenance.compact(table, buckets=BUCKETS) == 2_000
    history = table.history()
    assert history.buckets.layout == layout and history.loose.isEmpty()
    assert to_multiset(history.buckets.rows) == to_multiset(
        layout.place(create_distinct_readings(spark, 0, STORED + 1_000))
    )
    files = [Path(name) for name in history.buckets.rows.inputFiles()]
    assert sorted(file.parent.name for file in files) == [
        f"bucket={bucket_id}" for bucket_id in range(BUCKETS)
    ]


def test_compaction_does_not_restore_overwritten_days(spark, table):
    days = Days(((day(2), day(4)),))
    table.overwrite(table.read(days).withColumn("reading_value", F.lit(1.0)), days)
    expected = to_multiset(table.read().distinct())
    maintenance.compact(table, buckets=BUCKETS)
    assert to_multiset(table.read()) == expected


def test_compaction_recomputes_insufficient_layout(spark, table):
    layout = table.history().buckets.layout
    assert layout.suffices_for(Layout(2 * BUCKETS, [], 1)) and not layout.suffices_for(
        Layout(2 * BUCKETS + 1, [], 1)
    )
    table.append(create_distinct_readings(spark, 0, STORED, code="'newcomer'"))
    assert maintenance.compact(table, buckets=BUCKETS) == 0
    new_property_df = table.history().buckets.rows.where("property_code = 'newcomer'")
    assert new_property_df.select("bucket").distinct().count() > BUCKETS / 2


def test_initial_compaction_shuffles_each_reading_once(spark):
    readings_df = create_distinct_readings(spark, 0, STORED, code="string(id % 500)")
    compacted = maintenance.compact_into_buckets(
        History(readings_df.union(readings_df.where("reading_value < 10"))), BUCKETS
    )
    assert (
        sum_node_rows(collect_plan_metrics(compacted.rows), "shuffle", "reading_value")
        == STORED + 100
    )
    assert to_multiset(compacted.rows) == to_multiset(
        compacted.layout.place(readings_df)
    )


def test_skewed_key_is_deduplicated_before_bucket_shuffle(spark):
    distinct_df = create_distinct_readings(spark, 0, 1_000, code="string(id % 500)")
    duplicates_df = readings_of(spark, [("hot", None, day(1), "Heat", NAN)] * 20_000)
    compacted = maintenance.compact_into_buckets(
        History(distinct_df.union(duplicates_df)), BUCKETS
    )
    assert (
        sum_node_rows(collect_plan_metrics(compacted.rows), "shuffle", "stripe")
        == 1_001
    )
    assert to_multiset(compacted.rows) == to_multiset(
        compacted.layout.place(distinct_df.union(duplicates_df.limit(1)))
    )


def test_compaction_aggregates_only_after_shuffle_and_bounds_bucket_size(
    spark, monkeypatch
):
    readings_df = create_distinct_readings(spark, 0, 1_000, code="string(id % 500)")
    plan = (
        maintenance.compact_into_buckets(History(readings_df))
        .rows._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange", 1)
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    monkeypatch.setattr(type(readings_df), "count", lambda _: 1_000_000_000)
    assert Layout.fit(readings_df).buckets >= 500
