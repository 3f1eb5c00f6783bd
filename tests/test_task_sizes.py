"""Tests that per-task memory stays bounded as the readings table grows."""

import pytest
from pyspark.sql import functions as F

from meterledger.models import adjusted, faults
from meterledger.models.day_factors import DAY_FACTOR_SCHEMA
from meterledger.operators import continuity, partitions, series, usage
from meterledger.plans import maintenance
from meterledger.sources.frames import create_empty_df
from tests.helpers import (
    INF,
    NAN,
    to_multiset,
    day,
    readings_of,
    sum_node_rows,
    collect_plan_metrics,
)

METERS = 400
DAYS = 60
ROWS_PER_TASK = 2_000
MONTHS_PER_TASK = 100


@pytest.fixture
def readings(spark, monkeypatch):
    """Return daily readings of 1 in March and 5 from April on for every meter, with task size scaled down to match."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    return (
        spark.range(METERS * DAYS, numPartitions=2)
        .selectExpr(
            f"string(id % {METERS}) AS property_code",
            "'L' AS location_name",
            f"date_add(DATE '2024-03-01', int(id div {METERS})) AS recorded_date",
            "'Heat' AS energy_type",
            f"if(id div {METERS} < 31, 1D, 5D) AS reading_value",
        )
        .localCheckpoint()
    )


@pytest.fixture
def crowded(readings, monkeypatch):
    """Return the same readings, with the per-task limit on meter-months lowered so every partition exceeds it."""
    monkeypatch.setattr(series, "MONTHS_PER_TASK", MONTHS_PER_TASK)
    return readings


def assert_packed_after_shuffle(result_df, readings_df) -> None:
    """Assert that readings were shuffled unaggregated, then packed into two monthly arrays per meter."""
    assert [node.rows for node in collect_plan_metrics(result_df)] == [
        2 * METERS,
        readings_df.count(),
    ]


def assert_balanced_partitions(result_df, expected_rows: int) -> None:
    """Assert that the result has the expected row count and no partition holds more than 20% of the rows."""
    sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == expected_rows and max(sizes) <= expected_rows / 5


def test_level_shift_partitions_are_sized_by_day_count(spark, readings):
    assert_balanced_partitions(
        adjusted.detect_level_shifts(
            readings, create_empty_df(spark, DAY_FACTOR_SCHEMA)
        ),
        METERS,
    )


def test_deduplication_aggregates_and_shuffles_monthly_arrays(readings):
    deduplicated_df = series.deduplicate_daily_readings(
        readings.union(readings.withColumn("reading_value", F.lit(0.5)))
    )
    assert (
        sum_node_rows(collect_plan_metrics(deduplicated_df), "shuffle", "property_code")
        <= 6 * METERS
    )
    assert deduplicated_df.columns == readings.columns and to_multiset(
        deduplicated_df
    ) == to_multiset(readings)


def test_export_avoids_sort_and_shuffle(spark, readings, tmp_path):
    status_store = spark._jsparkSession.sharedState().statusStore()
    exported_df = maintenance.export_by_month(readings, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert to_multiset(exported_df.drop("month")) == to_multiset(readings)


def test_fault_indicators_use_bounded_batches_without_changing_results(
    readings, monkeypatch
):
    meters_df = (
        series.build_meter_arrays(readings.withColumn("reading_value", F.rand(1)))
        .coalesce(1)
        .localCheckpoint()
    )
    expected = to_multiset(faults._compute_fault_indicators(meters_df))
    original_examine = faults._examine

    def examine_with_size_check(meter, *columns):
        assert len(meter) < 60_000
        return original_examine(meter, *columns)

    monkeypatch.setattr(faults, "_examine", examine_with_size_check)
    peer_usage = faults._peer_use(meters_df)
    monkeypatch.setattr(faults, "_peer_use", lambda _: peer_usage)
    replicated_df = meters_df.withColumn("copy", F.explode(F.lit([1, 2, 3, 4])))
    assert to_multiset(
        faults._compute_fault_indicators(replicated_df)
    ) == dict.fromkeys(expected, 4)


def test_rolling_usage_partitions_are_sized_by_day_count(readings):
    assert_balanced_partitions(
        usage.compute_rolling_usage(readings).where("days = 14"), METERS * (DAYS - 13)
    )


def test_spike_detection_partitions_are_sized_by_day_count(readings):
    assert_balanced_partitions(usage.spikes(readings), METERS * 15)


def test_gap_interpolation_partitions_are_sized_by_day_count(readings):
    assert_balanced_partitions(
        continuity.interpolate_gaps(readings.where(F.col("recorded_date") != day(9))),
        METERS * DAYS,
    )


def test_flatline_detection_partitions_are_sized_by_day_count(readings):
    assert_balanced_partitions(continuity.find_flatline_runs(readings), METERS * 2)


def test_monthly_array_partitions_are_sized_by_month_count(crowded):
    assert_balanced_partitions(series.build_monthly_arrays(crowded), 2 * METERS)


def test_daily_values_match_with_and_without_map_side_aggregation(spark, crowded):
    invalid_value_rows = [
        ("0", "L", day(1), "Heat", value) for value in (NAN, INF, None)
    ]
    null_key_rows = [("0", None, day(1), "Heat", 9.0), ("0", "L", None, "Heat", 9.0)]
    provisional_df = crowded.withColumn("reading_value", F.lit(0.5))
    noisy_df = (
        crowded.union(crowded)
        .union(provisional_df)
        .union(readings_of(spark, invalid_value_rows + null_key_rows))
    )
    assert to_multiset(series.get_daily_values_by_meter(noisy_df)) == to_multiset(
        crowded
    )
    assert to_multiset(
        series.get_daily_values_by_meter(crowded.where("property_code = '0'"))
    ) == to_multiset(crowded.where("property_code = '0'"))
    assert series.get_daily_values_by_meter(crowded.limit(0)).isEmpty()


def test_monthly_arrays_use_map_side_aggregation_for_few_months_per_task(crowded):
    partitioned_df = crowded.repartition(40, "property_code").localCheckpoint()
    assert [
        node.rows
        for node in collect_plan_metrics(series.build_monthly_arrays(partitioned_df))
    ] == [2 * METERS]


def test_rolling_usage_skips_map_side_aggregation_for_many_meters(crowded):
    rolling_df = usage.compute_rolling_usage(crowded)
    assert_packed_after_shuffle(rolling_df, crowded)
    assert to_multiset(
        rolling_df.where(F.col("recorded_date") == day(32)).select("days", "total")
    ) == {(14, 18.0): METERS}


def test_spike_detection_skips_map_side_aggregation_for_many_meters(crowded):
    spikes_df = usage.spikes(crowded)
    assert_packed_after_shuffle(spikes_df, crowded)
    assert to_multiset(spikes_df.select("reading_value", "usual_value")) == {
        (5.0, 1.0): METERS * 15
    }


def test_gap_interpolation_skips_map_side_aggregation_for_many_meters(crowded):
    with_gap_df = crowded.where(F.col("recorded_date") != day(31))
    interpolated_df = continuity.interpolate_gaps(with_gap_df)
    assert_packed_after_shuffle(interpolated_df, with_gap_df)
    assert to_multiset(
        interpolated_df.where("filled").select("recorded_date", "reading_value")
    ) == {(day(31), 3.0): METERS}


def test_flatline_detection_skips_map_side_aggregation_for_many_meters(crowded):
    runs_df = continuity.find_flatline_runs(crowded)
    assert_packed_after_shuffle(runs_df, crowded)
    expected = [(day(1), day(31), 1.0), (day(32), day(60), 5.0)]
    assert to_multiset(
        runs_df.select("run_start", "run_end", "reading_value")
    ) == dict.fromkeys(expected, METERS)
