import struct

import pytest
from pyspark.sql import functions as F

from meterledger.operators.bloom import BloomFilter
from meterledger.plans import loads
from meterledger.queries.loads import backfill_missing_readings
from meterledger.queries.trial import read
from meterledger.schemas import READING
from meterledger.sources import tables
from meterledger.sources.parquet_table import ParquetTable
from tests.helpers import (
    NAN,
    to_multiset,
    day,
    readings_of,
    sum_node_rows,
    collect_plan_metrics,
)
from tests.odd_snapshot import generate_edge_case_tables

(OTHER_NAN,) = struct.unpack(">d", bytes.fromhex("fff8000000000001"))


def create_range_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=4).select(
        "id", F.col("id").cast("string").alias("text")
    )


@pytest.mark.parametrize(
    ("most_blocks", "share_of_others"), [(1 << 20, 0.01), (400, 0.15), (1, 1.0)]
)
def test_no_false_negatives_at_any_saturation(spark, most_blocks, share_of_others):
    bloom_filter = BloomFilter.of(
        create_range_df(spark, 0, 20_000), 20_000, most_blocks
    )
    candidates_df = bloom_filter.possible_matches(create_range_df(spark, 0, 120_000))
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives <= share_of_others * 100_000
    assert bloom_filter.bits.count() <= min(most_blocks, 1_251)


def test_row_equality_matches_set_operation_semantics(spark):
    incoming = [
        (None, None, None, None, None),
        ("A", None, day(1), "Heat", NAN),
        ("A", "L", None, "Heat", 0.0),
    ]
    stored = [incoming[0], (*incoming[1][:4], OTHER_NAN), (*incoming[2][:4], -0.0)] * 2
    reordered_df = readings_of(spark, stored).select(
        F.lit(1).alias("more"), *reversed(READING.names)
    )
    bloom_filter = BloomFilter.of(readings_of(spark, incoming), len(incoming))
    assert to_multiset(bloom_filter.possible_matches(reordered_df)) == to_multiset(
        [(1, *reversed(row)) for row in stored]
    )


def test_matches_narrower_type_on_probe_side(spark):
    int_df = spark.range(50).select(F.col("id").cast("int"))
    assert BloomFilter.of(spark.range(50), 50).possible_matches(int_df).count() == 50


def test_empty_filter_matches_no_rows(spark):
    assert (
        BloomFilter.of(create_range_df(spark, 0, 0), 0)
        .possible_matches(create_range_df(spark, 0, 100))
        .isEmpty()
    )


def test_find_new_rows_equals_set_difference(spark, tmp_path):
    rows = generate_edge_case_tables()["stored_readings"]
    stored_df = readings_of(spark, rows[::2])
    incoming_df = readings_of(spark, rows[::3])
    table = tables.reading_table(spark, str(tmp_path))
    table.overwrite(stored_df)
    assert to_multiset(loads.find_new_rows(table, incoming_df)) == to_multiset(
        incoming_df.subtract(stored_df)
    )


def test_backfill_shuffles_under_ten_percent_of_stored_rows(
    spark, snapshot_dir, monkeypatch
):
    plan_metrics = []
    original_append = ParquetTable.append

    def append_with_metrics(table, df):
        plan_metrics.extend(collect_plan_metrics(df))
        return original_append(table, df)

    monkeypatch.setattr(ParquetTable, "append", append_with_metrics)
    appended_count = backfill_missing_readings(spark, snapshot_dir).count()
    stored_count = read(spark, snapshot_dir, "stored_readings").count()
    assert 0 < appended_count <= sum_node_rows(plan_metrics, "shuffle", "reading_value")
    assert (
        sum(node.rows for node in plan_metrics if node.name == "shuffle")
        < stored_count / 10
    )
