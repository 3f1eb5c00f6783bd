"""Tests that the bucketed reading table matches unbucketed results while scanning and shuffling far less."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from meterledger.operators.properties import materialize_first_properties
from meterledger.plans import maintenance
from meterledger.plans.loads import append_new_rows, find_new_rows
from meterledger.queries.catalog import all_queries
from meterledger.schemas import READING
from meterledger.sources import reading_table, tables
from meterledger.sources.buckets import STRIPES_PER_BUCKET, Buckets, Layout
from meterledger.sources.days import Days
from meterledger.sources.snapshot import Snapshot
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    day,
    connect_duckdb,
    get_expected_sql,
    fail_on_evaluation,
    create_properties_df,
    readings_of,
    sum_node_rows,
    collect_plan_metrics,
)
from tests.odd_snapshot import generate_edge_case_tables

EDGE_CASE_TABLES = generate_edge_case_tables()


@pytest.fixture(scope="module")
def laid_out(spark, snapshot_dir, tmp_path_factory) -> Snapshot:
    """Return a copy of the snapshot with its reading table bucketed, duplicates included."""
    snapshot = Snapshot(
        spark,
        str(
            shutil.copytree(snapshot_dir, tmp_path_factory.mktemp("kept") / "snapshot")
        ),
    )
    Path(snapshot.folder).chmod(0o755)
    readings_df = snapshot.read("stored_readings")
    snapshot.kept_table("stored_readings").overwrite_in_buckets(
        readings_df, Layout.fit(readings_df)
    )
    return snapshot


@pytest.fixture
def mixed(spark, tmp_path):
    """Return a table of edge-case rows: most bucketed with many stripes, some days overwritten, some rows unbucketed."""
    table = tables.reading_table(spark, str(tmp_path / "it's a table"))
    rows = EDGE_CASE_TABLES["stored_readings"]
    readings_df = readings_of(spark, rows[300:])
    table.overwrite_in_buckets(
        readings_df, Layout.fit(readings_df, buckets=5, least_stripe_rows=1)
    )
    table.append(readings_of(spark, rows[:300]))
    recent_days = Days(((day(20), day(22)),), undated=True)
    table.overwrite(table.read(recent_days), recent_days)
    return table


def test_queries_match_expected_sql_on_bucketed_table(spark, laid_out, snapshot_dir):
    def check_query(name: str) -> None:
        query = all_queries()[name]
        assert_matches_sql(
            query(spark, laid_out.folder),
            connect_duckdb(snapshot_dir),
            get_expected_sql(query),
        )

    query_names = [
        "property_energy_report",
        "heat_series",
        "first_five_report",
        "readings_of_chosen_properties",
    ]
    query_names += [
        "chosen_with_readings",
        "matched_property_report",
        "load_and_report_chosen",
        "unstored_readings",
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, query_names))


def test_small_load_prunes_buckets_and_daily_load_prunes_months(spark, laid_out):
    table = laid_out.kept_table("stored_readings")
    stored_df = table.read()
    total_rows = table.read().count()
    small_batch_df = readings_of(spark, stored_df.dropna().limit(3).collect())
    last_week_df = readings_of(
        spark, stored_df.where(F.col("recorded_date") > day(17)).collect()
    )
    for batch_df, max_scan_ratio in ((small_batch_df, 0.05), (last_week_df, 0.3)):
        plan_metrics = collect_plan_metrics(find_new_rows(table, batch_df))
        assert (
            find_new_rows(table, batch_df).isEmpty()
            and 0
            < sum_node_rows(plan_metrics, "scan", "reading_value")
            < max_scan_ratio * total_rows
        )


def test_append_and_lookup_match_null_keys(spark, mixed):
    null_location_rows = [
        row for row in EDGE_CASE_TABLES["stored_readings"] if row[:2] == ("A", None)
    ]
    new_row = ("A", None, day(1), "Heat", 77.0)
    assert to_multiset(
        append_new_rows(mixed, readings_of(spark, [*null_location_rows, new_row])).rows
    ) == to_multiset([new_row])
    matched_df = mixed.read_for(create_properties_df(spark, [("A", None, None)]))
    assert to_multiset(matched_df.where("property_code = 'A'")) == to_multiset(
        [*null_location_rows, new_row]
    )


def test_skewed_property_is_distributed_across_buckets(spark, tmp_path):
    readings_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS property_code",
        "if(id % 3 = 0, NULL, 'L') AS location_name",
        "DATE '2024-03-01' AS recorded_date",
        "'Heat' AS energy_type",
        "sqrt(id) AS reading_value",
    )
    layout = Layout.fit(readings_df, buckets=16, least_stripe_rows=1)
    bucket_sizes = (
        Buckets.of(readings_df, layout)
        .save(str(tmp_path / "rows"))
        .rows.groupBy("bucket")
        .count()
        .collect()
    )
    assert 0 < len(layout.crowded) <= STRIPES_PER_BUCKET * 16
    assert (
        sum(size for _, size in bucket_sizes) == 60_000
        and max(size for _, size in bucket_sizes) < 2 * 60_000 / 16
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 16


def test_buckets_are_recovered_when_catalog_entries_are_missing(spark, mixed):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    maintenance.compact(mixed, buckets=3)
    (table_name,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    for drop_statement in (
        f"ALTER TABLE {table_name} DROP PARTITION (bucket = 1)",
        f"DROP TABLE {table_name}",
    ):
        spark.sql(drop_statement)
        history = tables.reading_table(spark, mixed.path).history()
        assert history.buckets.layout.buckets == 3
        assert to_multiset(history.rows) == to_multiset(
            list(to_multiset(EDGE_CASE_TABLES["stored_readings"]))
        )


def test_compaction_is_atomic_and_lists_old_buckets_as_unused(mixed):
    original_folder = mixed.version().adopted
    with pytest.raises(Exception, match="made to fail"):
        mixed.overwrite_in_buckets(
            fail_on_evaluation(mixed.read()), Layout(2, [], 1_000)
        )
    assert (
        to_multiset(mixed.read()) == to_multiset(EDGE_CASE_TABLES["stored_readings"])
        and original_folder not in mixed.unused_folders()
    )
    maintenance.compact(mixed, buckets=2)
    assert (
        original_folder in mixed.unused_folders()
        and mixed.version().adopted not in mixed.unused_folders()
    )
