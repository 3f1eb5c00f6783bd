"""Physical plan checks that keep the queries efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from meterledger.queries import catalog, loads, streams

READ_ONLY_QUERIES = {
    name: query
    for name, query in catalog.all_queries().items()
    if query.__module__ not in (loads.__name__, streams.__name__)
    and name not in ("fetch_from_live_service", "table_after_append")
}

# These queries run one small step in Python, in Arrow batches. Spark has no built-in Unicode normalisation.
PYTHON_UDF_QUERIES = {
    "clipped_meter_baseline",
    "score_faulty_meters",
    "match_orphan_locations",
}


@pytest.fixture
def plan_of(spark, snapshot_dir, capsys):
    def explain_query(name: str) -> str:
        READ_ONLY_QUERIES[name](spark, snapshot_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, since the result's plan does not include them."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name", ["run_daily_etl", "upsert_latest_readings", "stream_daily_totals"]
)
def test_write_jobs_avoid_cross_joins_and_python_udfs(
    spark, snapshot_dir, written_plans, name
):
    catalog.all_queries()[name](spark, snapshot_dir)
    assert written_plans and not re.search(
        "Cartesian|NestedLoop|Python|InArrow", "".join(written_plans)
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_and_row_at_a_time_udfs(plan_of, written_plans, name):
    plan = plan_of(name) + "".join(written_plans)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("ArrowEvalPython|MapInArrow", plan)) <= (
        name in PYTHON_UDF_QUERIES
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("heat_series", "EqualTo(energy_type,Heat)"),
        ("first_five_report", "In(property_code"),
        ("extract_all_energy_types", "EqualTo(end_date,2024-03-31)"),
        ("forecast_daily_use", "GreaterThanOrEqual(recorded_date,2024-02-12)"),
        (
            "reconcile_store_with_service",
            "GreaterThanOrEqual(recorded_date,2024-03-11)",
        ),
        ("unstored_readings", "GreaterThanOrEqual(recorded_date,2024-03"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_responses", 0),
        ("normalize_readings", 0),
        ("sample_property_histories", 0),
        ("daily_energy_wide", 1),
        ("rolling_fortnight_use", 2),
        ("stuck_meters", 2),
        ("fit_seasonal_baseline", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_unstored_readings_shuffles_rows_and_bloom_filter_once_each(plan_of):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(\w+)",
        plan_of("unstored_readings"),
        re.MULTILINE,
    )
    assert sorted(shuffle_inputs) == ["bloom_block", "property_code"]


@pytest.mark.parametrize(
    "name",
    [
        "decode_responses",
        "run_readings",
        "fetch_request_outcomes",
        "energy_type_coverage",
    ],
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(ArrayType(ArrayType(StructType") == 1
