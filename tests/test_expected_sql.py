"""Tests every query against its reference SQL on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterledger.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, connect_duckdb, get_expected_sql
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name != "fetch_from_live_service"
}
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]

CASES = [(kind, name) for kind in ("real", "odd") for name in QUERIES_WITH_SQL]
CASES += [("empty", name) for name in QUERIES]


@pytest.fixture(scope="module")
def checks(request, spark, snapshot_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    snapshot_dirs = {
        "real": snapshot_dir,
        "odd": write_snapshot(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }

    def check_query(kind: str, name: str) -> None:
        result_df = QUERIES[name](spark, snapshot_dirs[kind])
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(
                result_df,
                connect_duckdb(snapshot_dirs[kind]),
                get_expected_sql(QUERIES[name]),
            )
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["kind"], case["name"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("kind", "name"), CASES)
def test_query_returns_expected_result(checks, kind, name):
    checks[kind, name].result()
