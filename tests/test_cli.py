import pytest

from meterledger import cli
from meterledger.queries.catalog import all_queries
from meterledger.queries.loads_sql import LOAD_PROPERTY_DIMENSION
from meterledger.queries.shared_sql import decode_responses_sql, normalize_records_sql
from meterledger.queries.streams_sql import STREAM_CALL_HEALTH, STREAM_NAMED_READINGS
from meterledger.sources.snapshot import Snapshot
from meterledger.streaming.calls import CallHealth
from meterledger.streaming.readings import NamedReadings
from tests.helpers import assert_matches_sql, connect_duckdb


def test_lists_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, settings: spark)
    return lambda command, *paths: cli.main([*command.split(), *paths])


def test_backfill_then_streams_populate_new_tables(spark, snapshot_dir, tmp_path, run):
    source = Snapshot(spark, snapshot_dir)
    target = Snapshot(spark, str(tmp_path))
    properties_table = target.kept_table("stored_properties").adopt(
        source.path("stored_properties")
    )
    responses_path = source.path("api_responses")
    duckdb_conn = connect_duckdb(snapshot_dir)

    run(
        "backfill --since 2024-03-17 --run-date 2024-03-31 --tables",
        target.folder,
        "--responses",
        responses_path,
    )
    backfill_sql = f"""
        SELECT DISTINCT r.* EXCLUDE (response_id)
        FROM {normalize_records_sql(decode_responses_sql("api_responses"), "response_id")} r JOIN api_responses a USING (response_id)
        WHERE a.property_code IN (SELECT property_code FROM stored_properties WHERE property_code <> '')
          AND a.reporting_group IN ('Electricity', 'Heat')
          AND recorded_date BETWEEN greatest(start_date, DATE '2024-03-17') AND end_date"""
    assert_matches_sql(target.read("stored_readings"), duckdb_conn, backfill_sql)

    run("stream load-responses --tables", target.folder, "--source", responses_path)
    run("compact --since 2024-03-20 --tables", target.folder)
    all_readings_sql = normalize_records_sql(decode_responses_sql("api_responses"))
    assert_matches_sql(
        target.read("stored_readings"),
        duckdb_conn,
        f"SELECT DISTINCT * FROM {all_readings_sql}",
    )

    run(
        "stream named-readings --tables",
        target.folder,
        "--source",
        source.path("api_records"),
    )
    named_readings_df = NamedReadings(
        spark, f"{target.folder}/live/named-readings", properties_table
    ).table.read()
    assert_matches_sql(named_readings_df, duckdb_conn, STREAM_NAMED_READINGS)
