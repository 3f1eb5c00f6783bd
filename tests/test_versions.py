import json
from datetime import datetime

import pytest

from meterledger import cli
from meterledger.operators.versions import get_readings_as_of
from meterledger.plans.history import rebuild_versions, reading_version_table
from tests.helpers import (
    NAN,
    at,
    to_multiset,
    day,
    fail_on_evaluation,
    record,
    create_records_df,
    make_response,
    create_responses_df,
    collect_rows,
)

METER_DAY = ("A", "L", day(20), "Heat")


def make_reading_response(
    response_id: int, fetched_at: datetime, value: float, status: int = 200
) -> tuple:
    item = {
        "timestamp": "2024-03-20T00:30+02:00",
        "reportingGroup": "Heat",
        "locationName": "L",
        "value": value,
    }
    return make_response(response_id, status, json.dumps([item]), fetched_at=fetched_at)


RECORDS = [
    record(1, at(25), "2024-03-20", 2.675),
    record(1, at(25), "2024-03-20", 2.675),
    record(2, at(27), "2024-03-20", 4.0),
    record(3, at(29), "2024-03-20", NAN),
    record(4, at(29), "2024-03-20", 9.0, location=None),
    record(5, at(29), "2024-02-30", 9.0),
]
RESPONSES = [
    make_reading_response(1, at(26), 2.68),
    make_reading_response(2, at(27), 5),
    make_reading_response(3, at(28), 9, status=206),
    make_reading_response(4, at(30), 2.68),
]
VERSIONS = [
    (*METER_DAY, 2.68, at(25), at(27)),
    (*METER_DAY, 5.0, at(27), at(30)),
    (*METER_DAY, 2.68, at(30), None),
]


def test_creates_version_per_change_and_supports_point_in_time_reads(spark, tmp_path):
    table = reading_version_table(spark, str(tmp_path))
    versions_df = rebuild_versions(
        create_records_df(spark, RECORDS), create_responses_df(spark, RESPONSES), table
    )
    assert to_multiset(versions_df) == to_multiset(VERSIONS)
    expected_values = {
        at(24): [],
        at(25): [2.68],
        at(26, 23, 59, 59, 999_999): [2.68],
        at(27): [5.0],
        None: [2.68],
    }
    for as_of, values in expected_values.items():
        assert collect_rows(get_readings_as_of(versions_df, as_of)) == [
            (*METER_DAY, value) for value in values
        ]
    with pytest.raises(ValueError, match="time zone"):
        get_readings_as_of(versions_df, datetime(2024, 3, 27))


def test_rebuild_overwrites_table_only_on_success(spark, tmp_path):
    table = reading_version_table(spark, str(tmp_path))
    empty_responses_df = create_responses_df(spark, [])
    rebuild_versions(
        create_records_df(spark, [record(9, at(1), "2023-01-01", 1.0)]),
        empty_responses_df,
        table,
    )
    rebuild_versions(
        create_records_df(spark, RECORDS), create_responses_df(spark, RESPONSES), table
    )
    with pytest.raises(Exception, match="made to fail"):
        rebuild_versions(
            fail_on_evaluation(create_records_df(spark, RECORDS)),
            empty_responses_df,
            table,
        )
    assert to_multiset(table.read()) == to_multiset(VERSIONS)


def test_cli_rebuilds_versions_and_reads_as_of_timestamp(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, settings: spark)
    create_records_df(spark, RECORDS).write.parquet(str(tmp_path / "records"))
    create_responses_df(spark, RESPONSES).write.parquet(str(tmp_path / "responses"))
    command = ["versions", f"--tables={tmp_path}"]
    cli.main(
        [
            *command,
            "--rebuild",
            f"--records={tmp_path}/records",
            f"--responses={tmp_path}/responses",
        ]
    )
    cli.main([*command, "--as-of=2024-03-27T02:00+02:00", f"--output={tmp_path}/then"])
    assert collect_rows(spark.read.parquet(str(tmp_path / "then"))) == [
        (*METER_DAY, 5.0)
    ]
