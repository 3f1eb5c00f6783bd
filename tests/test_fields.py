"""Tests the JSON field audit against a Python reference implementation. The malformed inputs are synthetic."""

import json
from collections import Counter

import pytest

from meterledger.queries.service import audit_json_fields
from tests.helpers import day, connect_duckdb, make_response, collect_rows
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot

TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    list: "array",
}


def extract_fields(record: dict, parent_path: tuple = ()) -> set[tuple]:
    fields = set()
    for key, value in record.items():
        fields.add((".".join((*parent_path, key)), TYPE_NAMES.get(type(value), "null")))
        if isinstance(value, dict):
            fields |= extract_fields(value, (*parent_path, key))
    return fields


def audit_fields_reference(folder: str) -> dict[tuple, tuple]:
    documents = connect_duckdb(folder).sql(
        """SELECT 'property_files', NULL, file_text FROM property_files
           UNION ALL SELECT 'api_responses', end_date, response_body FROM api_responses WHERE http_status = 200"""
    )
    field_counts, record_counts = Counter(), Counter()
    for table, run_date, text in documents.fetchall():
        try:
            parsed = json.loads(text)
        except (TypeError, ValueError):
            continue
        if table == "property_files":
            parsed = [parsed] if isinstance(parsed, dict) else parsed
            if isinstance(parsed, list) and not all(
                isinstance(item, dict) for item in parsed
            ):
                continue
        for record in parsed if isinstance(parsed, list) else []:
            if isinstance(record, dict):
                record_counts[table, run_date] += 1
                field_counts.update(
                    (table, run_date, *field) for field in extract_fields(record)
                )
    return {
        key: (count, pytest.approx(count / record_counts[key[:2]]))
        for key, count in field_counts.items()
    }


def collect_field_audit(spark, folder: str) -> dict[tuple, tuple]:
    return {row[:4]: row[4:] for row in collect_rows(audit_json_fields(spark, folder))}


def test_audit_handles_nesting_escapes_duplicate_keys_and_json_like_strings(
    spark, tmp_path
):
    bodies = [
        r'[{"a": {"b": {"c": {"d": -1.5e3}}, "x": [{"hidden": 1}]}, "a.b": {}, "A ": "{\"not\": 1}"}, {}, 7]',
        r'[{"k": {"gone": 1}, "k": "12", "k2": "null", "": {"": true}, "q\": 1{": null, "n": false}]',
        r'[{"bad": "\x"}]',
    ]
    tables = generate_edge_case_tables()
    tables["api_responses"] += [
        make_response(5000 + n, 200, body) for n, body in enumerate(bodies)
    ]
    folder = write_snapshot(tmp_path, tables)
    actual = collect_field_audit(spark, folder)
    assert actual == audit_fields_reference(folder)
    assert actual["api_responses", day(31), "a.b", "object"][0] == 1


def test_audit_matches_reference_on_real_snapshot(spark, snapshot_dir):
    assert collect_field_audit(spark, snapshot_dir) == audit_fields_reference(
        snapshot_dir
    )
