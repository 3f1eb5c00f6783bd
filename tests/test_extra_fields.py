"""Tests for property list fields that are not declared in any schema. The input lists are synthetic."""

import json
import re

import pytest
from pyspark.sql import functions as F

from meterledger import cli
from meterledger.functions.documents import LAST_KEY_COUNTS
from meterledger.operators.fields import flatten_extra_fields
from meterledger.plans.loads import load_properties
from meterledger.schemas import PROPERTY_FILE, PROPERTY_JSON
from meterledger.sources.database import Database
from meterledger.sources.frames import create_small_df
from meterledger.sources.tables import database_property_table, property_table
from tests.helpers import (
    to_multiset,
    create_properties_df,
    create_responses_df,
    collect_rows,
)

DEEPLY_NESTED_JSON = "1"
for _ in range(40):
    DEEPLY_NESTED_JSON = f'{{"d": [{DEEPLY_NESTED_JSON}]}}'

TEXTS = [
    """[{"propertyCode": "A,B ja A,", "locationName": "L", "area": 12.5, "Area": -3, "PropertyName": "other case",
         "building": {"tags": ["old", " Listed ", null, [true, false]], "propertyCode": "inner", "none": {}}},
        {"propertyCode": "C", "propertyName": "Hall", "empty": [], "nothing": null},
        {"propertyCode": "", "area": 1}, {"area": 2}]""",
    r'{"propertyCode": "old", "a": {"b": 1, "b": "last"}, "c": 1, "c": [2], "propertyCode": "D", "": "ä\n[{"}',
    '[{"propertyCode": "E", "area": "12.5", "a.b": 1e3, "big": 12345678901234567890123, "small": 1E-400}]',
    f'[{{"propertyCode": "F", "deep": {DEEPLY_NESTED_JSON}}}]',
    *(
        '[{"propertyCode": "G", "area": 1}, 7]',
        '[{"propertyCode": "G", "area": 1}',
        "[]",
        "",
        "<html>",
    ),
]


def iter_leaves(path: tuple, value):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves((*path, str(key)), child)
    elif isinstance(value, bool | str):
        yield ".".join(path), (
            value if isinstance(value, str) else json.dumps(value)
        ), None
    elif value is not None:
        yield ".".join(path), None, float(value)


def parse_listing_reference(text: str) -> list[tuple]:
    document = json.loads(text)
    return [
        (code, item.get("locationName"), item.get("propertyName"), *leaf)
        for item in (document if isinstance(document, list) else [document])
        if item.get("propertyCode")
        for code in re.split(",| ja ", item["propertyCode"])
        for leaf in [
            *iter_leaves(
                (), {k: v for k, v in item.items() if k not in PROPERTY_JSON.names}
            )
        ]
        or [(None,) * 3]
    ]


@pytest.fixture
def files(spark):
    return create_small_df(
        spark,
        [(file_id, f"{file_id}.json", text) for file_id, text in enumerate(TEXTS)],
        PROPERTY_FILE,
    )


def test_schema_evolution_adds_extra_fields_preserving_nesting_and_types(
    spark, files, tmp_path
):
    base_table, extended_table = (
        property_table(spark, str(tmp_path), extra_fields)
        for extra_fields in (False, True)
    )
    base_table.overwrite(create_properties_df(spark, [("Old", "L", None)]))
    assert collect_rows(flatten_extra_fields(extended_table.read())) == [
        ("Old", "L", None, None, None, None)
    ]

    for _ in range(2):
        assert load_properties(files, extended_table).unreadable_files == 4
        assert to_multiset(flatten_extra_fields(extended_table.read())) == to_multiset(
            [row for text in TEXTS[:4] for row in parse_listing_reference(text)]
        )
    typed_df = extended_table.read().selectExpr(
        "property_code",
        "schema_of_variant(extra_fields:area)",
        "extra_fields:building.tags[3][0]::boolean",
    )
    assert {
        ("B", "DECIMAL(3,1)", True),
        ("E", "STRING", None),
        ("C", None, None),
    } < set(collect_rows(typed_df))
    assert to_multiset(base_table.read().select("property_code")) == to_multiset(
        [(code,) for code in [*"ABACDEF", ""]]
    )
    assert {spark.conf.get(config_key) for config_key in LAST_KEY_COUNTS} == {"false"}


def test_database_schema_evolution_adds_extra_fields_of_any_length(spark, files):
    database = Database.embedded(spark)
    base_table, extended_table = (
        database_property_table(spark, database, "listed", True, extra_fields)
        for extra_fields in (False, True)
    )
    base_table.create_if_missing()
    base_table.overwrite(create_properties_df(spark, [("Old", "L", None)]))
    for _ in range(2):
        extended_table.create_if_missing()
    assert collect_rows(flatten_extra_fields(extended_table.read())) == [
        ("Old", "L", None, None, None, None)
    ]

    long_values_json = json.dumps(
        [
            {"propertyCode": "H", "notes": "ä" * 50_000},
            {"propertyCode": "I" * 101, "area": 1},
        ]
    )
    load_result = load_properties(
        files.union(
            create_small_df(
                spark, [(99, "wordy.json", long_values_json)], PROPERTY_FILE
            )
        ),
        extended_table,
    )
    expected = [
        row for text in TEXTS[:4] for row in parse_listing_reference(text)
    ] + parse_listing_reference(long_values_json)[:1]
    assert (load_result.unreadable_files, load_result.written.set_aside_count) == (4, 1)
    assert (
        to_multiset(flatten_extra_fields(extended_table.read()))
        == to_multiset(expected)
        and base_table.read().count() == 9
    )


def test_failed_load_raises_and_preserves_existing_fields(spark, files, tmp_path):
    table = property_table(spark, str(tmp_path), extra_fields=True)
    load_properties(files.where("file_id = 1"), table)
    failing_df = files.withColumn(
        "file_text", F.raise_error(F.concat(F.lit("made to fail at "), "file_name"))
    )
    with pytest.raises(Exception, match="made to fail"):
        load_properties(failing_df.to(PROPERTY_FILE), table)
    assert to_multiset(flatten_extra_fields(table.read())) == to_multiset(
        parse_listing_reference(TEXTS[1])
    )


def test_daily_job_stores_extra_fields_when_enabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, settings: spark)
    (tmp_path / "list.json").write_text(TEXTS[0])
    create_responses_df(spark, []).write.parquet(str(tmp_path / "responses"))
    paths = {
        "--tables": "",
        "--property-list": "list.json",
        "--responses": "responses",
        "--output": "report",
    }
    cli.main(
        [
            "daily",
            "--extra-fields",
            *(f"{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )
    stored_df = property_table(
        spark, str(tmp_path / "stored_properties"), extra_fields=True
    ).read()
    assert to_multiset(flatten_extra_fields(stored_df)) == to_multiset(
        parse_listing_reference(TEXTS[0])
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).count() == stored_df.count() == 5
    )
