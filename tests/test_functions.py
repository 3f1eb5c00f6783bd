import json
import math
import unicodedata
from datetime import date
from itertools import product
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from meterledger.functions import dates, documents, numbers, text
from meterledger.operators.properties import CODE_DELIMITERS
from meterledger.schemas import DOUBLE, TIMESTAMP, READING_JSON, TEXT, nullable_columns
from meterledger.sources.frames import create_small_df
from tests.helpers import INF, NAN, at, day, settings

NON_BMP_CHAR = chr(0x1F3E0)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    def apply_to_inputs(function, inputs, data_type=TEXT):
        df = create_small_df(
            spark, [(value,) for value in inputs], nullable_columns(x=data_type)
        )
        return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()

    original_ansi_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply_to_inputs
    spark.conf.set("spark.sql.ansi.enabled", original_ansi_mode)


def test_date_is_parsed_without_time_zone_conversion(evaluate):
    cases = {
        "2024-01-02T00:30:00+02:00": date(2024, 1, 2),
        "2024-01-02T23:30:00-11:00": date(2024, 1, 2),
        "2024-02-29 12:00": date(2024, 2, 29),
        "2024-01-02": date(2024, 1, 2),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "20.03.2024",
        "2024-1-2",
        "2024",
        " 2024-01-02",
        "0000-01-01",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert evaluate(dates.written_date, cases) == list(cases.values())


def test_utc_day_ignores_session_time_zone(evaluate):
    before_epoch = at(-20_000, 23, 59, 59, 1)
    timestamps = [at(5), at(5, 23, 59, 59, 999_999), at(6), before_epoch]
    assert evaluate(dates.utc_day, timestamps, TIMESTAMP) == [
        day(5),
        day(5),
        day(6),
        day(-20_000),
    ]
    within_day = evaluate(
        lambda x: dates.within_utc_day(x, day(5)), timestamps, TIMESTAMP
    )
    assert within_day == [True, True, False, False]


def test_rounds_decimal_value_half_away_from_zero(evaluate):
    cases = {
        2.675: 2.68,
        1.005: 1.01,
        -2.675: -2.68,
        0.125: 0.13,
        3.0: 3.0,
        1e300: 1e300,
        INF: INF,
    }
    *results, nan_result, null_result = evaluate(
        numbers.stored_precision, [*cases, NAN, None], DOUBLE
    )
    assert results == list(cases.values())
    assert math.isnan(nan_result) and null_result is None


def test_multi_delimiter_split_matches_sequential_splits(evaluate):
    codes = [
        "".join(parts) for parts in product(["A", ",", " ", "ja", " ja "], repeat=5)
    ]
    expected = [
        [token for segment in code.split(",") for token in segment.split(" ja ")]
        for code in codes
    ]
    assert (
        evaluate(lambda x: text.split_on_delimiters(x, CODE_DELIMITERS), codes)
        == expected
    )


def test_delimiters_are_literal(evaluate):
    assert evaluate(lambda x: text.split_on_delimiters(x, ["|", "."]), ["a|b.c"]) == [
        ["a", "b", "c"]
    ]


def test_strips_unicode_whitespace_only(evaluate):
    separators = [
        chr(c) for c in range(0x3100) if unicodedata.category(chr(c)).startswith("Z")
    ]
    padded = [f"{space}\tA B\r\n{space}" for space in [*separators, chr(0x85)]]
    assert set(evaluate(text.strip_white_space, padded)) == {"A B"}
    zero_width = f"{chr(0x200B)}A"
    assert evaluate(text.strip_white_space, [zero_width]) == [zero_width]


def test_percent_encoding_follows_rfc_3986(evaluate):
    inputs = [*map(chr, range(1, 300)), "a+b c", "%7E", NON_BMP_CHAR, ""]
    assert evaluate(text.percent_encode, inputs) == [
        quote(value, safe="") for value in inputs
    ]


def test_length_check_counts_utf16_code_units(evaluate):
    cases = {
        "abcd": False,
        "abcde": True,
        "ääää": False,
        NON_BMP_CHAR * 2: False,
        NON_BMP_CHAR * 2 + "a": True,
    }
    results = evaluate(lambda x: text.exceeds_utf16_units(x, 4), [*cases, None])
    assert results == [*cases.values(), False]


def test_array_size_is_null_unless_json_is_a_valid_array(evaluate):
    valid = [
        "[]",
        " [\r\n] ",
        "[1, null, [2], {}]",
        '[{"a": 1, "a": 2}]',
        '[{"a": {"b": "]"}}]',
    ]
    # Intentionally invalid inputs.
    invalid = [
        "",
        "null",
        "{}",
        "<html>",
        "[",
        "[{}",
        "[{},]",
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        "['a']",
    ]
    invalid += [
        "[NaN]",
        '[{"a": tru}]',
        '[{"a": "\\x"}]',
        '[{"a": 01}]',
        '["a\tb"]',
        '"[]"',
        None,
    ]
    valid += ['[1,{"value":1,"value":2}]']
    invalid += [
        '[{"value":1}],null]',
        '[{"value":1}],[]] junk',
        '[1],["0"]]',
        '[{}],[{"timestamp":"0","":"0"}]]',
    ]
    expected = [len(json.loads(body)) for body in valid] + [None] * len(invalid)
    assert evaluate(documents.json_array_size, valid + invalid) == expected
    sizes = evaluate(
        lambda x: F.array_size(documents.parse_json_objects(x, READING_JSON)),
        valid + invalid,
    )
    assert sizes == expected


def test_duplicate_key_keeps_last_value_in_mixed_type_array(evaluate):
    body = '[1, {"value": 1, "value": 2, "unit": "a\\": 5"}, "{\\"value\\": 3}", "\\u007b}"]'
    ((number, record, *strings),) = evaluate(
        lambda x: documents.parse_json_objects(x, READING_JSON), [body]
    )
    assert (number, record["value"], record["unit"], strings) == (
        None,
        2.0,
        'a": 5',
        [None, None],
    )


@pytest.fixture
def only_variants(monkeypatch):
    """Fail the job if JSON is parsed into anything other than a VARIANT."""

    def raise_on_reparse(text, data_type):
        return F.raise_error(F.concat(F.lit("parsed again: "), text)).cast(data_type)

    monkeypatch.setattr(documents, "json_document", raise_on_reparse)


def test_body_with_non_object_elements_is_parsed_once(spark, evaluate, only_variants):
    def extract_values(body):
        return documents.parse_json_objects(body, READING_JSON)["value"]

    cases = {
        ' [\n7, {"value": 1}]': [None, 1],
        '[{"value": 2} ,\t"a\\":"]': [2, None],
        "[{},[{}],null]": [None] * 3,
    }
    assert evaluate(extract_values, cases) == list(cases.values())
    with settings(spark, documents.LAST_KEY_COUNTS):
        assert evaluate(extract_values, ['[1, {"value": 1, "value": 2}]']) == [
            [None, 2]
        ]


def test_detects_malformed_json_after_non_object_element(evaluate):
    valid_json = '[7, {"value": 1.5, "unit": "k]W"}, [2]]'
    # Intentionally malformed inputs.
    malformed = [valid_json[:length] for length in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("]", " x", ",1", ',"0"]')
    ]
    malformed += [
        valid_json.replace("7", token)
        for token in ("NaN", "'a'", "07", "7,", '"\t"', "tru")
    ]
    assert set(evaluate(documents.json_array_size, malformed)) == {None}


def test_rejects_truncated_json(evaluate):
    valid_json = json.dumps(
        [{"value": "n/a", "unit": "k]W"}, {"value": 1.5, "extra": {"a": [1, [2]]}}]
    )
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    assert set(
        evaluate(lambda x: documents.parse_json_objects(x, READING_JSON), truncated)
    ) == {None}


@pytest.mark.parametrize("stray", [[], [7, "{}", [{}]]], ids=["objects", "mixed"])
def test_invalid_value_nulls_only_its_own_field(evaluate, stray):
    values = [1, 2.5, "n/a", "1.5", "NaN", None, True, [1], {"a": 1}]
    body = json.dumps([{"value": value, "unit": "kWh"} for value in values] + stray)
    (elements,) = evaluate(
        lambda x: documents.parse_json_objects(x, READING_JSON), [body]
    )
    records = elements[: len(values)]
    non_objects = elements[len(values) :]
    assert [record["value"] for record in records] == [1.0, 2.5] + [None] * 7
    assert {record["unit"] for record in records} == {"kWh"}
    assert non_objects == [None] * len(stray)
