"""Tests for schema inference on unknown fields. The small property lists are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterledger.operators.inference import with_inferred_columns
from meterledger.operators.properties import cleanse_codes
from meterledger.queries.loads import infer_property_columns
from meterledger.queries.trial import read
from meterledger.schemas import PROPERTY, PROPERTY_FILE
from meterledger.sources.frames import create_small_df
from meterledger.sources.property_files import (
    select_listed_properties,
    parse_property_files,
)
from meterledger.sources.tables import CAMEL_CASE_NAMES
from tests.helpers import to_multiset


def listed(spark, *records: dict):
    files_df = create_small_df(
        spark,
        [(n, f"{n}.json", json.dumps(record)) for n, record in enumerate(records)],
        PROPERTY_FILE,
    )
    return select_listed_properties(parse_property_files(files_df, extra_fields=True))


def test_inferred_table_matches_spark_json_reader(spark, snapshot_dir, tmp_path):
    files_df = read(spark, snapshot_dir, "property_files")
    for file in files_df.join(
        parse_property_files(files_df).where("NOT malformed"), "file_id", "left_semi"
    ).collect():
        (tmp_path / f"{file.file_id}.json").write_text(file.file_text, encoding="utf-8")
    expected_df = spark.read.json(str(tmp_path), multiLine=True)
    expected_df = cleanse_codes(
        expected_df.withColumnsRenamed(
            {CAMEL_CASE_NAMES[name]: name for name in PROPERTY.names}
        )
    )

    inferred_df = infer_property_columns(spark, snapshot_dir)
    assert len(inferred_df.columns) > len(PROPERTY) and sorted(
        inferred_df.dtypes
    ) == sorted(expected_df.dtypes)
    row_json = F.to_json(F.struct(inferred_df.columns))
    assert to_multiset(inferred_df.select(row_json)) == to_multiset(
        expected_df.select(row_json)
    )


def test_edge_case_field_names_and_mixed_types_round_trip_through_parquet(
    spark, tmp_path
):
    record_a = {
        "Area": 1,
        "area": 12.5,
        "Property_Code": True,
        "a.b": "x",
        "OBJECT": {"k": 1, "K": [2]},
        "mixed": 7,
    }
    record_b = {
        "area": 3,
        "": [{"VOID": None}],
        "`VARIANT`: ": 10**22,
        "mixed": {"m": 1},
        "none": {},
        "list": [],
    }
    df = listed(
        spark,
        record_a | {"propertyCode": "A"},
        record_b | {"propertyCode": "B"},
        {"propertyCode": "C"},
    )
    with_inferred_columns(df).write.parquet(str(tmp_path / "typed"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "typed")).orderBy("property_code").collect()
    )
    assert [
        {name: value for name, value in row.asDict(True).items() if value is not None}
        for row in written_rows
    ] == [
        {
            "property_code": "A",
            "Area": 1,
            "area_2": 12.5,
            "Property_Code_2": True,
            "a.b": "x",
            "mixed": "7",
        }
        | {"OBJECT": {"K": [2], "k_2": 1}},
        {
            "property_code": "B",
            "area_2": 3.0,
            "_2": [{"VOID": None}],
            "`VARIANT`: ": Decimal(10**22),
        }
        | {"mixed": '{"m":1}', "none": "{}", "list": []},
        {"property_code": "C"},
    ]


def test_preserves_rows_without_extra_fields(spark):
    df = listed(spark, {"propertyCode": "A", "floors": 2}, {"propertyCode": "B"})
    legacy_df = df.withColumn(
        "extra_fields", F.when(F.col("property_code") == "A", F.col("extra_fields"))
    )
    assert to_multiset(
        with_inferred_columns(legacy_df).select("property_code", "floors")
    ) == to_multiset([("A", 2), ("B", None)])
    for no_extras_df in (df.where("property_code = 'B'"), df.limit(0)):
        assert to_multiset(with_inferred_columns(no_extras_df)) == to_multiset(
            no_extras_df.select(PROPERTY.names)
        )


def test_high_cardinality_keys_raise_instead_of_truncating_schema(spark):
    df = listed(spark, *({"meters": {f"M-{n}": n}} for n in range(10)))
    with pytest.raises(ValueError, match="11 different names"):
        with_inferred_columns(df, most_names=10)
