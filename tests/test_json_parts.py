"""Tests for reading large property files in chunks. All data, including the malformed files, is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from meterledger.sources import json_parts as splitter
from meterledger.sources.json_parts import json_parts
from meterledger.sources.property_files import parse_property_files, read_delivery
from tests.helpers import NO_BROADCASTS, to_multiset, collect_rows, settings

MALFORMED_ROW = (None, None, None, True)
# Fragments that could confuse a reader whose input split starts mid-file.
EDGE_CASE_FRAGMENTS = [
    "}",
    "{",
    "},{",
    '"},{"',
    "\\",
    '\\"',
    "\\\\}",
    "],[",
    ",",
    "ä",
    chr(0x1F3E0),
    "\n",
    " ",
]


def generate_listing(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)

    def random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 2, 5, 60])))

    return [
        {
            "propertyCode": f"K{n}",
            "x": [{random_text(): {"a": 1}}, {}],
            "locationName": random_text(),
            "propertyName": random_text(),
        }
        for n in range(count)
    ]


def parse_json_reference(content: str) -> list[tuple]:
    try:
        document = json.loads(content.removeprefix(chr(0xFEFF)))
    except ValueError:
        return [MALFORMED_ROW]
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return [MALFORMED_ROW]
    return [
        (*map(record.get, ("locationName", "propertyCode", "propertyName")), False)
        for record in records
    ]


def assert_matches_json_parser(
    spark, input_dir, contents: list[str], chunk_bytes: int, split_bytes: int
) -> None:
    for index, content in enumerate(contents):
        (input_dir / f"{index}.json").write_bytes(content.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        delivery_df = read_delivery(spark, str(input_dir), chunk_bytes)
    parsed_df = (
        delivery_df.select("file_id", "file_name")
        .distinct()
        .join(parse_property_files(delivery_df), "file_id")
    )
    expected = [
        (f"{index}.json", *row)
        for index, content in enumerate(contents)
        for row in parse_json_reference(content)
    ]
    assert to_multiset(parsed_df.drop("file_id")) == to_multiset(expected)
    assert delivery_df.count() > len(contents)


def test_valid_and_malformed_files_match_reference_parser(spark, tmp_path):
    records = generate_listing(1, 60)
    compact = json.dumps(records, separators=(",", ":"))
    pretty = json.dumps(records, indent=2, ensure_ascii=False)
    valid = [
        compact,
        pretty,
        chr(0xFEFF) + pretty.replace("\n", "\r\n") + "\r\n",
        "[]",
        f" {compact} ",
    ]
    single_object = json.dumps(
        {"propertyCode": "A", "parts": records, "propertyName": "}"}
    )
    valid += [single_object, chr(0xFEFF) + single_object, single_object + "\n"]
    midpoint = compact.index(',{"propertyCode":"K30"')
    malformed = [
        compact[:-1],
        compact[:midpoint],
        compact[:-40],
        compact + "}",
        compact + "]",
        f"{compact},{compact}",
    ]
    malformed += [
        compact[:midpoint] + fragment + compact[midpoint:]
        for fragment in (",", ",7", "]", "],[{}", ',"')
    ]
    malformed += [
        compact[:midpoint] + compact[midpoint + 1 :],
        compact[:-1] + ",]",
        f"[{compact}]",
        compact[1:],
        chr(0xFEFF),
    ]
    assert_matches_json_parser(
        spark, tmp_path, valid + malformed, chunk_bytes=300, split_bytes=7_001
    )


def test_truncations_and_single_char_deletions_match_reference_parser(spark, tmp_path):
    valid_json = json.dumps(
        [
            {"propertyCode": "A}", "x": {}},
            {},
            {"propertyName": '\\",{'},
            {"propertyCode": "B"},
        ]
    )
    truncations = [valid_json[:length] for length in range(len(valid_json) + 1)]
    deletions = [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    assert_matches_json_parser(
        spark, tmp_path, truncations + deletions, chunk_bytes=1, split_bytes=4_000
    )


def test_single_file_is_read_and_parsed_in_parallel(spark, tmp_path, monkeypatch):
    (tmp_path / "all.json").write_text(
        json.dumps(generate_listing(2, 8_000), separators=(",", ":"))
    )
    read_task_counts = []
    original_scratch_table = splitter.ScratchTable

    def scratch_table_spy(df, *args):
        read_task_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return original_scratch_table(df, *args)

    monkeypatch.setattr(splitter, "ScratchTable", scratch_table_spy)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    with settings(spark, split_conf | NO_BROADCASTS):
        delivery_df = read_delivery(
            spark, str(tmp_path / "all.json"), chunk_bytes=5_000
        )
        partition_counts_df = (
            parse_property_files(delivery_df).groupBy(F.spark_partition_id()).count()
        )
        rows_per_task = [count for _, count in collect_rows(partition_counts_df)]
    assert (
        read_task_counts[0] >= 8
        and len(rows_per_task) >= 2
        and sum(rows_per_task) == 8_000
    )
    assert delivery_df.agg(F.max(F.octet_length("file_text"))).first()[0] < 7_000


@pytest.mark.parametrize(("lost_quote", "has_parts"), [(False, True), (True, False)])
def test_missing_quote_does_not_merge_rest_of_file_into_one_part(
    spark, tmp_path, lost_quote, has_parts
):
    content = json.dumps([{"propertyCode": f"K{n}"} for n in range(2_000)])
    (tmp_path / "list.json").write_text(
        content.replace('"K5"', 'K5"') if lost_quote else content
    )
    with json_parts(
        spark, str(tmp_path), chunk_bytes=1_000, longest_part=5_000
    ) as parts_df:
        assert (parts_df.count() > 0) == has_parts
