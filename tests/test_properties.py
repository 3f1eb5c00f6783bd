import json
import random

import pytest

from meterledger.operators import properties
from meterledger.operators.components import connected_components
from meterledger.schemas import TEXT, nullable_columns
from meterledger.sources.frames import create_small_df
from meterledger.sources.property_files import parse_property_files, read_delivery
from tests.helpers import to_multiset, create_properties_df, collect_rows

# (raw code, expected codes without trimming, expected codes with trimming)
CODE_SPLIT_CASES = [
    (None, [], []),
    ("", [], []),
    ("A", ["A"], ["A"]),
    ("A,B", ["A", "B"], ["A", "B"]),
    ("A, B ja C", ["A", " B", "C"], ["A", "B", "C"]),
    ("A,", ["A", ""], ["A"]),
    ("A, ja B", ["A", "", "B"], ["A", "B"]),
    ("A,ja B", ["A", "ja B"], ["A", "ja B"]),
    ("A JA B", ["A JA B"], ["A JA B"]),
    (" ", [" "], []),
    ("A,A", ["A", "A"], ["A", "A"]),
]


@pytest.mark.parametrize("trim", [False, True])
def test_codes_are_split_into_rows(spark, trim):
    properties_df = create_properties_df(
        spark, [(case[0], repr(case[0]), None) for case in CODE_SPLIT_CASES]
    )
    expected = [
        (code, repr(case[0]), None)
        for case in CODE_SPLIT_CASES
        for code in case[1 + trim]
    ]
    assert to_multiset(
        properties.cleanse_codes(properties_df, trim=trim)
    ) == to_multiset(expected)


def test_key_audit_counts_duplicated_keys_not_duplicate_rows(spark):
    properties_df = create_properties_df(
        spark, [("A", None, "x")] * 3 + [("A", None, "y"), ("A", "L", None)]
    )
    assert collect_rows(properties.audit_keys(properties_df)) == [
        ("code", 1, 1, False),
        ("code_location", 2, 1, False),
        ("whole_row", 3, 1, False),
    ]
    custom_keys = {
        "name": ["property_name"],
        "both": ["property_name", "location_name"],
    }
    assert collect_rows(
        properties.audit_keys(properties_df.distinct(), custom_keys)
    ) == [
        ("name", 3, 0, True),
        ("both", 3, 0, True),
    ]


def test_json_files_in_a_directory_are_parsed_independently(spark, tmp_path):
    payload = {
        "locationName": "Pohjoinen ä",
        "propertyCode": "A,B",
        "propertyName": None,
        "x": {},
    }
    row = ("Pohjoinen ä", "A,B", None, False)
    corrupt_row = (None, None, None, True)
    # The malformed files are synthetic.
    files = {
        "plain.json": (json.dumps([payload, payload], indent=2), [row, row]),
        "windows.json": (
            chr(0xFEFF) + json.dumps([payload], indent=1).replace("\n", "\r\n"),
            [row],
        ),
        "lone.json": (json.dumps(payload, ensure_ascii=False), [row]),
        "none.json": ("[]", []),
        "cut.json": (json.dumps([payload, payload])[:-9], [corrupt_row]),
        "two.json": (json.dumps(payload) + "," + json.dumps(payload), [corrupt_row]),
        "numbers.json": ("[{}, 1]", [corrupt_row]),
        "page.json": ("<html></html>", [corrupt_row]),
        "empty.json": ("", [corrupt_row]),
        "a b+ä%41.json": ("", [corrupt_row]),
        "c d+ö%42.json": ("<html>", [corrupt_row]),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content.encode())

    delivery_df = read_delivery(spark, str(tmp_path))
    parsed_df = delivery_df.select("file_id", "file_name").join(
        parse_property_files(delivery_df), "file_id"
    )
    expected = [(name, *row) for name, (_, rows) in files.items() for row in rows]
    assert to_multiset(parsed_df.drop("file_id")) == to_multiset(expected)


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(120)]
    edges += [("hub", f"spoke{i}") for i in range(60)] * 2 + [("alone", "alone")]
    edges += [(f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(60)]
    expected: list[set[str]] = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [g for g in expected if g not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    edges_df = create_small_df(spark, edges, nullable_columns(source=TEXT, target=TEXT))
    actual: dict[str, list[str]] = {}
    for node, component in collect_rows(connected_components(edges_df)):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(g) for g in expected if len(g) > 1
    )


def test_code_and_location_with_same_text_are_distinct_nodes(spark):
    rows = [
        ("A", "X", None),
        ("B", "X", None),
        ("B", "Y", None),
        ("X", "A", None),
        (" ", "A", None),
    ]
    assert to_multiset(
        properties.find_connected_properties(create_properties_df(spark, rows))
    ) == to_multiset(
        [
            ("A", "X", "A", 2, 2),
            ("B", "X", "A", 2, 2),
            ("B", "Y", "A", 2, 2),
            ("X", "A", "X", 1, 1),
        ]
    )
