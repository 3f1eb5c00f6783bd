"""Tests for reading compressed property files."""

import bz2
import gzip
import json

from meterledger.sources.property_files import parse_property_files, read_delivery
from tests.helpers import to_multiset


def test_compressed_files_parse_to_same_rows_as_uncompressed(spark, tmp_path):
    properties = [
        {"propertyCode": f"K{n}", "locationName": "Ä }, {"} for n in range(60)
    ]
    single_object = json.dumps(properties[0])
    malformed_rows = [(None, True)]
    cases = {
        "lone": (single_object, [("K0", False)]),
        "lone_with_mark_and_line_end": (f"\ufeff{single_object}\n", [("K0", False)]),
        "list": (
            json.dumps(properties, indent=1),
            [(f"K{n}", False) for n in range(60)],
        ),
        # Synthetic malformed JSON: a missing closing brace, an extra one, and a truncated array.
        "unclosed": (single_object[:-1], malformed_rows),
        "overclosed": (json.dumps(properties) + "}", malformed_rows),
        "broken_off": (f"[{single_object}, {{", malformed_rows),
        "empty": ("", malformed_rows),
    }
    expected = []
    for extension, compress in {
        "json": bytes,
        "json.gz": gzip.compress,
        "json.bz2": bz2.compress,
    }.items():
        for name, (text, rows) in cases.items():
            (tmp_path / f"{name}.{extension}").write_bytes(compress(text.encode()))
            expected += [(f"{name}.{extension}", *row) for row in rows]
    files_df = read_delivery(spark, str(tmp_path), chunk_bytes=500).selectExpr(
        "file_name AS file_id", "file_text"
    )
    assert to_multiset(
        parse_property_files(files_df).select("file_id", "property_code", "malformed")
    ) == to_multiset(expected)
