"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

from meterledger.llm.personal_data import find_personal_data, mask_personal_data
from meterledger.llm.queries import personal_data_spans
from tests.llm.corpus import (
    create_documents_df,
    records,
    read_stored_rows,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_digits = (
        sum(divmod(digit << n % 2, 10))
        for n, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def spans_by_text(spark, texts) -> dict[str, list[tuple]]:
    rows = records(
        find_personal_data(create_documents_df(spark, list(enumerate(texts))))
    )
    return {
        row["text"]: [tuple(span.values()) for span in row["spans"]] for row in rows
    }


def test_spans_match_reference_patterns(spark, awkward_rows):
    rng = random.Random(2)
    fragments = [
        *"a.@-+ _%(😀é\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "+1 555",
        "4111",
        "1111 ",
        CARD,
        "9.9.9.9",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = awkward_rows[:-1] + list(enumerate([*texts, "😀 a@b.c, " * 700]))
    actual = records(
        find_personal_data(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert Counter(
        (
            row["doc_id"],
            tuple(
                (s["kind"], s["start"], s["end"])
                for s in row["spans"]
                if s["kind"] in REFERENCE_RULES
            ),
        )
        for row in actual
    ) == Counter((doc_id, find_reference_spans(text)) for doc_id, text in rows)


def test_long_inputs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    texts = [
        "a" * 400_000 + " @",
        "1 " * 200_000,
        "7" * 400_000,
        "x@y" + ".z" * 100_000,
        "1." * 3 + "0" * 50_000,
    ]
    actual = spans_by_text(spark, texts)
    assert [[span[0] for span in actual[text]] for text in texts] == [
        [],
        [],
        [],
        ["email"],
        ["ip"],
    ]


def test_validates_checksums_and_adjusts_score_by_context(spark):
    key = "f9a1" * 10
    expected = {
        f"paid {CARD}": [("card", 5, 24, 0.7)],
        f"visa {CARD}": [("card", 5, 24, 1.0)],
        f"order {CARD}": [("card", 6, 25, 0.45)],
        "visa 4111 1111 1111 1112": [],
        f"to {IBAN}.": [("iban", 3, 30, 0.8)],
        f"iban {IBAN.replace('82', '83')}": [],
        "call 212-555-0187": [("local_phone", 5, 17, 0.6)],
        "recall 212-555-0187": [],
        "078-05-1120 (SSN)": [("ssn", 0, 11, 0.8)],
        "invoice 078-05-1120": [],
        f'token = "{key}"': [("secret", 9, 49, 0.6)],
        f"commit {key}": [],
    }
    assert spans_by_text(spark, expected) == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        f"😀 a@b.c and {CARD}\n10.0.0.1": "😀 [EMAIL] and [CARD]\n[IP]",
        "é +1 10.20.30.40 555 é": "é [PHONE] é",
        "1.2.3.4@b.c!": "[IP]!",
        "a@b.c " * 300: "[EMAIL] " * 300,
        "version 2.0 of 2024": "version 2.0 of 2024",
        "": "",
        None: None,
    }
    documents = with_conflicting_columns(
        create_documents_df(spark, list(enumerate(expected)))
    ).selectExpr("*", "7L AS n_chars")
    result = mask_personal_data(documents, length_column="n_chars")
    assert result.dtypes == documents.dtypes
    assert [
        (row["text"], row["n_chars"], row["spans"])
        for row in records(result.orderBy("doc_id"))
    ] == [
        (text, None if text is None else len(text), "mine")
        for text in expected.values()
    ]
    assert records(mask_personal_data(documents.limit(0))) == []


def test_query_covers_full_table_without_python_udfs_or_shuffles(spark, snapshot_dir):
    result = personal_data_spans(spark, snapshot_dir)
    assert not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    for doc_id, text in read_stored_rows(snapshot_dir):
        spans, row = find_reference_spans(text), rows_by_id.pop(doc_id)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row["spans"].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
    assert not rows_by_id


def test_masks_ibans_and_card_numbers_regardless_of_trailing_text(spark):
    # These are test numbers published by banks.
    expected = {
        "iban ES91 2100 0418 4502 0005 1332 12 May": "iban [IBAN] 12 May",
        "iban BE68 5390 0754 7034 OPEN now": "iban [IBAN] OPEN now",
        "iban MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban [IBAN]",
        "card 4111 1111 1111 1111 12/27": "card [CARD_DETAILS]",
        "pay 3782-822463-10005 1/2027 1234.": "pay [CARD_DETAILS].",
        "card 4111 1111 1111 1112 11/27": "card 4111 1111 1111 1112 11/27",
    }
    result = mask_personal_data(create_documents_df(spark, list(enumerate(expected))))
    assert {row["doc_id"]: row["text"] for row in records(result)} == dict(
        enumerate(expected.values())
    )
