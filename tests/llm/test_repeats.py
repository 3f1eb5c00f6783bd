import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterledger.llm.queries import repeated_passages
from meterledger.llm.repeats import high_level_symbols, remove_repeated_passages
from meterledger.llm.words import Words
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
    words,
)


def remove_repeats_reference(rows, size: int) -> list[tuple]:
    def sliding_windows(tokens):
        return zip(*(tokens[n:] for n in range(size)))

    counts = Counter(
        hash(window) for _, text in rows for window in sliding_windows(words(text))
    )
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        removed_positions = {
            n + k
            for n, window in enumerate(sliding_windows(tokens))
            if counts[hash(window)] > 1
            for k in range(size)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                " ".join(w for n, w in enumerate(tokens) if n not in removed_positions),
            )
        )
    return results


def collect_cleaned_rows(spark, rows, size: int) -> Counter:
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)),
        size,
        keep_spacing=False,
    )
    return Counter(tuple(row.values()) for row in records(result.drop("removed")))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 1000])
def test_passage_symbols_are_independent_of_surrounding_text(alphabet):
    rng = random.Random(alphabet)

    def random_words(length: int) -> list[str]:
        return [
            f"w{rng.randrange(alphabet)}"
            for _ in range(length)
            for _ in range(rng.choice([1, 1, 2]))
        ]

    def get_passage_symbols(passage: list[str]) -> set[tuple]:
        prefix = random_words(rng.randrange(20))
        hashes = Words(
            pa.array([" ".join(prefix + passage + random_words(rng.randrange(20)))])
        ).hashes
        symbols = high_level_symbols(hashes, 35)
        in_passage = (symbols.low >= len(prefix)) & (
            symbols.high <= len(prefix) + len(passage)
        )
        return set(
            zip(
                symbols.name[in_passage].tolist(),
                (symbols.start[in_passage] - len(prefix)).tolist(),
            )
        )

    symbol_count = 0
    for _ in range(150):
        passage = random_words(35)[:35]
        symbol_count += len(expected := get_passage_symbols(passage))
        assert expected == get_passage_symbols(passage)
    assert symbol_count or alphabet == 1


def test_symbols_are_sparse_but_cover_most_windows():
    hashes = Words(pa.array([generate_text(1, 20_000)])).hashes
    symbols = high_level_symbols(hashes, 35)
    covered = np.zeros(len(hashes), bool)
    for low, high in zip(symbols.low, symbols.high):
        covered[max(high - 35, 0) : low + 1] = True
    assert len(symbols.name) < 0.2 * len(hashes) and covered.mean() > 0.9


def test_removes_injected_and_periodic_repeats_with_edge_case_rows(spark, awkward_rows):
    min_length_passage = generate_text(501, 35)
    short_passage = generate_text(502, 34)
    injected_texts = [
        f"a {min_length_passage} b",
        f"c {min_length_passage.replace(' ', chr(10))} d",
        f"e {short_passage} f",
        f"g {short_passage} h",
        min_length_passage.upper(),
        " ".join(min_length_passage.split()[:20]),
        " ".join(min_length_passage.split()[20:]),
        f"{generate_text(503, 60)} i {generate_text(503, 60)}",
        "x " * 35,
        "y " * 36,
        "p q r " * 30 + "s",
    ]
    rows = (
        awkward_rows
        + list(enumerate(injected_texts, 100))
        + [(200, generate_text(504, 90))] * 2
    )
    assert collect_cleaned_rows(spark, rows, 35) == Counter(
        remove_repeats_reference(rows, 35)
    )


@pytest.mark.parametrize("size", [1, 12])
def test_matches_reference_on_random_texts_with_three_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(90)))) for n in range(60)]
    assert collect_cleaned_rows(spark, rows, size) == Counter(
        remove_repeats_reference(rows, size)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " top\n\nx y z\tend\n"),
        (2, "x y z"),
        (3, "x  y z  own  words x y z"),
        (4, " "),
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(
            remove_repeated_passages(create_documents_df(spark, rows, 1), 3)
        )
    }
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == {
        1: " top\n\nend\n",
        2: "",
        3: "own  words ",
        4: "",
    }
    assert rows_by_id[3]["removed"] == [{"start": 0, "end": 3}, {"start": 5, "end": 8}]
    assert records(remove_repeated_passages(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_full_table(spark, small_dir):
    expected = remove_repeats_reference(read_stored_rows(small_dir), 35)
    digests = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
    assert (
        Counter(
            tuple(row.values())[:4]
            for row in records(repeated_passages(spark, small_dir))
        )
        == digests
    )
