from itertools import chain, count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterledger.llm.fingerprints import (
    EMPTY_SENTINEL,
    Fingerprinter,
    add_fingerprints,
    fingerprint_to_hex,
)
from meterledger.llm.words import HASH_BASES, Words, splitmix64
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import shingles


def compute_estimation_errors(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> np.ndarray:
    pairs_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    similarity = fingerprinter.likeness(
        *(fingerprinter.fingerprint(F.col(name)) for name in "ab")
    )
    estimates = records(pairs_df.withColumn("likeness", similarity))
    shingle_sets = [(shingles(row["a"], 5), shingles(row["b"], 5)) for row in estimates]
    assert all(0 <= row["likeness"] <= 1 for row in estimates)
    return np.array(
        [
            row["likeness"] - len(a & b) / len(a | b)
            for row, (a, b) in zip(estimates, shingle_sets)
        ]
    )


@pytest.mark.parametrize(("length", "bits"), [(20, 4), (1500, 4), (300, 1), (300, 8)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, length, bits):
    texts = [generate_text(n, length) for n in range(200)]
    pairs = [
        (text, apply_random_edits(text, n, 1 + n % (1 + length // 15)))
        for n, text in enumerate(texts)
    ]
    errors = compute_estimation_errors(spark, Fingerprinter(bits=bits), pairs)
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        compute_estimation_errors(
            spark, Fingerprinter(), [(f"a{n}", f"b{n}") for n in range(300)]
        ).max()
        < 0.1
    )


def test_densification_uses_same_probe_sequence_for_all_texts():
    min_hashes = np.full((3, 256), EMPTY_SENTINEL)
    min_hashes[0, :100] = min_hashes[2, :100] = np.arange(100)
    min_hashes[1, :10] = np.arange(10)
    dense, sparse, dense_copy = Fingerprinter()._densified(min_hashes)
    assert (
        (dense == dense_copy).all()
        and dense.max() < 100
        and set(sparse.tolist()) == set(range(10))
    )
    assert (sparse[dense < 10] == dense[dense < 10]).all()


def test_edge_case_rows_get_full_length_fingerprints(spark, awkward_rows):
    longest_text = awkward_rows[-1][1]
    rows = [
        *awkward_rows,
        (1000, " ONE\n"),
        (1001, longest_text[: len(longest_text) // 2]),
    ]
    fingerprinted_df = add_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = records(
        fingerprinted_df.select(
            "doc_id", "row", fingerprint_to_hex(F.col("fingerprint")).alias("hex")
        )
    )
    hex_by_id = {row["doc_id"]: row["hex"] for row in actual}
    assert len(actual) == len(rows) and {
        (len(row["hex"]), row["row"]) for row in actual
    } == {(256, "mine")}
    assert (
        hex_by_id[9001]
        == hex_by_id[9002]
        == hex_by_id[9003]
        != hex_by_id[9004]
        == hex_by_id[1000]
    )
    assert (
        0.35 < np.mean([a == b for a, b in zip(hex_by_id[8000], hex_by_id[1001])]) < 0.7
    )
    assert records(add_fingerprints(create_documents_df(spark, []))) == []


def test_fingerprints_match_reference_implementation():
    def hash64(value: int) -> int:
        return int(splitmix64(np.array([value % 2**64], np.uint64))[0])

    def reference_fingerprint(text: str) -> list[int]:
        min_hashes = {}
        for value in sorted(
            Words(pa.array([text]), fold_case=True).shingles(5)[0].tolist()
        ):
            min_hashes.setdefault(value >> 56, value)
        nibbles = []
        for bin_index in range(256):
            probes = chain(
                [bin_index],
                (hash64(bin_index * HASH_BASES[0] + step) >> 56 for step in count(1)),
            )
            nibbles.append(
                hash64(
                    next(min_hashes[probe] for probe in probes if probe in min_hashes)
                    + bin_index
                )
                & 15
            )
        return nibbles

    texts = [generate_text(length, length) for length in (7, 30, 200, 3_000)]
    for text, packed in zip(
        texts, Fingerprinter().of_texts(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            word >> shift & 15 for word in packed for shift in range(0, 64, 4)
        ] == reference_fingerprint(text)
