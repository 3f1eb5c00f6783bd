from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterledger.llm import blocks as blocks_module
from meterledger.llm.arrays import decode_varints, encode_varints
from meterledger.llm.blocks import BlockStore
from meterledger.llm.words import RollingHash, Words, slice_batches
from tests.llm.corpus import create_documents_df, generate_text, records, words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x1fé😀 ", max_size=12), max_size=6)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data, offsets = encode_varints(np.array(values, np.int64))
    assert decode_varints(data).tolist() == values and offsets[-1] == len(data)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_do_not_cross_text_boundaries(texts):
    tokenized = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [word.decode() for word in tokenized.spellings.to_pylist()]
    assert [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words, texts))
    assert len(set(tokenized.hashes.tolist())) == len(set(tokens))


def test_rolling_hash_is_position_independent():
    hashes = Words(pa.array(["a b c x a b c b a c"])).hashes
    span_hashes = RollingHash(hashes)(np.array([0, 4, 7, 0]), np.array([3, 7, 10, 2]))
    assert span_hashes[0] == span_hashes[1] and len(set(span_hashes.tolist())) == 3


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 20)] + [None] * 40
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:3], [], texts[3:])
    ]
    slices = [chunk["text"].to_pylist() for chunk in slice_batches(batches, limit=1000)]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") + 64 for text in chunk[:-1]) < 1000 for chunk in slices
    )


def test_wide_keys_with_same_prefix_are_counted_separately(spark):
    def extract_keys(block):
        ids = block.rows["doc_id"].to_numpy().astype(np.uint64)
        return np.column_stack([np.full_like(ids, 7), ids % np.uint64(3)]), [
            None,
            ids < 5,
        ]

    def lookup_counts(block):
        totals = block.totals(0, extract_keys(block)[0])
        return pa.table(
            {"doc_id": block.rows["doc_id"], "all": totals[:, 0], "low": totals[:, 1]}
        )

    blocks = BlockStore(create_documents_df(spark, [(n, "") for n in range(10)]))
    actual = records(
        blocks.map(
            lookup_counts, "doc_id long, all long, low long", blocks.count(extract_keys)
        )
    )
    assert {(row["doc_id"] % 3, row["all"], row["low"]) for row in actual} == {
        (0, 4, 2),
        (1, 3, 2),
        (2, 3, 1),
    }


@pytest.mark.parametrize("fan_out", [2, 4, 1000])
def test_counts_are_independent_of_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(blocks_module, "FAN_OUT", fan_out)
    rows = [(n, generate_text(n, 40 * n, 400)) for n in range(40)]
    expected = Counter(word for _, text in rows for word in words(text))

    def extract_keys(block):
        return Words(block.rows["text"]).hashes, [None]

    def lookup_counts(block):
        tokenized = Words(block.rows["text"])
        return pa.table(
            {
                "word": tokenized.spellings.cast(pa.string()),
                "n": block.totals(0, tokenized.hashes)[:, 0],
            }
        )

    blocks = BlockStore(create_documents_df(spark, rows, partitions=5))
    counts_df = blocks.count(extract_keys)
    assert set(
        blocks.map(lookup_counts, "word string, n long", counts_df).collect()
    ) == set(expected.items())
    summary = counts_df.selectExpr("sum(`distinct`[0])", "sum(total[0])").first()
    assert summary == (len(expected), expected.total())
