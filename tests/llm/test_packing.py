import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterledger.llm import tokens
from meterledger.llm.matrices import to_matrices, best_fit_decreasing, pack_matrices
from meterledger.llm.online_packing import OpenBins, pack_online
from meterledger.llm.queries import packed_pieces, token_matrices, load_word_vocabulary
from meterledger.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    records,
    read_stored_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [*"aZé3.,'!<> \n\t  \u0085́中😀Σİ", "'s", "  ", "<|endoftext|>"]


def tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


def expected_pieces(rows, capacity: int) -> Counter:
    reference_tokenizer = tokenizer(TOKENIZER_FILES[0])
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = np.array(ids[start : start + capacity], "<u4")
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids.tobytes()),
            ] += 1
    return pieces


def assert_no_gaps(packed_rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoder(request) -> CachingEncoder:
    return CachingEncoder(Vocabulary.load(request.param, 1).definition)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for seed in range(4):
        text = generate_text(seed, 900)
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )


def test_rejects_tokenizer_with_cross_word_context(tmp_path):
    definition = json.loads(tokenizer(TOKENIZER_FILES[1]).to_str())
    definition["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load("other.json", 1, str(tmp_path))


def test_open_bins_uses_best_fit_and_closes_fullest_bin():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (5, 7, 2, 10)] == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
    ]
    assert [bins.place(length) for length in (6, 1)] == [(3, 0), (3, 6)]
    assert len(bins) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=16) - length)
    bins = best_fit_decreasing(lengths, 16)
    assert sorted(
        16 - sum(lengths[item] for item in items) for items in bins
    ) == sorted(free_space)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))


def test_online_packing_preserves_token_ids_for_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 15),
        (2, "a " * 16),
        (3, generate_text(3, 20_000)),
    ]
    packed_rows = records(
        pack_online(
            with_conflicting_columns(create_documents_df(spark, rows)),
            load_word_vocabulary(),
            16,
            open_bins=2,
        )
    )
    actual = Counter(
        (*(row[name] for name in list(row)[:4]), zlib.crc32(row["ids"]))
        for row in packed_rows
    )
    assert actual == expected_pieces(rows, 16)
    assert_no_gaps(packed_rows, 16)


def test_packed_sequences_are_nearly_full(spark, small_dir):
    packed_rows = records(packed_pieces(spark, small_dir))
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == expected_pieces(
        read_stored_rows(small_dir), 4096
    )
    assert (
        assert_no_gaps(packed_rows, 4096)
        <= 1.01 * sum(row["length"] for row in packed_rows) / 4096 + 1
    )


def decode_documents(sequences: pa.Table, capacity: int) -> list[tuple]:
    matrices = to_matrices(sequences)
    pieces_by_doc = defaultdict(dict)
    assert (
        matrices.input_ids.shape
        == matrices.position_ids.shape
        == (sequences.num_rows, capacity)
    )
    for ids, positions, offsets, row in zip(*matrices, sequences.to_pylist()):
        assert (
            offsets[0] == 0
            and offsets[-1] == row["n_tokens"]
            and set(ids[offsets[-1] :]) <= {50256}
        )
        for start, end, doc_id, piece in zip(
            offsets[:-1], offsets[1:], row["doc_ids"], row["pieces"], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces_by_doc[doc_id][piece] = ids[start:end].tolist()
    reference_tokenizer = tokenizer(TOKENIZER_FILES[1])
    ids_by_doc = {
        doc_id: [token_id for n in range(len(pieces)) for token_id in pieces[n]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert all(ids[-1] == 50256 for ids in ids_by_doc.values())
    return [
        (doc_id, reference_tokenizer.decode(ids[:-1], skip_special_tokens=False))
        for doc_id, ids in ids_by_doc.items()
    ]


def test_token_matrices_decode_to_original_texts(spark, small_dir):
    sequences = token_matrices(spark, small_dir).toArrow()
    assert Counter(decode_documents(sequences, 4096)) == Counter(
        read_stored_rows(small_dir)
    )
    assert (
        sequences.num_rows <= 1.01 * sum(sequences["n_tokens"].to_pylist()) / 4096 + 1
    )


def test_literal_eos_token_is_encoded_as_plain_text(spark, tmp_path):
    rows = [
        (1, "files end with <|endoftext|>, and this one goes on"),
        (2, "<|endoftext|>"),
    ]
    create_documents_df(spark, rows, partitions=1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequences = token_matrices(spark, str(tmp_path)).toArrow()
    unpadded_ids = to_matrices(sequences).input_ids[
        0, : sequences["n_tokens"][0].as_py()
    ]
    assert unpadded_ids.tolist().count(50256) == len(rows)
    assert sorted(decode_documents(sequences, 4096)) == rows


def test_packing_with_small_pools_is_lossless_for_edge_cases(spark):
    rng = random.Random(1)
    texts = (
        dict(EDGE_CASE_ROWS)
        | {n: generate_text(n, rng.randrange(2000)) for n in range(700)}
        | {700: generate_text(7, 30_000)}
    )
    documents = with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), (9006, texts[9006])], partitions=1)
    )
    sequences = pack_matrices(
        documents, Vocabulary.load(TOKENIZER_FILES[1], 50256), 512, pool_tokens=1000
    ).toArrow()
    assert dict(decode_documents(sequences, 512)) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    assert sum(sequences["doc_ids"].to_pylist(), []).count(9006) == 2
    assert len(set(sequences["sequence_id"].to_pylist())) == sequences.num_rows


@pytest.mark.parametrize("pack", [pack_online, pack_matrices])
def test_empty_input_returns_no_sequences(spark, pack):
    assert records(pack(create_documents_df(spark, []), load_word_vocabulary())) == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=200), st.integers(1, 6))
def test_open_bins_placement_matches_linear_scan(lengths, limit):
    bins = OpenBins(40, limit)
    free_space = {}
    next_bin_id = 0
    for length in lengths:
        # Break ties by treating the most recently used bin as the fuller one.
        fullest_first = sorted(reversed(free_space), key=free_space.get)
        bin_id = next(
            (
                candidate
                for candidate in fullest_first
                if free_space[candidate] >= length
            ),
            next_bin_id,
        )
        if bin_id == next_bin_id and length < 40 and len(free_space) == limit:
            del free_space[fullest_first[0]]
        space = free_space.pop(bin_id, 40)
        next_bin_id = max(next_bin_id, bin_id + 1)
        if space > length:
            free_space[bin_id] = space - length
        assert bins.place(length) == (bin_id, 40 - space)
