"""A sharded inverted index with compressed posting lists and block-max scores.

Each shard covers consecutive documents read by a single task, so building the index needs no shuffle.
A shard is stored in Parquet as one row of document metadata plus one row per term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    decode_varints,
    parent_indices,
    concat_ranges,
    segment_sums,
    encode_varints,
)
from meterledger.llm.columns import select_id_and_text
from meterledger.llm.words import slice_batches

# Building a shard takes roughly 15 times its text size in working memory.
SHARD_BYTES = 16 << 20
SHARDS_PER_TASK = 1 << 24
POSTINGS_PER_BLOCK = 128
TERMS_PER_BATCH = 50_000
# A term is a run of ASCII alphanumeric or non-ASCII characters.
IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "n_docs": pa.int64(),
        "blocks": pa.binary(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "norms": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integer arithmetic, so results do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def norms(
        self, lengths: np.ndarray, all_documents: int, all_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization term for the denominator in ``compute_impacts``.

        Uses Python integers because the intermediate product can overflow 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * self.b_percent * all_documents // all_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return a term's unweighted contribution to each document's score, at most 1,000,000."""
    return 1_000_000_000 * frequencies // (1_000 * frequencies + norms)


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in order, ASCII-lowercased, and the term count per text. Null texts have no terms."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_term = IS_TERM_BYTE[data]
    after_delimiter = np.concatenate([[True], ~in_term])
    after_delimiter[offsets] = True
    is_term_start = in_term & after_delimiter[:-1]
    term_bytes = data[in_term]
    return to_binary_array(
        term_bytes, np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    ), segment_sums(is_term_start, offsets)


def write_index(
    documents: DataFrame,
    path: str,
    scoring: Bm25 = Bm25(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write a full-text inverted index to a new directory and return it as read back from ``path``.

    A first pass computes the average document length so that block-max scores are exact. Terms are stored
    unhashed. Texts that are null or have no terms are skipped and excluded from the document count.
    Duplicate rows and rows with a null id are each indexed as a separate document. Empty input yields an
    empty index. Other columns are ignored.
    """
    text_df = select_id_and_text(documents)
    counts_df = text_df.select("text").mapInArrow(_sizes, "documents long, terms long")
    all_documents, all_terms = counts_df.agg(F.sum("documents"), F.sum("terms")).first()
    compute_norms = partial(
        scoring.norms, all_documents=all_documents, all_terms=all_terms
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() * SHARDS_PER_TASK
        for shard, batch in enumerate(slice_batches(batches, shard_bytes), first_shard):
            terms, lengths = extract_terms(batch["text"])
            if len(terms):
                doc_ids = batch["doc_id"].filter(lengths > 0)
                lengths = lengths[lengths > 0]
                shard_norms = compute_norms(lengths)
                yield _build_index_batch(
                    shard,
                    n_docs=[len(lengths)],
                    doc_ids=[doc_ids.to_pylist()],
                    norms=[shard_norms],
                )
                posting_lists = _build_index_batch(
                    shard, **build_posting_lists(terms, lengths, shard_norms)
                )
                yield from (
                    posting_lists.slice(start, TERMS_PER_BATCH)
                    for start in range(0, len(posting_lists), TERMS_PER_BATCH)
                )

    text_df.mapInArrow(build_shards, from_arrow_schema(INDEX_SCHEMA)).write.option(
        "parquet.block.size", 32 << 20
    ).parquet(path)
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path)


def build_posting_lists(
    terms: pa.Array, lengths: np.ndarray, norms: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Build the columns that back a ``PostingList``, with one row per distinct ``term`` in a shard.

    Each posting is two varints: the delta-encoded document index, which restarts from 0 in each block,
    and the term frequency. Each block header holds the last document index, the end byte offset and the
    maximum impact.
    """
    encoded_terms = terms.dictionary_encode()
    pairs = encoded_terms.indices.to_numpy().astype(np.int64) * len(
        lengths
    ) + parent_indices(lengths_to_offsets(lengths))
    pairs, frequencies = np.unique(pairs, return_counts=True)
    term_ids, doc_indices = np.divmod(pairs, len(lengths))
    list_offsets = lengths_to_offsets(np.bincount(term_ids))
    block_starts = np.flatnonzero(
        (np.arange(len(pairs)) - list_offsets[term_ids]) % POSTINGS_PER_BLOCK == 0
    )
    block_ends = np.append(block_starts[1:], len(pairs))

    deltas = np.diff(doc_indices, prepend=0)
    deltas[block_starts] = doc_indices[block_starts]
    data, varint_offsets = encode_varints(
        np.column_stack([deltas, frequencies]).ravel()
    )
    byte_offsets = varint_offsets[::2]
    max_impacts = np.maximum.reduceat(
        compute_impacts(frequencies, norms[doc_indices]), block_starts
    )
    blocks = np.column_stack(
        [
            doc_indices[block_ends - 1],
            byte_offsets[block_ends]
            - byte_offsets[list_offsets[term_ids[block_starts]]],
            max_impacts,
        ]
    )
    return {
        "term": encoded_terms.dictionary,
        "n_docs": np.diff(list_offsets),
        "blocks": to_binary_array(
            blocks.astype("<u4").ravel(),
            3 * np.searchsorted(block_starts, list_offsets),
        ),
        "postings": to_binary_array(data, byte_offsets[list_offsets]),
    }


class PostingList:
    """The postings of one term in one shard. Block lookups and score bounds need no decompression."""

    def __init__(self, n_docs: int, blocks: bytes, postings: bytes, norms: np.ndarray):
        self._lasts, end_offsets, max_impacts = (
            np.frombuffer(blocks, "<u4").astype(np.int64).reshape(-1, 3).T
        )
        self._bytes = np.concatenate([[0], end_offsets])
        self._data = np.frombuffer(postings, np.uint8)
        self._norms = norms
        self._n_docs = n_docs
        # Documents past the last posting map to an empty sentinel block.
        self.maxima = np.append(max_impacts, 0)
        self.maximum = int(max_impacts.max())
        self.n_blocks = len(max_impacts)
        self.n_decompressed = 0

    def blocks_of(self, doc_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lasts, doc_indices)

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and impacts in ``blocks``, which must not contain duplicates."""
        blocks = blocks[blocks < self.n_blocks]
        self.n_decompressed += len(blocks)
        starts = self._bytes[blocks]
        values = decode_varints(
            self._data[concat_ranges(starts, self._bytes[blocks + 1] - starts)]
        )
        block_sizes = np.minimum(
            self._n_docs - blocks * POSTINGS_PER_BLOCK, POSTINGS_PER_BLOCK
        )
        cumulative_deltas = lengths_to_offsets(values[::2])
        doc_indices = cumulative_deltas[1:] - np.repeat(
            cumulative_deltas[lengths_to_offsets(block_sizes)[:-1]], block_sizes
        )
        return doc_indices, compute_impacts(values[1::2], self._norms[doc_indices])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, lengths = extract_terms(batch["text"])
        yield pa.record_batch(
            {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
        )


def _build_index_batch(shard: int, **columns) -> pa.RecordBatch:
    n_rows = len(columns["n_docs"])
    columns["shard"] = np.full(n_rows, shard)
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in INDEX_SCHEMA.names}
    ).cast(INDEX_SCHEMA)
