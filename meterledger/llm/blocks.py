"""Count hashed keys across a corpus and join the counts back to the documents containing them.

One Spark row per n-gram would be many times the size of the corpus. Instead, documents are written
once as compressed blocks and keys are shuffled as arrays. Each block pre-aggregates its keys and sends
partial counts (``shares``) to each hash range, one task per range sums them, and the totals are
returned in request order. A key is shuffled once per block, regardless of its frequency.

When the number of ranges exceeds the fan-out limit, tree aggregation is used: partial counts first go
to coarser ranges, where combiners (``relay``) merge many blocks and forward the result as a block would.
This keeps the shuffled arrays large and each task's fan-in bounded at any corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    decode_varints,
    encode_varints,
)
from meterledger.llm.words import slice_batches
from meterledger.sources.scratch import ScratchTable

# Target amount of text per hash range, which yields at most about half a million keys.
TEXT_BYTES_PER_RANGE = 3 << 20
# Maximum number of ranges that one block or combiner sends to.
FAN_OUT = 1 << 14
# Rows are large and already compressed, so the Parquet writer must check its size after every row.
LARGE_ROWS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_BITS = 20
SHARES = "block long, place int, n_keys long, keys binary, data binary"
TOTALS = "block long, place int, data binary, distinct array<long>, total array<long>"


@dataclass(frozen=True)
class Block:
    """The rows of one block, plus its rows from each side input (``notes``) passed to ``BlockStore.map``."""

    id: int
    part: int
    rows: pa.RecordBatch
    notes: Sequence[pa.Table] = ()

    def row_keys(self) -> np.ndarray:
        """Return surrogate row keys that are unique across the corpus, regardless of document ids."""
        return self.id << ROW_BITS | np.arange(self.rows.num_rows)

    def totals(self, source: int, keys: np.ndarray) -> np.ndarray:
        """Return corpus-wide counts, one column per counter. ``keys`` must be exactly those that were counted."""
        if not len(keys):
            return np.zeros((0, 1), np.int64)
        distinct, inverse = _unique_keys(keys)
        counts = decode_varints(
            flatten_bytes(self.notes[source].sort_by("place")["data"])[0]
        )
        return counts.reshape(len(distinct), -1)[inverse]


# Returns a block's keys (one or two 64-bit words each) and, per counter, which keys to count (None for all).
KeyExtractor = Callable[[Block], tuple[np.ndarray, Sequence[np.ndarray | None]]]


class BlockStore:
    """DataFrames with a ``text`` column, written to shared storage. Each block holds rows from one DataFrame."""

    def __init__(self, *parts: DataFrame):
        self._spark = parts[0].sparkSession
        self._parts = len(parts)
        schema = "block long, text_bytes long, data binary"
        block_dfs = [
            df.mapInArrow(partial(_serialize_blocks, i, len(parts)), schema)
            for i, df in enumerate(parts)
        ]
        self._table = ScratchTable(
            reduce(DataFrame.union, block_dfs), "blocks", LARGE_ROWS
        )
        text_bytes = self._table.rows.agg(F.sum("text_bytes")).first()[0] or 0
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._ranges = max(2 * shuffle_partitions, text_bytes // TEXT_BYTES_PER_RANGE)

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: str | StructType,
        *notes: DataFrame,
        part: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block. ``notes`` are side inputs with ``block``, ``place`` and ``data`` columns."""
        n_parts, n_side_inputs = self._parts, len(notes)

        def filter_to_part(rows: DataFrame) -> DataFrame:
            return (
                rows if part is None else rows.where(F.col("block") % n_parts == part)
            )

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
                    yield from func(
                        Block(block_id, block_id % n_parts, _deserialize_block(data))
                    ).to_batches()

        def map_with_side_inputs(rows: pa.Table) -> pa.Table:
            source_ids = rows["source"].to_numpy()
            block_id = rows["block"][0].as_py()
            side_inputs = [
                rows.filter(source_ids == source_id)
                for source_id in range(n_side_inputs)
            ]
            return func(
                Block(
                    block_id,
                    block_id % n_parts,
                    _deserialize_block(rows["data"][source_ids.argmin()]),
                    side_inputs,
                )
            )

        blocks_df = filter_to_part(self._table.rows).select(
            "block", F.lit(0).alias("place"), "data"
        )
        if not notes:
            return blocks_df.mapInArrow(map_blocks, schema)
        tagged_dfs = [
            filter_to_part(df).select(
                "block", "place", "data", F.lit(source_id).alias("source")
            )
            for source_id, df in enumerate([blocks_df, *notes], -1)
        ]
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("block")
            .applyInArrow(map_with_side_inputs, schema)
        )

    def count(self, key_extractor: KeyExtractor, *notes: DataFrame) -> DataFrame:
        """Count keys across all blocks and return the side input that ``Block.totals`` reads.

        Summing its ``distinct`` and ``total`` arrays gives the distinct keys and occurrences per counter.
        """
        n_ranges = min(self._ranges, FAN_OUT)
        return self._totals(
            self.map(
                partial(_count_block_keys, key_extractor, n_ranges), SHARES, *notes
            ),
            n_ranges,
        ).rows

    def discard(self) -> None:
        self._table.discard()

    def _totals(self, shares: DataFrame, n_ranges: int) -> ScratchTable:
        if n_ranges == self._ranges:
            return written(
                shares.groupBy("place").applyInArrow(_reduce_counts, TOTALS), "counts"
            )
        combiners_per_range = -(-self._ranges // n_ranges)
        next_n_ranges = min(self._ranges, n_ranges * FAN_OUT)
        combiner_id = F.col("place").cast("long") * combiners_per_range + F.pmod(
            F.xxhash64("block"), F.lit(combiners_per_range)
        )
        partial_counts = written(shares.withColumn("relay", combiner_id), "shares")
        by_combiner = partial_counts.rows.groupBy("relay")
        totals = self._totals(
            by_combiner.applyInArrow(
                lambda rows: _combine_partial_counts(next_n_ranges, rows), SHARES
            ),
            next_n_ranges,
        )
        responses_df = by_combiner.cogroup(totals.rows.groupBy("block")).applyInArrow(
            _propagate_totals, TOTALS
        )
        result = written(responses_df, "counts")
        partial_counts.discard()
        totals.discard()
        return result


def written(rows: DataFrame, label: str) -> ScratchTable:
    """Materialize ``rows`` as a scratch table and free its shuffle files immediately, as they are never reused."""
    with _temporary_conf(rows.sparkSession, SHUFFLE_CLEANUP, "true"):
        return ScratchTable(
            rows, label, {"parquet.block.size": LARGE_ROWS["parquet.block.size"]}
        )


MaterializeFn = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables() -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame and reads it back. Its scratch tables are dropped on exit."""
    with ExitStack() as stack:

        def materialize(rows: DataFrame) -> DataFrame:
            table = written(rows, "work")
            stack.callback(table.discard)
            return table.rows

        yield materialize


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _serialize_blocks(
    part: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_index = TaskContext.get().partitionId() << 18
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch_index, batch in enumerate(slice_batches(batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        block_id = (base_index + batch_index) * parts + part
        data = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"block": [block_id], "text_bytes": [batch["text"].nbytes], "data": [data]}
        )


def _deserialize_block(data: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data.as_py(), options=options).read_next_batch()


def _unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, one per row, and the inverse index of each input key."""
    keys = keys[:, None] if keys.ndim == 1 else keys
    order = np.argsort(keys[:, 0])
    sorted_keys = keys.take(order, axis=0)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:, 0] != sorted_keys[:-1, 0]
    if (
        keys.shape[1] > 1
        and (~is_first[1:] & (sorted_keys[1:, 1] != sorted_keys[:-1, 1])).any()
    ):
        return np.unique(keys, axis=0, return_inverse=True)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _count_block_keys(
    key_extractor: KeyExtractor, n_ranges: int, block: Block
) -> pa.Table:
    keys, masks = key_extractor(block)
    distinct, inverse = _unique_keys(keys)
    indices_per_counter = (inverse if mask is None else inverse[mask] for mask in masks)
    counts = np.column_stack(
        [
            np.bincount(indices, minlength=len(distinct))
            for indices in indices_per_counter
        ]
    )
    return _partition_by_key_range(block.id, distinct, counts, n_ranges)


def _combine_partial_counts(n_ranges: int, shares: pa.Table) -> pa.Table:
    distinct, _, counts = _merge_partial_counts(shares)
    return _partition_by_key_range(
        shares["relay"][0].as_py(), distinct, counts, n_ranges
    )


def _reduce_counts(shares: pa.Table) -> pa.Table:
    _, inverse, totals = _merge_partial_counts(shares)
    return _build_count_responses(
        shares,
        totals.take(inverse, axis=0),
        np.count_nonzero(totals, axis=0),
        totals.sum(axis=0),
    )


def _propagate_totals(shares: pa.Table, responses: pa.Table) -> pa.Table:
    distinct, inverse, local_counts = _merge_partial_counts(shares)
    totals = decode_varints(
        flatten_bytes(responses.sort_by("place")["data"])[0]
    ).reshape(len(distinct), -1)
    summaries = (
        responses[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, local_counts.shape[1])
        .sum(axis=0)
        for name in ("distinct", "total")
    )
    return _build_count_responses(shares, totals.take(inverse, axis=0), *summaries)


def _partition_by_key_range(
    sender_id: int, distinct: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.Table:
    """Return one row of partial counts per non-empty hash range. Keys must be sorted in ascending order."""
    key_range_ids = (distinct[:, 0] >> np.uint64(32)) * np.uint64(
        n_ranges
    ) >> np.uint64(32)
    range_ids, sizes = np.unique(key_range_ids, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    return pa.table(
        {
            "block": np.full(len(range_ids), sender_id),
            "place": range_ids.astype(np.int32),
            "n_keys": sizes,
            "keys": to_binary_array(distinct.ravel(), offsets * distinct.shape[1]).cast(
                pa.binary()
            ),
            "data": _encode_counts(counts, offsets),
        }
    )


def _merge_partial_counts(
    shares: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse index of each input key, and the summed counts per distinct key."""
    n_keys = shares["n_keys"].to_numpy().sum()
    keys = np.require(
        flatten_bytes(shares["keys"])[0].view(np.uint64), requirements="A"
    )
    counts = decode_varints(flatten_bytes(shares["data"])[0]).reshape(n_keys, -1)
    distinct, inverse = _unique_keys(keys.reshape(n_keys, -1))
    sums = np.column_stack([np.bincount(inverse, weights) for weights in counts.T])
    return distinct, inverse, sums.astype(np.int64)


def _build_count_responses(
    shares: pa.Table, totals: np.ndarray, distinct: np.ndarray, total: np.ndarray
) -> pa.Table:
    """Return the key totals for each row of ``shares``. Only the first row includes the two summary arrays."""
    null_padding = [None] * (shares.num_rows - 1)
    return pa.table(
        {
            "block": shares["block"],
            "place": shares["place"],
            "data": _encode_counts(
                totals, lengths_to_offsets(shares["n_keys"].to_numpy())
            ),
            "distinct": [distinct.tolist(), *null_padding],
            "total": [total.tolist(), *null_padding],
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = encode_varints(counts.ravel())
    return to_binary_array(data, byte_offsets[offsets * counts.shape[1]]).cast(
        pa.binary()
    )
