"""Range-partition documents into shards of nearly equal byte size using sampled splitters, as in sample sort.

A row's key is a hash of its text followed by a hash of its id. This randomizes row order and keeps duplicate
texts adjacent, while still allowing a very large group of duplicates to be split. Splitters divide the keys
into many small ranges; a shard is a run of consecutive ranges, and each range's rows are numbered in one task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.arrays import lengths_to_offsets
from meterledger.llm.columns import uniform, unique_column_name
from meterledger.sources.scratch import ScratchTable

ID_BITS = 24
RANGES_PER_SHARD, SAMPLES_PER_RANGE = 128, 16
# A range is split when it exceeds this multiple of its target weight.
OVERSIZE_FACTOR = 2
# To keep duplicate texts together, a boundary may move by this fraction of a shard or half the largest row.
GROUP_TOLERANCE = 0.01
# A row's weight is its size plus this fraction of the mean size, so a range of empty texts is bounded too.
ROW_WEIGHT = 0.25


@dataclass(frozen=True)
class KeyRanges:
    """Statistics of the non-empty key ranges, in key order."""

    least: np.ndarray
    greatest: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest_row: np.ndarray


def assign_shards(
    documents: DataFrame, shards: int = 8, range_bytes: int = 256 << 20
) -> DataFrame:
    """Add each row's ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (gapless index within the shard).

    Only a few statistics per range are collected to the driver, and a range holds at most about ``range_bytes``
    regardless of the shard count. A shard deviates from its target size by at most a few percent, or by the
    size of the largest document.

    A null text has size 1, and long texts are never split. Duplicate texts go to the same shard unless that would
    skew the shard sizes. Rows with the same id and text, including null ids, get adjacent slots. With fewer
    rows than shards some shards are empty, and empty input gives empty output. Other columns are preserved;
    one with the same name as an output column is replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    id_bits = F.xxhash64("doc_id").bitwiseAND((1 << ID_BITS) - 1)
    key = F.xxhash64(text).bitwiseAND(-1 << ID_BITS).bitwiseOR(id_bits)

    keys = ScratchTable(documents.select(key.alias("key"), size.alias("size")), "keys")
    ranges = split_into_ranges(keys.rows, shards * RANGES_PER_SHARD, range_bytes)
    keys.discard()
    shard_ids = _assign_ranges_to_shards(ranges, shards)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    key_col = unique_column_name(documents, "key")
    range_col = unique_column_name(documents, "place")
    keyed = documents.withColumns({key_col: key, "size": size})
    range_info = {
        "range": np.arange(len(shard_ids)),
        "shard": shard_ids,
        "slot": first_slot,
    }
    with_range = keyed.withColumn(
        range_col, lookup_range(F.col(key_col), ranges.least[1:], **range_info)
    )
    row_number = F.row_number().over(
        Window.partitionBy(F.col(range_col)["range"]).orderBy(key_col, "doc_id")
    )
    output_columns = {
        "shard": F.col(range_col)["shard"].cast("int"),
        "slot": F.col(range_col)["slot"] + row_number - 1,
    }
    return with_range.withColumns(output_columns).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def lookup_range(key: Column, splitters: np.ndarray, **columns: np.ndarray) -> Column:
    """Return a struct of the ``columns`` values for the key's range. Each splitter is a range's inclusive lower bound."""

    def lookup(keys: pa.Array) -> pa.Array:
        index = np.searchsorted(splitters, keys.to_numpy(), "right")
        return pa.StructArray.from_arrays(
            [values[index] for values in columns.values()], list(columns)
        )

    ddl_fields = (
        f"{name} {'double' if values.dtype.kind == 'f' else 'long'}"
        for name, values in columns.items()
    )
    return F.arrow_udf(lookup, ", ".join(ddl_fields))(key)


def split_into_ranges(keys: DataFrame, min_ranges: int, range_bytes: int) -> KeyRanges:
    """Compute range statistics from ``key`` and ``size``, splitting oversized ranges until none remain."""
    splitters = np.zeros(0, np.int64)
    ranges = _compute_range_stats(keys, F.lit(0))
    total_bytes = ranges.size.sum()
    total_rows = ranges.rows.sum()
    row_weight = float(ROW_WEIGHT * total_bytes / max(total_rows, 1))
    target = float(
        min((total_bytes + row_weight * total_rows) / min_ranges, range_bytes)
    )
    while True:
        oversized = ranges.size + row_weight * ranges.rows > OVERSIZE_FACTOR * target
        oversized &= ranges.least < ranges.greatest
        if not oversized.any():
            return ranges
        weight = F.col("size") + row_weight
        rate = lookup_range(
            F.col("key"),
            ranges.least[1:],
            rate=oversized * (SAMPLES_PER_RANGE / target),
        )["rate"]
        sampled_rows = keys.where(
            uniform(F.col("key"), F.lit(len(splitters))) < rate * weight
        )
        # Each sampled key represents at least one sampling interval of weight; rows with equal keys are sampled together.
        sample = sampled_rows.groupBy("key").agg(
            F.greatest(F.sum(weight), F.lit(target / SAMPLES_PER_RANGE))
        )
        new_splitters = _choose_splitters(
            *(column.to_numpy() for column in sample.toArrow().sort_by("key").columns),
            target,
        )
        # Always split an oversized range at its maximum key, so the loop terminates regardless of the sample.
        splitters = np.unique(
            np.concatenate([splitters, new_splitters, ranges.greatest[oversized]])
        )
        range_ids = np.arange(len(splitters) + 1)
        ranges = _compute_range_stats(
            keys, lookup_range(F.col("key"), splitters, number=range_ids)["number"]
        )


def _compute_range_stats(keys: DataFrame, range_id: Column) -> KeyRanges:
    aggregates = F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    stats = keys.groupBy(range_id.alias("range")).agg(*aggregates)
    return KeyRanges(
        *(column.to_numpy() for column in stats.toArrow().sort_by("range").columns[1:])
    )


def _choose_splitters(
    keys: np.ndarray, weights: np.ndarray, target: float
) -> np.ndarray:
    """Choose a splitter after every ``target`` of weight, aligned to its duplicate group's start unless already used."""
    crosses_target = np.diff(np.cumsum(weights) // target, prepend=0) > 0
    starts = keys[crosses_target]
    hot_keys = keys[weights >= target]
    group_starts = starts >> ID_BITS << ID_BITS
    already_used = np.concatenate([[False], group_starts[1:] == group_starts[:-1]])[
        : len(group_starts)
    ]
    return np.concatenate(
        [np.where(already_used, starts, group_starts), hot_keys, hot_keys + 1]
    )


def _assign_ranges_to_shards(ranges: KeyRanges, shards: int) -> np.ndarray:
    """Return each range's shard, placing boundaries where the cumulative bytes are closest to an even split."""
    byte_offsets = lengths_to_offsets(ranges.size)
    is_group_boundary = np.ones(len(byte_offsets), bool)
    is_group_boundary[1:-1] = (
        ranges.greatest[:-1] >> ID_BITS != ranges.least[1:] >> ID_BITS
    )
    shard_bytes = byte_offsets[-1] / shards
    target_offsets = shard_bytes * np.arange(1, shards)

    def find_nearest(candidates: np.ndarray) -> np.ndarray:
        midpoints = (byte_offsets[candidates[1:]] + byte_offsets[candidates[:-1]]) / 2
        return candidates[np.searchsorted(midpoints, target_offsets)]

    closest = find_nearest(np.arange(len(byte_offsets)))
    group_aligned = find_nearest(np.flatnonzero(is_group_boundary))
    tolerance = max(
        GROUP_TOLERANCE * shard_bytes, ranges.largest_row.max(initial=0) / 2
    )
    boundaries = np.where(
        np.abs(byte_offsets[group_aligned] - target_offsets) <= tolerance,
        group_aligned,
        closest,
    )
    return np.searchsorted(np.sort(boundaries), np.arange(len(ranges.size)), "right")
