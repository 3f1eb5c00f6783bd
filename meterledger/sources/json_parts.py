"""Read arbitrarily large JSON arrays of objects in parallel by splitting files at element boundaries.

1. Spark's text source splits the files on closing braces, and each task concatenates the segments into chunks.
2. A chunk may start inside or outside a string, so a structural summary (``OUTLINE``) is computed for both
   cases: the net change in brace depth and the position of the first outermost comma.
3. Cumulative sums over a file's summaries resolve each chunk's string state and depth without using the text.
4. If that comma separates two top-level elements, the array is closed there and a new one is opened.

A file is a well-formed array if and only if all its parts are well-formed and, if there are several, none is
empty. This module therefore does no validation: a corrupt file may be split anywhere, and the parser detects it.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterledger.sources.scratch import ScratchTable

CHUNK_BYTES = 256 << 10
# No split points are found after an unbalanced quote. Reject oversized parts rather than collect them in one task.
LONGEST_PART = 128 << 20
# Keep row groups small: Spark reads a whole row group at a time, and these rows are large.
FEW_ROWS = {"parquet.block.row.count.limit": "64", "parquet.enable.dictionary": "false"}
# The text source strips the byte order mark, but the file size still includes it.
BYTE_ORDER_MARK_BYTES = 3
# File extensions that the text source decompresses.
COMPRESSED = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

OUTLINE = pa.struct(
    [("rise", pa.int64()), ("comma", pa.int64()), ("comma_depth", pa.int64())]
)
CHUNKS = (
    "path string, file_size long, split long, number long, data binary, length long, quotes long, "
    "outlines array<struct<rise: long, comma: long, comma_depth: long>>"
)
QUOTE, COMMA, OPENING, CLOSING = b'",{}'


@contextmanager
def json_parts(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    longest_part: int = LONGEST_PART,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per part: the file's ``path``, its number of ``parts`` and the part's ``text``.

    The DataFrame is valid only inside the ``with`` block. A file that fits in one chunk is a single part,
    unchanged except that any byte order mark is stripped. Empty files and files with a part larger than
    ``longest_part`` bytes produce no rows. Each compressed file is decompressed by a single task unless its
    codec is splittable, and its parts are then distributed like any others.
    """
    segments_df = spark.read.text(path, lineSep="}").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "binary(value)",
    )
    chunks = ScratchTable(
        segments_df.mapInArrow(partial(_build_chunks, chunk_bytes), CHUNKS),
        "chunks",
        FEW_ROWS,
    )
    try:
        metadata_df = chunks.rows.drop("data")
        if any(re.search(COMPRESSED, name) for name in segments_df.inputFiles()):
            metadata_df = _with_uncompressed_sizes(metadata_df, path)
        yield _concat_fragments(
            chunks.rows,
            _split_into_fragments(_find_split_points(metadata_df), longest_part),
        )
    finally:
        chunks.discard()


def _with_uncompressed_sizes(chunks_df: DataFrame, path: str) -> DataFrame:
    """Replace ``file_size`` with the uncompressed size for chunks of compressed files.

    Splits on opening braces, because splitting on closing braces cannot detect one at the very end of a file.
    """
    text_df = chunks_df.sparkSession.read.text(path, lineSep="{").where(
        F.col("_metadata.file_name").rlike(COMPRESSED)
    )
    size = F.sum(F.octet_length("value") + 1) - 1
    sizes_df = text_df.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        size.alias("unpacked")
    )
    return chunks_df.join(sizes_df, "path", "left").withColumn(
        "file_size", F.coalesce("unpacked", "file_size")
    )


def _find_split_points(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's corrected ``length``, the ``part`` it starts in, and its split offset ``cut``, if any."""
    file_window = Window.partitionBy("path")
    preceding = file_window.orderBy("split", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding), F.lit(0))

    resolved_df = chunks_df.withColumns(
        {
            "outline": F.get("outlines", (sum_preceding("quotes") % 2).cast("int")),
            "offset": sum_preceding("length"),
            "total": F.sum("length").over(file_window),
        }
    )
    is_boundary = (
        sum_preceding("outline.rise") + F.col("outline.comma_depth") == 0
    ) & (F.col("offset") > 0)
    # A closing brace was appended to every segment. Only the file size shows whether the file really ends in one.
    extra_brace = F.expr(
        f"offset + length = total AND file_size - total NOT IN (0, {BYTE_ORDER_MARK_BYTES})"
    )
    df = resolved_df.withColumn("cut", F.when(is_boundary, F.col("outline.comma")))
    return df.withColumns(
        {
            "length": F.col("length") - extra_brace.cast("long"),
            "part": F.count("cut").over(preceding),
        }
    )


def _split_into_fragments(split_points_df: DataFrame, longest_part: int) -> DataFrame:
    """Return the byte ranges before and after each chunk's split point, with the brackets that replace the comma."""
    before = "struct(part, '' AS opening, 0L AS start, coalesce(cut, length) AS bytes, nvl2(cut, ']', '') AS closing)"
    after = "struct(part + 1 AS part, '[' AS opening, cut + 1 AS start, length - cut - 1 AS bytes, '' AS closing)"
    fragments_df = split_points_df.selectExpr(
        "path", "split", "number", f"inline(array({before}, {after}))"
    ).dropna()
    file_window = Window.partitionBy("path")
    df = fragments_df.withColumn(
        "part_bytes", F.sum("bytes").over(Window.partitionBy("path", "part"))
    )
    df = df.withColumns(
        {
            "longest": F.max("part_bytes").over(file_window),
            "parts": F.max("part").over(file_window) + 1,
        }
    )
    return df.where(F.col("longest") <= longest_part)


def _concat_fragments(chunks_df: DataFrame, fragments_df: DataFrame) -> DataFrame:
    join_keys = ["path", "split", "number"]
    text = F.expr(
        "concat(opening, string(substring(data, int(start + 1), int(bytes))), closing) AS text"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "number", text)))
    grouped = (
        chunks_df.select(*join_keys, "data")
        .join(fragments_df, join_keys)
        .groupBy("path", "parts", "part")
    )
    return grouped.agg(F.array_join(sorted_fragments["text"], "").alias("text")).drop(
        "part"
    )


def _build_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive segments of the same input split into chunks, numbered in the task's read order."""
    chunk_numbers = count()
    for batch in batches:
        paths, _, splits, segments = batch.columns
        chunk_ids = (
            np.cumsum(pc.binary_length(segments).to_numpy() + 1, dtype=np.int64)
            // chunk_bytes
        )
        is_new_split = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        starts = 1 + np.flatnonzero(
            is_new_split.to_numpy(zero_copy_only=False) | (np.diff(chunk_ids) > 0)
        )
        for start, end in pairwise([0, *starts, batch.num_rows]):
            data = b"}".join([*segments[start:end].to_pylist(), b""])
            quote_count, summaries = _scan_json_structure(data)
            file_metadata = {
                name: batch[name][start : start + 1]
                for name in ("path", "file_size", "split")
            }
            chunk = {
                "number": [next(chunk_numbers)],
                "data": [data],
                "length": [len(data)],
                "quotes": [quote_count],
            }
            yield pa.record_batch(
                file_metadata
                | chunk
                | {"outlines": pa.array([summaries], pa.list_(OUTLINE))}
            )


def _scan_json_structure(data: bytes) -> tuple[int, list[tuple]]:
    """Return the unescaped quote count and an ``OUTLINE`` for each start state: outside a string, then inside."""
    chars = np.frombuffer(data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    offsets = np.flatnonzero(
        (chars == QUOTE) | (chars == COMMA) | (chars == OPENING) | (chars == CLOSING)
    )
    tokens = chars[offsets]
    quote_counts = np.cumsum(tokens == QUOTE)
    summaries = []
    for starts_in_string in (0, 1):
        outside_string = quote_counts % 2 == starts_in_string
        depths = np.cumsum(outside_string & (tokens == OPENING)) - np.cumsum(
            outside_string & (tokens == CLOSING)
        )
        commas = np.flatnonzero(outside_string & (tokens == COMMA))
        if len(commas):
            outermost_comma = commas[depths[commas].argmin()]
            summaries.append(
                (depths[-1], offsets[outermost_comma], depths[outermost_comma])
            )
        else:
            summaries.append((depths[-1], None, None))
    return int(quote_counts[-1]), summaries
