"""Labelled integer vectors stored in Parquet blocks with zone maps, for exact top-k search within score windows.

Vectors are sorted along a Hilbert curve, so the few hundred in a block are close together and its zone map
is tight. A segment is a run of blocks that fits in one task's memory, stored as one table partition.

Each frequent label is sorted along the curve separately. The search for positives can then skip the blocks
of other labels even when the vectors are too evenly distributed for their bounds to prune anything.

1. Anchors are cogrouped with the zone maps only, one page of many segments at a time, to select candidate blocks.
2. Only candidate blocks are read, once each, and an anchor is shuffled only to the segments it selected.
3. Spark merges the per-segment top-k rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterledger.llm.arrays import to_list_array
from meterledger.llm.blocks import written
from meterledger.llm.hilbert import Curve
from meterledger.llm.visits import Cogroup, cogroup_in_arrow
from meterledger.llm.zone_maps import (
    ZoneMapBounds,
    TopKSpec,
    top_k_rows,
    to_padded_matrix,
)
from meterledger.sources.folders import Folder
from meterledger.sources.scratch import create_scratch_folder

BLOCK_ROWS = 512
# Approximate maximum number of vector components per segment: 64 MB if they fit in 16 bits. Segments shrink,
# down to a few blocks, if cores would otherwise be idle.
SEGMENT_COMPONENTS = 32 << 20
LEAST_SEGMENT_BLOCKS = 4
SEGMENTS_PER_PAGE = 16
# A label is frequent if it covers at least one in this many rows and fills a block. More runs would widen all zone maps.
MAX_LABEL_RUNS = 32
ANCHOR_BATCH_SIZE = 256
# Keep row groups small: Spark reads one row group at a time, and each row is a whole block.
ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "64"}

INTEGER = pa.int64()
INTEGERS = pa.list_(pa.int64())
ZONE_MAP_FIELDS = {
    "low": INTEGERS,
    "high": INTEGERS,
    "least_label": INTEGER,
    "greatest_label": INTEGER,
    "n_ids": INTEGER,
}
CONTENT_FIELDS = {"ids": INTEGERS, "labels": INTEGERS, "vectors": pa.binary()}
BLOCK_SCHEMA = pa.schema(
    {"block": pa.int32(), **ZONE_MAP_FIELDS, **CONTENT_FIELDS, "segment": pa.int32()}
)

ANCHOR_KEY = ["anchor_id", "digest"]
ROUTES_SCHEMA = (
    "anchor_id long, digest long, label long, vector array<long>, position array<long>, floors array<long>, "
    "ceilings array<long>, segment int, blocks array<int>"
)
MATCHES_SCHEMA = "anchor_id long, digest long, window long, vec_id long, score long"


class VectorBlocks:
    """Deduplicated rows of non-null ``vec_id``, ``label`` and ``vector``, written as blocks to shared scratch storage."""

    def __init__(
        self,
        vectors: DataFrame,
        block_rows: int = BLOCK_ROWS,
        segment_components: int = SEGMENT_COMPONENTS,
    ):
        spark = vectors.sparkSession
        n_rows, means, stddevs = _compute_moments(vectors)
        self.curve = Curve.through(means, stddevs)
        label_counts = (
            vectors.groupBy("label")
            .count()
            .where(F.col("count") >= max(n_rows / MAX_LABEL_RUNS, block_rows))
        )
        self.frequent_labels = sorted(label for label, _ in label_counts.collect())
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            n_rows // (LEAST_SEGMENT_BLOCKS * block_rows),
        )
        n_segments = max(
            math.ceil(n_rows * len(means) / segment_components), parallelism, 1
        )

        # Salt the range key with a hash so that Spark can split rows with the same position across segments.
        range_keys = "position", F.xxhash64("vec_id", "label", "vector")
        with_position = vectors.withColumn("position", self._position()).distinct()
        sorted_vectors = with_position.repartitionByRange(
            n_segments, *range_keys
        ).sortWithinPartitions("position")
        schema = from_arrow_schema(BLOCK_SCHEMA)
        folder = Folder(spark, f"{create_scratch_folder(spark, 'vectors')}/blocks")
        blocks = sorted_vectors.mapInArrow(
            partial(_build_blocks, len(means), block_rows), schema
        )
        blocks.write.options(**ROW_GROUP_OPTIONS).partitionBy("segment").parquet(
            folder.path
        )
        self.blocks = spark.read.schema(schema).parquet(folder.path)
        self.segments = 1 + max(
            (int(name.removeprefix("segment=")) for name in folder.names()), default=0
        )

    def routes(self, anchors: DataFrame, spec: TopKSpec) -> DataFrame:
        """Return one row per anchor and ``segment`` it must read.

        The union of ``blocks`` over a segment's rows is the set of its blocks that any anchor must read.
        Each anchor has the ``ANCHOR_KEY`` columns, a ``label``, a ``vector``, and inclusive score bounds in
        ``floors`` and ``ceilings``, with one element per window.
        """
        n_pages = math.ceil(self.segments / SEGMENTS_PER_PAGE)
        zone_maps = self.blocks.drop(*CONTENT_FIELDS).withColumn(
            "page", (F.col("segment") / SEGMENTS_PER_PAGE).cast("int")
        )
        queries = anchors.withColumn("position", self._position())
        queries = queries.withColumn(
            "page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
        return cogroup_in_arrow(
            zone_maps,
            queries,
            "page",
            partial(_select_candidate_blocks, spec),
            ROUTES_SCHEMA,
            n_pages,
            "position",
        )

    def search(self, anchors: DataFrame, spec: TopKSpec) -> DataFrame:
        """Return ``vec_id``, ``score`` and ``rank`` of the top rows matching ``spec``, per anchor and 0-based ``window``.

        Rows are ranked by descending score, with ties broken by ascending id. Rows with the anchor's own id are excluded.
        """
        routes = written(self.routes(anchors, spec), "routes").rows
        block_keys = routes.where(F.array_size("blocks") > 0).select(
            "segment", F.explode("blocks").alias("block")
        )
        blocks = self.blocks.join(block_keys.distinct(), ["segment", "block"], "semi")
        queries = routes.drop("blocks")
        matches = cogroup_in_arrow(
            blocks,
            queries,
            "segment",
            partial(_search_blocks, spec),
            MATCHES_SCHEMA,
            self.segments,
            "position",
        )
        rank_window = Window.partitionBy(*ANCHOR_KEY, "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= spec.count
        )

    def _position(self) -> Column:
        """Return a row's sort key: its label run (0 for all infrequent labels) and its Hilbert curve position."""
        label_run = F.array_position(
            F.lit(self.frequent_labels).cast("array<long>"), F.col("label")
        )
        return F.array(label_run, self.curve.position(F.col("vector")))


def _compute_moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each dimension's mean and standard deviation. There is always at least one dimension."""
    components = vectors.select(F.posexplode_outer("vector")).fillna(0)
    stats = (
        components.groupBy("pos")
        .agg(F.count("*"), F.mean("col"), F.stddev_pop("col"))
        .collect()
    )
    _, counts, means, stddevs = np.array(sorted(stats) or [(0, 0, 0, 0)], float).T
    return int(counts[0]), means, stddevs


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_rows = batch.num_rows - batch.num_rows % batch_size
        yield from (
            batch.slice(start, batch_size)
            for start in range(0, aligned_rows, batch_size)
        )
        remainder = [batch.slice(aligned_rows)] if aligned_rows < batch.num_rows else []
    yield from remainder


def _build_blocks(
    n_dims: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId()
    for block_id, rows in enumerate(_rebatch(batches, block_rows)):
        vectors = to_padded_matrix(rows["vector"], n_dims)
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        narrowest_dtype = np.min_scalar_type(
            min(vectors.min(), ~vectors.max(), -1)
        ).newbyteorder("<")
        zone_map = (
            vectors.min(axis=0),
            vectors.max(axis=0),
            labels.min(),
            labels.max(),
            len(np.unique(ids)),
        )
        block = (
            block_id,
            *zone_map,
            ids,
            labels,
            vectors.astype(narrowest_dtype).tobytes(),
            segment,
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(BLOCK_SCHEMA.names, block, strict=True))], BLOCK_SCHEMA
        )


def _select_candidate_blocks(
    spec: TopKSpec, cogroups: Iterator[Cogroup]
) -> Iterator[pa.RecordBatch]:
    for zone_maps, batches in cogroups:
        segments = zone_maps["segment"].to_numpy()
        blocks = zone_maps["block"].to_numpy()
        for anchors in _rebatch(batches, ANCHOR_BATCH_SIZE):
            bounds = ZoneMapBounds(zone_maps, anchors, spec)
            read_mask = bounds.must_read()
            queries = anchors.select([*ANCHOR_KEY, "label", "vector", "position"])
            for name, limits in (
                ("floors", bounds.floors),
                ("ceilings", bounds.ceilings),
            ):
                offsets = np.arange(len(limits) + 1) * limits.shape[1]
                queries = queries.append_column(
                    name, to_list_array(limits.ravel(), offsets)
                )
            for segment in np.unique(segments[read_mask.any(axis=0)]):
                block_indices = np.flatnonzero(segments == segment)
                routed = queries.filter(read_mask[:, block_indices].any(axis=1))
                block_lists = [
                    blocks[block_indices[read_mask[:, block_indices].any(axis=0)]],
                    *[None] * (routed.num_rows - 1),
                ]
                routed = routed.append_column(
                    "segment", pa.array(np.full(routed.num_rows, segment))
                )
                yield routed.append_column("blocks", pa.array(block_lists))


def _search_blocks(
    spec: TopKSpec, cogroups: Iterator[Cogroup]
) -> Iterator[pa.RecordBatch]:
    for blocks, batches in cogroups:
        for anchors in _rebatch(batches, ANCHOR_BATCH_SIZE):
            anchor_indices, *match_columns = top_k_rows(blocks, anchors, spec)
            keys = anchors.select(ANCHOR_KEY).take(anchor_indices).columns
            yield pa.record_batch(
                [*keys, *map(pa.array, match_columns)],
                [*ANCHOR_KEY, "window", "vec_id", "score"],
            )
