"""Streaming cogroup of bounded-size index partitions with any number of queries.

A join would duplicate a partition for every query, and a regular cogroup would hold all of a partition's
queries in memory. Here both sides are shuffled once and sorted so that a task loads an index partition
first and then streams its queries.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The rows of one index partition and an iterator over its query batches.
Cogroup = tuple[pa.Table, Iterator[pa.RecordBatch]]


def cogroup_in_arrow(
    index_df: DataFrame,
    queries_df: DataFrame,
    key: str,
    func: Callable[[Iterator[Cogroup]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    num_partitions: int | None = None,
    sort_col: str | None = None,
) -> DataFrame:
    """Cogroup both DataFrames on the integer column ``key`` and apply ``func`` to each task's cogroups.

    If ``num_partitions`` is given, each key from 0 up to that number gets its own task; otherwise Spark
    sizes the tasks by bytes. Queries are sorted by ``sort_col``. Keys present on only one side are skipped.
    """

    def nest_in_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*df.columns).alias(name))

    union_df = nest_in_struct(index_df, "part").unionByName(
        nest_in_struct(queries_df, "visitor"), allowMissingColumns=True
    )
    partitioned_df = (
        union_df.repartitionById(num_partitions, F.col(key))
        if num_partitions
        else union_df.repartition(key)
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        key, F.col("part").isNull(), *([f"visitor.{sort_col}"] if sort_col else [])
    )
    return sorted_df.mapInArrow(lambda batches: func(_iter_cogroups(batches)), schema)


def _iter_cogroups(batches: Iterator[pa.RecordBatch]) -> Iterator[Cogroup]:
    index_key = index_table = None
    for (key, is_query), runs in groupby(_iter_key_runs(batches), lambda run: run[0]):
        group_batches = (batch for _, batch in runs)
        if not is_query:
            index_key = key
            index_table = pa.Table.from_batches(group_batches).combine_chunks()
        elif key == index_key:
            yield index_table, group_batches


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        keys = batch[0].to_numpy()
        is_query = batch["part"].is_null().to_numpy(zero_copy_only=False)
        starts = 1 + np.flatnonzero((np.diff(keys) != 0) | np.diff(is_query))
        for start, end in pairwise([0, *starts, batch.num_rows]):
            rows = batch["visitor" if is_query[start] else "part"][start:end]
            yield (keys[start], is_query[start]), pa.RecordBatch.from_struct_array(rows)
