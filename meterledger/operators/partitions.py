"""Repartitioning helpers that bound the number of rows per task.

Spark sizes tasks by compressed input bytes. Readings take over ten times as much memory in a sort or a
hash table, and rows exploded after a shuffle take far more, so these stages are sized by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# About 150 MB of readings in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def fits_one_task(count: int) -> bool:
    return count <= ROWS_PER_TASK


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Repartition ``rows`` by ``key``, sized for a stage that holds or produces ``count`` rows in total."""
    if fits_one_task(count):
        return rows.repartition(*key)
    return repartition_to_core_multiple(rows, key, count / ROWS_PER_TASK)


def repartition_to_core_multiple(
    rows: DataFrame, key: Sequence[str], tasks: float
) -> DataFrame:
    """Repartition ``rows`` by ``key`` into at least ``tasks`` partitions.

    The partition count is rounded up to a multiple of the core count, so the last wave of tasks uses every core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores * math.ceil(tasks / num_cores), *key)
