"""Fault-tolerant storage of intermediate results, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access and that is deleted when the application exits."""
    return _get_checkpoint_folder(spark).add_temporary_folder(label)


class ScratchTable:
    """A DataFrame materialized once in the checkpoint directory; ``rows`` reads the written files.

    Unlike caching, this truncates the lineage and gives the optimizer accurate size statistics.
    """

    def __init__(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ):
        spark = rows.sparkSession
        self._shared = _get_checkpoint_folder(spark)
        path = f"{self._shared.add_temporary_folder(label)}/rows"
        rows.write.options(**options or {}).parquet(path)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the files before the application exits. DataFrames derived from ``rows`` become unusable."""
        self._shared.remove_temporary_folders()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table that is kept until the application exits, and read it back."""
    return ScratchTable(rows, label).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()):
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterledger-"))
    return Folder(
        spark, spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    )
