"""Read a landing directory as a stream and run a job on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchJob = Callable[[DataFrame, int], None]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, splitting any backlog into micro-batches."""
    # A glob pattern can match a directory or a single file; a plain path must be a directory.
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{parent or '.'}/{{{name}}}")
        .select(schema.names)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: BatchJob, mode: str = "append"
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .foreachBatch(process_batch)
            .start()
        )
