"""Access to a snapshot: a folder that stores the input tables by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterledger import schemas
from meterledger.sources import tables
from meterledger.sources.buckets import History
from meterledger.sources.parquet_table import ParquetTable

TABLES = {
    "property_files": schemas.PROPERTY_FILE,
    "raw_properties": schemas.PROPERTY,
    "stored_properties": schemas.PROPERTY,
    "chosen_properties": schemas.PROPERTY,
    "api_responses": schemas.RESPONSE,
    "history_responses": schemas.RESPONSE,
    "api_records": schemas.RECORD,
    "stored_readings": schemas.READING,
}

DAILY_JOB_TABLES = {
    "stored_properties": tables.property_table,
    "stored_readings": tables.reading_table,
    "api_responses": tables.response_table,
}


@dataclass(frozen=True)
class Snapshot:
    """A folder of input tables, each stored as a Parquet file or folder named ``NAME.parquet``.

    Versioned tables maintained by the daily job are stored in ``NAME`` instead and take precedence,
    so the job's own folder can also be queried.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def kept_table(self, table_name: str) -> ParquetTable:
        return DAILY_JOB_TABLES[table_name](self.spark, f"{self.folder}/{table_name}")

    def read(self, table_name: str) -> DataFrame:
        if self._is_kept(table_name):
            return self.kept_table(table_name).read()
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    def history(self) -> History:
        """Return the reading history, including its buckets if the table is versioned and has been compacted."""
        table_name = "stored_readings"
        return (
            self.kept_table(table_name).history()
            if self._is_kept(table_name)
            else History(self.read(table_name))
        )

    def fork(self, table_name: str, path: str) -> ParquetTable:
        """Create a writable clone of the given table at ``path``."""
        forked_table = DAILY_JOB_TABLES[table_name](self.spark, path)
        if self._is_kept(table_name):
            forked_table.start_as(self.kept_table(table_name))
        else:
            forked_table.adopt(self.path(table_name))
        return forked_table

    def _is_kept(self, table_name: str) -> bool:
        return (
            table_name in DAILY_JOB_TABLES
            and self.kept_table(table_name).version().number > 0
        )
