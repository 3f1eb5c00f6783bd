"""File-backed reading table: compacted, bucketed history plus later loads partitioned by month."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.operators.joins import distinct_keys
from meterledger.schemas import PROPERTY_KEY, READING
from meterledger.sources.buckets import Buckets, History, Layout
from meterledger.sources.code_ranges import CodeRanges
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.folders import Folder
from meterledger.sources.parquet_table import ParquetTable, Version
from meterledger.sources.scratch import cached, materialize


class ReadingTable(ParquetTable):
    """A Parquet table whose base dataset may be bucketed (see ``Buckets``)."""

    looked_up_by = order_within_day = PROPERTY_KEY

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, READING, dated_by="recorded_date")
        self._layouts = Folder(spark, f"{self.path}/buckets")

    def history(self, days: Days = ALL_DAYS) -> History:
        current = self.version()
        buckets = current.adopted and Buckets.open(self.spark, current.adopted)
        if not buckets:
            return History(super().read(days))
        filtered_buckets = buckets.where(~current.replaced.contain(self.day))
        return History(self._scan(current.folders_of(days)), filtered_buckets).where(
            days.contain(self.day)
        )

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return self.history(days).rows

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Return the readings for the properties in ``keys`` (null-safe match), materialized to a scratch table.

        Bucket pruning opens only the relevant buckets, and predicate pushdown reads only the Parquet pages that
        may contain the property codes. The scan runs once, however often the result is used.
        """
        hash_column = {"property_hash": F.xxhash64(*PROPERTY_KEY)}
        with cached(keys.select(PROPERTY_KEY).distinct()) as properties_df:
            pruned_history = (
                self.history()
                .near(properties_df)
                .where(CodeRanges.of(properties_df).condition())
            )
            hashes_df = distinct_keys(
                properties_df.withColumns(hash_column), list(hash_column)
            )
            matched_df = pruned_history.rows.withColumns(hash_column).join(
                hashes_df, list(hash_column), "left_semi"
            )
            return materialize(matched_df.select(READING.names), "readings")

    def overwrite_in_buckets(self, rows: DataFrame, layout: Layout) -> None:
        """Overwrite the whole table, like ``overwrite``, bucketing the new rows by property."""
        self.overwrite_with(Buckets.of(self.conform(rows), layout))

    def overwrite_with(self, buckets: Buckets) -> None:
        """Overwrite the whole table with rows that are already bucketed."""
        current = self.version()
        path = f"{self._layouts.path}/{uuid4().hex}"
        buckets.save(path)
        self._commit(Version(current.number, adopted=path))

    def unused_folders(self) -> list[str]:
        layout_paths = (
            f"{self._layouts.path}/{name}" for name in self._layouts.names()
        )
        return [
            *super().unused_folders(),
            *(path for path in layout_paths if path != self.version().adopted),
        ]
