"""A merge-on-read change log and compaction helpers for streaming tables."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger.schemas import BOOLEAN, LONG, nullable_columns
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.parquet_table import ParquetTable, month_of

# Compact a month only after this many batches have appended to it, to amortize the rewrite cost.
BATCHES_PER_COMPACTION = 500


def get_months_to_compact(table: ParquetTable) -> Days:
    """Return the months due for compaction. A table without a date column is compacted as a whole."""
    folders = table.version().folders
    if not table.dated_by:
        return ALL_DAYS if len(folders) >= BATCHES_PER_COMPACTION else Days()
    due_months = {
        month
        for month, count in Counter(map(month_of, folders)).items()
        if count >= BATCHES_PER_COMPACTION
    }
    return Days(
        tuple((month, month) for month in due_months - {None}), None in due_months
    ).whole_months()


def append_batch(table: ParquetTable, batch_df: DataFrame) -> None:
    """Append a micro-batch, then compact any months fragmented by too many appends."""
    table.append(batch_df)
    if months := get_months_to_compact(table):
        table.overwrite(table.read(months), months)


class ChangeLog:
    """An append-only change log whose reads return the latest row for each ``key``.

    The latest row is the greatest by the ``order_by`` columns, with ties going to the later write.
    Applying a change is therefore idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        log_schema = StructType(
            [*schema, *nullable_columns(revision=LONG, withdrawn=BOOLEAN)]
        )
        self.log = ParquetTable(spark, path, log_schema, dated_by)
        self._columns = schema.names
        self._key = list(key)
        self._newest_by = list(order_by)

    def read(
        self, days: Days = ALL_DAYS, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows for ``days``, optionally filtered by a semi join with ``keys_df``."""
        changes_df = self.log.read(days)
        if keys_df is not None:
            changes_df = changes_df.join(keys_df, keys_df.columns, "left_semi")
        return self._current(changes_df).select(self._columns)

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert rows. A row with ``withdrawn`` set to true is a tombstone that deletes its key."""
        if "withdrawn" not in changes_df.columns:
            changes_df = changes_df.withColumn("withdrawn", F.lit(False))
        revision = self.log.version().number + 1
        self.log.append(changes_df.withColumn("revision", F.lit(revision)))
        if months := get_months_to_compact(self.log):
            self.compact(months)

    def compact(self, days: Days = ALL_DAYS) -> None:
        """Rewrite the months covering ``days``, keeping only the current rows."""
        months = days if days == ALL_DAYS else days.whole_months()
        self.log.overwrite(self._current(self.log.read(months)), months)

    def _current(self, changes_df: DataFrame) -> DataFrame:
        order_cols = [*self._newest_by, "revision"]
        value_cols = [
            column
            for column in changes_df.columns
            if column not in (*self._key, *order_cols)
        ]
        latest_df = changes_df.groupBy(self._key).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("last")
        )
        return latest_df.select(*self._key, "last.*").where(~F.col("withdrawn"))
