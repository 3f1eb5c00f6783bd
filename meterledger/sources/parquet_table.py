"""A versioned table stored as plain Parquet folders.

Spark's overwrite mode deletes a folder before writing the new rows, so a failed job loses the
table. Instead, every write goes to a new folder and is then committed by adding a small JSON
manifest that lists the folders in the new table version::

    readings/data/3f9a.../month=2024-03-01/part-00000.parquet
    readings/versions/00000007.json

Files are never modified in place or deleted. A failed write leaves the table unchanged, and
readers of an earlier version can finish.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterledger.functions.dates import month_start
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.folders import Folder
from meterledger.sources.frames import create_empty_df
from meterledger.sources.table import Table

MONTH_COLUMN = "month"
UNDATED_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Table manifest: the table's own data folders, plus a base dataset (``adopted``) minus its overwritten days."""

    number: int = 0
    folders: tuple[str, ...] = ()
    adopted: str | None = None
    replaced: Days = Days()
    label: str | None = None

    def folders_of(self, days: Days) -> list[str]:
        return [name for name in self.folders if _partition_overlaps(name, days)]

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        fields = json.loads(text)
        spans = tuple(
            tuple(map(date.fromisoformat, s)) for s in fields["replaced"]["spans"]
        )
        replaced_days = Days(spans, fields["replaced"]["undated"])
        return cls(
            **fields | {"folders": tuple(fields["folders"]), "replaced": replaced_days}
        )


class ParquetTable(Table):
    """A table stored at ``path``, partitioned by calendar month of the ``dated_by`` column if one is given."""

    # Secondary sort columns within each file, applied after the date.
    order_within_day: list[str] = []

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
    ):
        super().__init__(spark, schema, dated_by)
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._last_seen = Version()

    def version(self) -> Version:
        """Return the current version. Version numbers are contiguous, so an exponential search finds the latest."""
        number, step = self._last_seen.number, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._last_seen.number:
            self._last_seen = Version.from_json(
                self._versions.read(_version_file_name(number))
            )
        return self._last_seen

    def create_if_missing(self) -> None:
        current = self.version()
        if current.number == 0:
            self._commit(current)

    def adopt(self, dataset_path: str) -> "ParquetTable":
        """Initialize a new table with an existing Parquet dataset as its read-only base."""
        if self.version().number:
            raise FileExistsError(f"{self.path} is a table already")
        self._commit(Version(adopted=Folder(self.spark, dataset_path).path))
        return self

    def start_as(self, source_table: "ParquetTable") -> None:
        """Initialize a new table as a clone of ``source_table``. Its base dataset is shared, not copied."""
        copied_folders = self._write(source_table.written_since(Version()))
        self._commit(replace(source_table.version(), number=0, folders=copied_folders))

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        current = self.version()
        folders = current.folders_of(days)
        if current.adopted:
            df = self.conform(
                self.spark.read.schema(self.schema).parquet(current.adopted)
            )
            if current.replaced:
                df = df.where(~current.replaced.contain(self.day))
            if folders:
                df = df.unionByName(self._scan(folders))
        else:
            df = self._scan(folders)
        return df if days == ALL_DAYS else df.where(days.contain(self.day))

    def days_of(self, df: DataFrame) -> Days:
        current = self.version()
        # Reading an empty table is free, so skip scanning the DataFrame for its dates.
        return super().days_of(df) if current.folders or current.adopted else ALL_DAYS

    def written_since(self, since_version: Version) -> DataFrame:
        return self._scan(
            sorted(set(self.version().folders) - set(since_version.folders))
        )

    def append(self, df: DataFrame) -> DataFrame:
        current = self.version()
        new_folders = self._write(df)
        self._commit(replace(current, folders=current.folders + new_folders))
        return self._scan(list(new_folders))

    def overwrite(
        self, df: DataFrame, days: Days = ALL_DAYS, label: str | None = None
    ) -> None:
        """Overwrite the rows for ``days``, rewriting only the affected month partitions.

        ``label`` is stored with the version, so a caller can later check whether a given
        write was committed.
        """
        current = self.version()
        if days == ALL_DAYS:
            self._commit(Version(current.number, self._write(df), label=label))
            return
        affected_folders = current.folders_of(days)
        if affected_folders:
            retained_df = self._scan(affected_folders).where(~days.contain(self.day))
            df = retained_df.unionByName(self.conform(df))
        folders = tuple(
            name for name in current.folders if name not in affected_folders
        ) + self._write(df)
        replaced_days = current.replaced | days if current.adopted else Days()
        self._commit(
            replace(current, folders=folders, replaced=replaced_days, label=label)
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions and failed writes. Delete them only while no job is running."""
        referenced = {name.partition("/")[0] for name in self.version().folders}
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/data/{name}" for name in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> tuple[str, ...]:
        folder_name = uuid4().hex
        target_path = f"{self.path}/data/{folder_name}"
        df = self.conform(df)
        if not self.dated_by:
            df.write.parquet(target_path)
            return (folder_name,)
        df = df.withColumn(MONTH_COLUMN, month_start(self.day))
        # Sort by date to enable data skipping on date-filtered reads.
        sorted_df = df.sortWithinPartitions(
            MONTH_COLUMN, self.dated_by, *self.order_within_day
        )
        sorted_df.write.partitionBy(MONTH_COLUMN).parquet(target_path)
        return tuple(
            f"{folder_name}/{partition}"
            for partition in Folder(self.spark, target_path).names()
        )

    def _commit(self, pending_version: Version) -> None:
        next_version = replace(pending_version, number=pending_version.number + 1)
        self._versions.add(
            _version_file_name(next_version.number), next_version.to_json()
        )
        self._last_seen = next_version


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _partition_overlaps(folder: str, days: Days) -> bool:
    return days == ALL_DAYS or days.touch_month(month_of(folder))


def month_of(folder: str) -> date | None:
    month = folder.rpartition("=")[2]
    return None if month == UNDATED_MONTH else date.fromisoformat(month)
