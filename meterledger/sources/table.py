"""Common table interface for the load jobs, backed by either files or a SQL database."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from meterledger.functions.dates import utc_day
from meterledger.sources.buckets import History
from meterledger.sources.days import ALL_DAYS, Days


class Table(ABC):
    """A single-writer table with an explicit schema.

    Columns are resolved by name. Writes are atomic: a failed write raises and changes nothing.
    ``dated_by`` is the date or timestamp column used to filter reads.
    """

    # Lookup key that lets ``read_for`` find all rows of a property, even when its location is null.
    looked_up_by = ["property_code"]

    def __init__(
        self, spark: SparkSession, schema: StructType, dated_by: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.dated_by = dated_by

    @abstractmethod
    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the rows for the given days."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows and return them as written."""

    @abstractmethod
    def overwrite(self, df: DataFrame, days: Days = ALL_DAYS) -> None:
        """Overwrite the given days with ``df``. All of its rows must fall within those days."""

    def history(self, days: Days = ALL_DAYS) -> History:
        """Return the rows for the given days, with storage layout metadata for joins and lookups."""
        return History(self.read(days))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on its columns.

        The result must be a snapshot that is unaffected by later writes.
        """
        return self.read()

    def misfit(self) -> Column | None:
        """Return a predicate for rows that cannot be stored losslessly, or None if all rows can."""
        return None

    @property
    def day(self) -> Column:
        """The date of each row. Timestamp columns are converted to their UTC date."""
        if isinstance(self.schema[self.dated_by].dataType, TimestampType):
            return utc_day(self.dated_by)
        return F.col(self.dated_by)

    def days_of(self, df: DataFrame) -> Days:
        """Return days covering all existing rows that could conflict with ``df``."""
        return Days.of(df, self.day) if self.dated_by else ALL_DAYS

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the schema's types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
