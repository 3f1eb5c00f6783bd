"""Read and write SQL database tables over JDBC.

Spark commits a JDBC write per task. A failed job leaves a partial write, and a task whose executor
is lost just after committing is retried and writes duplicates. Executors therefore write to a
staging table, its row count is validated, and a single database transaction moves the rows to the
target table. The target table is never dropped and keeps its declared types.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType, VariantType

from meterledger.functions.numbers import is_finite
from meterledger.functions.text import exceeds_utf16_units
from meterledger.schemas import MAX_TEXT_LENGTH
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.frames import create_empty_df
from meterledger.sources.scratch import materialize, is_local_mode
from meterledger.sources.table import Table

log = logging.getLogger(__name__)

JDBC_CONFIG_PREFIX = "spark.meterledger.jdbc."
STAGING_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.meterledger.jdbc.url``, or None if it is not set.

        Other settings with the same prefix, such as ``user`` and ``password``, become JDBC options.
        """
        options = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections))

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for trial runs, accessible only within its own process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give the URL of a database server"
            )
        # Derby connections block each other, so using more than one would only slow it down.
        return cls(f"jdbc:derby:memory:trial_{uuid4().hex};create=true", connections=1)


class DatabaseTable(Table):
    """A JDBC table. ``stored_names`` maps schema column names to database column names where they differ.

    A VARIANT column is stored as JSON in an unbounded text column. If an existing table lacks that
    column, it is added and is null for existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        stored_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schema, dated_by)
        self.database = database
        self.name = name
        self._stored = {
            column: (stored_names or {}).get(column, column) for column in schema.names
        }

    def create_if_missing(self) -> None:
        self._create(
            create_empty_df(self.spark, self.schema), self.name, with_widths=True
        )
        for column in self._of(VariantType):
            self._add_text_column(self._stored[column])

    def misfit(self) -> Column:
        too_long = [
            exceeds_utf16_units(column, MAX_TEXT_LENGTH)
            for column in self._of(StringType)
        ]
        not_finite = [
            is_finite(F.col(c)).eqNullSafe(False) for c in self._of(DoubleType)
        ]
        return reduce(or_, too_long + not_finite, F.lit(False))

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return self._read(self.name, days)

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df``, staging the keys and joining in the database to avoid fetching others.

        The database's collation may treat different strings as equal, so extra rows can be returned.
        The result is materialized to the shared folder so the staging table can be dropped.
        """
        length_checks = [
            ~exceeds_utf16_units(c, MAX_TEXT_LENGTH)
            for c in self._of(StringType)
            if c in keys_df.columns
        ]
        keys_df = materialize(
            keys_df.dropna().where(reduce(and_, length_checks, F.lit(True))).distinct(),
            "keys",
        )
        with self._staged(keys_df, keys_df.count(), with_widths=True) as staging_table:
            with self._transaction() as sql:
                key_columns = [
                    sql.quoted(self._stored[column]) for column in keys_df.columns
                ]
            join_condition = " AND ".join(
                f"kept.{column} = asked.{column}" for column in key_columns
            )
            # Deduplicate the keys under the database's collation so that no row is returned twice.
            keys_subquery = (
                f"(SELECT DISTINCT {', '.join(key_columns)} FROM {staging_table}) asked"
            )
            join_subquery = f"(SELECT kept.* FROM {self.name} kept JOIN {keys_subquery} ON {join_condition}) narrowed"
            return materialize(self._read(join_subquery, ALL_DAYS), "database-rows")

    def append(self, df: DataFrame) -> DataFrame:
        return self._publish(df, replacing=Days())

    def overwrite(self, df: DataFrame, days: Days = ALL_DAYS) -> None:
        self._publish(df, replacing=days)

    def _read(self, source: str, days: Days) -> DataFrame:
        # Disable predicate pushdown because databases may ignore case or trailing spaces in comparisons.
        reader = (
            self.spark.read.format("jdbc")
            .options(fetchsize=JDBC_BATCH_SIZE, pushDownPredicate=False)
            .options(**self.database.options)
            .options(url=self.database.url, dbtable=source)
        )
        # Loading the unpartitioned source also registers the JDBC driver that _date_slices connects with.
        df = reader.load()
        if self.dated_by:
            df = reader.options(**self._date_slices(source, days)).load()
        df = df.select([F.col(s).alias(c) for c, s in self._stored.items()])
        # The cast drops the VARCHAR length, which Spark would otherwise enforce on later writes.
        return self.conform(
            df.withColumns(
                {column: F.parse_json(column) for column in self._of(VariantType)}
            )
        )

    def _create(self, template_df: DataFrame, name: str, with_widths: bool) -> None:
        """Create the table if it does not exist, using VARCHAR for strings if ``with_widths`` is set.

        Unbounded text columns accept nulls from Spark on every database, but may not support comparisons.
        """
        writer = self._writer(template_df.limit(0), name).mode("ignore")
        if with_widths:
            text_cols = [
                self._stored[column]
                for column in self._of(StringType)
                if column in template_df.columns
            ]
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"`{c}` VARCHAR({MAX_TEXT_LENGTH})" for c in text_cols),
            )
        writer.save()

    def _add_text_column(self, column: str) -> None:
        """Add a text column if it is missing, using the type Spark would choose for a new table."""
        jvm = self.spark._jvm.org.apache.spark.sql
        dialect_type = jvm.jdbc.JdbcDialects.get(self.database.url).getJDBCType(
            jvm.types.DataTypes.StringType
        )
        type_definition = (
            dialect_type.get().databaseTypeDefinition()
            if dialect_type.isDefined()
            else "TEXT"
        )
        with self._transaction() as sql:
            if column.lower() not in map(str.lower, sql.columns_of(self.name)):
                sql.execute(
                    f"ALTER TABLE {self.name} ADD {sql.quoted(column)} {type_definition}"
                )

    def _publish(self, df: DataFrame, replacing: Days) -> DataFrame:
        # Materialize first: the rows may be derived from this same table, and computing them
        # should not be limited to the low parallelism of the JDBC write.
        df = materialize(self.conform(df), "database-rows")
        expected_count = df.count()
        if expected_count or replacing:
            with self._staged(
                df, expected_count
            ) as staging_table, self._transaction() as sql:
                columns = ", ".join(
                    sql.quoted(db_column) for db_column in self._stored.values()
                )
                if replacing:
                    sql.execute(f"DELETE FROM {self.name}{self._where(replacing, sql)}")
                sql.execute(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
        return df

    @contextmanager
    def _staged(
        self, df: DataFrame, expected_count: int, with_widths: bool = False
    ) -> Iterator[str]:
        """Yield the name of a new staging table that holds each row exactly once, and drop it on exit."""
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        self._create(df, staging_table, with_widths)
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._writer(df, staging_table).mode("append").save()
                with self._transaction() as sql:
                    actual_count = int(
                        sql.first_row(f"SELECT COUNT(*) FROM {staging_table}")[0]
                    )
                    if actual_count == expected_count:
                        break
                    log.warning(
                        "staged %d rows instead of %d; staging again",
                        actual_count,
                        expected_count,
                    )
                    sql.execute(f"DELETE FROM {staging_table}")
            else:
                raise RuntimeError(
                    f"could not stage exactly {expected_count} rows for {self.name}"
                )
            yield staging_table
        finally:
            with self._transaction() as sql:
                sql.execute(f"DROP TABLE {staging_table}")

    def _date_slices(self, table: str, days: Days) -> dict[str, str]:
        """Build reader options that push down the date filter and partition the read by date."""
        date_column = self._stored[self.dated_by]
        with self._transaction() as sql:
            source = f"(SELECT * FROM {table}{self._where(days, sql)}) wanted_days"
            quoted_column = sql.quoted(date_column)
            min_date = max_date = None
            if self.database.connections > 1:
                min_date, max_date = sql.first_row(
                    f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {source}"
                )
        if min_date is None:
            return {"dbtable": source}
        return {
            "dbtable": source,
            "partitionColumn": date_column,
            "lowerBound": min_date,
            "upperBound": max_date,
            "numPartitions": str(self.database.connections),
        }

    def _where(self, days: Days, sql: "_Statements") -> str:
        """Build a WHERE clause matching ``days``, using JDBC escape syntax for date literals."""
        if days == ALL_DAYS:
            return ""
        quoted_column = sql.quoted(self._stored[self.dated_by])
        predicates = [
            f"{quoted_column} BETWEEN {{d '{start}'}} AND {{d '{end}'}}"
            for start, end in days.spans
        ]
        predicates.append(f"{quoted_column} IS NULL" if days.undated else "1 = 0")
        return f" WHERE {' OR '.join(predicates)}"

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return (
            df.withColumns(
                {
                    column: F.to_json(column)
                    for column in self._of(VariantType)
                    if column in df.columns
                }
            )
            .withColumnsRenamed(self._stored)
            .write.format("jdbc")
            .options(batchsize=JDBC_BATCH_SIZE, numPartitions=self.database.connections)
            .options(**self.database.options)
            .options(url=self.database.url, dbtable=table)
        )

    def _of(self, data_type: type) -> list[str]:
        return [
            column.name
            for column in self.schema
            if isinstance(column.dataType, data_type)
        ]

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.database.options.items():
            properties.setProperty(key, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield _Statements(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Statements:
    """Runs raw SQL statements that Spark's JDBC data source has no API for."""

    def __init__(self, connection):
        self._statement = connection.createStatement()
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    def execute(self, sql: str) -> None:
        self._statement.execute(sql)

    def columns_of(self, table: str) -> list[str]:
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        return [metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())]

    def first_row(self, sql: str) -> list[str | None]:
        result = self._statement.executeQuery(sql)
        result.next()
        return [
            result.getString(i + 1)
            for i in range(result.getMetaData().getColumnCount())
        ]
