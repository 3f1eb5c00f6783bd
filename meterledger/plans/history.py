"""Maintain the property and reading history (SCD Type 2) that the two main tables do not retain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger.functions.dates import date_literal
from meterledger.operators.properties import get_unique_property_names
from meterledger.operators.versions import reading_versions, union_fetched_readings
from meterledger.schemas import DATE, PROPERTY, READING_VERSION, nullable_columns
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.table import Table

PROPERTY_VERSION = StructType(
    [*PROPERTY, *nullable_columns(valid_from=DATE, valid_until=DATE)]
)


def property_history_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, PROPERTY_VERSION)


def update_property_history(history: Table, properties: DataFrame, as_of: date) -> None:
    """Merge the ``properties`` snapshot into the history, effective from ``as_of``.

    Each row holds a property's name from ``valid_from`` (inclusive) to ``valid_until`` (exclusive,
    null for current rows). Snapshots must be applied in date order. Rerunning a date replaces the
    changes recorded for it.
    """
    snapshot_date = date_literal(as_of)
    valid_from = F.col("valid_from")
    valid_until = F.col("valid_until")
    existing = history.read()
    if not existing.where(
        (valid_from > snapshot_date) | (valid_until > snapshot_date)
    ).isEmpty():
        raise ValueError(f"a list later than {as_of} is recorded already")

    expired = existing.where(valid_until < snapshot_date)
    previously_active = existing.where(
        (valid_from < snapshot_date)
        & (valid_until.isNull() | (valid_until == snapshot_date))
    )
    snapshot = get_unique_property_names(properties).withColumns(
        {"valid_from": snapshot_date, "listed": F.lit(True)}
    )
    versions = (
        previously_active.drop("valid_until")
        .unionByName(snapshot, allowMissingColumns=True)
        .groupBy(PROPERTY.names)
        .agg(F.min(valid_from).alias("valid_from"), F.max("listed").alias("listed"))
        .withColumn("valid_until", F.when(F.col("listed").isNull(), snapshot_date))
    )
    history.overwrite(expired.unionByName(versions.drop("listed")))


def reading_version_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, READING_VERSION, dated_by="recorded_date")


def rebuild_versions(
    records: DataFrame, responses: DataFrame, table: Table
) -> DataFrame:
    """Overwrite the table with the ``reading_versions`` of all fetched data, then read it back.

    Failed responses are skipped. A failed write raises and leaves the previous contents intact.
    """
    table.overwrite(reading_versions(union_fetched_readings(records, responses)))
    return table.read()
