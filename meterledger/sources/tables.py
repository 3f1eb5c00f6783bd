"""Factories for the Parquet and SQL database tables maintained by the daily job."""

from pyspark.sql import SparkSession

from meterledger import schemas
from meterledger.sources.database import Database, DatabaseTable
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.reading_table import ReadingTable

# Column mapping for databases that follow the field naming of the property list.
CAMEL_CASE_NAMES = {
    "property_code": "propertyCode",
    "location_name": "locationName",
    "property_name": "propertyName",
    "extra_fields": "extraFields",
    "recorded_date": "recordedDate",
    "energy_type": "EnergyType",
    "reading_value": "Value",
}


def property_table(
    spark: SparkSession, path: str, extra_fields: bool = False
) -> ParquetTable:
    """Open the property table with either schema. ``extra_fields`` is null for rows written without it."""
    return ParquetTable(
        spark,
        path,
        schemas.PROPERTY_WITH_EXTRA_FIELDS if extra_fields else schemas.PROPERTY,
    )


def reading_table(spark: SparkSession, path: str) -> ReadingTable:
    return ReadingTable(spark, path)


def response_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the landing table of raw responses from the readings service."""
    return ParquetTable(spark, path, schemas.RESPONSE, dated_by="end_date")


def database_property_table(
    spark: SparkSession,
    database: Database,
    table_name: str = "properties",
    camel_case: bool = False,
    extra_fields: bool = False,
) -> DatabaseTable:
    column_mapping = CAMEL_CASE_NAMES if camel_case else None
    schema = schemas.PROPERTY_WITH_EXTRA_FIELDS if extra_fields else schemas.PROPERTY
    return DatabaseTable(
        spark, database, table_name, schema, stored_names=column_mapping
    )


def database_reading_table(
    spark: SparkSession,
    database: Database,
    table_name: str = "readings",
    camel_case: bool = False,
) -> DatabaseTable:
    column_mapping = CAMEL_CASE_NAMES if camel_case else None
    return DatabaseTable(
        spark,
        database,
        table_name,
        schemas.DATABASE_READING,
        "recorded_date",
        column_mapping,
    )
