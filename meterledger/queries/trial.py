"""Helpers for trial runs, which execute a job against a snapshot without modifying it."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators.properties import cleanse_codes
from meterledger.sources.buckets import History
from meterledger.sources.database import Database
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.scratch import create_scratch_folder
from meterledger.sources.service import RecordedService
from meterledger.sources.snapshot import Snapshot

# Default snapshot dates, which a query can override: the date the snapshot was taken,
# the last load date of its reading table, and the start date of the history.
RUN_DATE = date(2024, 3, 31)
LAST_LOAD_DATE = date(2024, 3, 24)
HISTORY_START = date(2023, 1, 1)

SERVICE_URL_SETTING = "spark.meterledger.service.url"

EXAMPLE_SERVICE_URL = "https://meters.example/daily"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(table_name)


def get_stored_history(spark: SparkSession, data_dir: str) -> History:
    return Snapshot(spark, data_dir).history()


def get_selected_properties_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, History]:
    """Return the selected properties and the reading history pruned to their buckets."""
    selected_df = read(spark, data_dir, "chosen_properties")
    return selected_df, get_stored_history(spark, data_dir).near(selected_df)


def read_cleansed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_codes(read(spark, data_dir, "raw_properties"))


def create_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read(spark, data_dir, "api_responses"))


def create_trial_property_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create a scratch property table initialized from the snapshot."""
    return Snapshot(spark, data_dir).fork(
        "stored_properties", create_scratch_folder(spark, "properties")
    )


def create_trial_reading_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create a scratch reading table initialized from the snapshot."""
    return Snapshot(spark, data_dir).fork(
        "stored_readings", create_scratch_folder(spark, "readings")
    )


def get_trial_database(spark: SparkSession) -> Database:
    """Return the database configured in the session, falling back to an embedded one."""
    return Database.from_settings(spark) or Database.embedded(spark)


def generate_trial_table_name(label: str) -> str:
    """Generate a unique table name so a trial cannot modify a real table in a shared database."""
    return f"trial_{label}_{uuid4().hex[:8]}"
