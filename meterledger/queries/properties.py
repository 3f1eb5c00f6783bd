"""Queries on the property list."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import properties
from meterledger.queries.trial import read_cleansed_properties, read
from meterledger.schemas import PROPERTY
from meterledger.sources.property_files import parse_property_files, read_delivery
from meterledger.sources.snapshot import Snapshot


def read_property_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source JSON files into rows, with one flagged row per unreadable file."""
    files = read_delivery(spark, Snapshot(spark, data_dir).path("property_files"))
    return parse_property_files(files)


def cleanse_property_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property list exploded to one row per code, without trimming the codes."""
    return read_cleansed_properties(spark, data_dir)


def cleanse_property_codes_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per code, with whitespace trimmed and blank codes dropped, for use in lookups."""
    return properties.cleanse_codes(read(spark, data_dir, "raw_properties"), trim=True)


def audit_property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of each candidate key: code, code plus location, and the full row."""
    return properties.audit_keys(read_cleansed_properties(spark, data_dir))


def property_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct locations for each property code."""
    return properties.count_rows_and_locations_by_code(
        read_cleansed_properties(spark, data_dir)
    )


def repeated_property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate property rows, which would fan out readings in a report join."""
    return properties.find_duplicate_keys(
        read_cleansed_properties(spark, data_dir), PROPERTY.names
    )


def property_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new list against the property table to find added, removed and renamed properties."""
    stored_df = read(spark, data_dir, "stored_properties")
    return properties.diff_property_lists(
        old=stored_df, new=read_cleansed_properties(spark, data_dir)
    )


def linked_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group properties into connected components linked by shared codes and locations."""
    return properties.find_connected_properties(
        read(spark, data_dir, "stored_properties")
    )
