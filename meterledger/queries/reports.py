"""Reporting queries that join properties with their readings."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import reports
from meterledger.operators.sketches import sample_properties
from meterledger.queries.trial import (
    get_selected_properties_and_history,
    read_cleansed_properties,
    read,
    get_stored_history,
)
from meterledger.sources.buckets import History


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, History]:
    return read(spark, data_dir, "stored_properties"), get_stored_history(
        spark, data_dir
    )


def property_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all stored properties with their full reading history, sorted by date."""
    return reports.property_report(*_stored(spark, data_dir))


def heat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat readings of the stored properties, sorted by date."""
    return reports.energy_series(*_stored(spark, data_dir), "Heat")


def electricity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electricity readings of the stored properties, sorted by date."""
    return reports.energy_series(*_stored(spark, data_dir), "Electricity")


def first_five_report(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Build the report for the first ``count`` cleansed properties, as a quick trial run."""
    history = get_stored_history(spark, data_dir)
    return reports.property_report(
        *reports.narrow_to_first(
            read_cleansed_properties(spark, data_dir), history, count
        )
    )


def readings_of_chosen_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings table to the user-selected properties."""
    return reports.readings_of(*get_selected_properties_and_history(spark, data_dir))


def matched_property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the selected properties with their readings, with names and sorted by date."""
    return reports.matched_report(*get_selected_properties_and_history(spark, data_dir))


def sample_property_histories(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return the full history of a reproducible random sample of properties, for trial runs."""
    return sample_properties(read(spark, data_dir, "stored_readings"), fraction, seed)
