"""Data quality queries that detect missing, stale or incorrect data in the readings table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal
from meterledger.operators import continuity, integrity
from meterledger.operators.increments import disagreements
from meterledger.operators.records import extract_valid_readings, get_latest_versions
from meterledger.operators.requests import LOOKBACK_DAYS, FetchRun
from meterledger.operators.series import (
    deduplicate_daily_readings,
    filter_energy_types,
    filter_valid_readings,
)
from meterledger.queries.trial import LAST_LOAD_DATE, RUN_DATE, read
from meterledger.schemas import MAIN_ENERGY_TYPES


def restated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter days that have conflicting values in the append-only table."""
    return integrity.find_conflicting_days(read(spark, data_dir, "stored_readings"))


def reconcile_store_with_service(
    spark: SparkSession, data_dir: str, last_day: date = LAST_LOAD_DATE, days: int = 14
) -> DataFrame:
    """Return mismatches between recent stored readings and the service's latest values."""
    first_day = last_day - timedelta(days=days - 1)
    in_date_range = F.col("recorded_date").between(
        date_literal(first_day), date_literal(last_day)
    )
    fetched_df, stored_df = (
        filter_energy_types(readings_df, MAIN_ENERGY_TYPES).where(in_date_range)
        for readings_df in (
            extract_valid_readings(read(spark, data_dir, "api_records")),
            filter_valid_readings(read(spark, data_dir, "stored_readings")),
        )
    )
    return disagreements(get_latest_versions(fetched_df), stored_df)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that are excluded from reports because they match no property."""
    return integrity.find_orphan_readings(
        read(spark, data_dir, "stored_readings"),
        read(spark, data_dir, "stored_properties"),
    )


def match_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known location for readings with an outdated or misspelled location name."""
    return integrity.suggest_locations(
        read(spark, data_dir, "stored_readings"),
        read(spark, data_dir, "stored_properties"),
    ).drop("unrivalled")


def double_counted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose readings are duplicated across property codes, inflating totals."""
    return integrity.find_double_counted_usage(read(spark, data_dir, "stored_readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges within each meter's history."""
    return continuity.find_meter_gaps(read(spark, data_dir, "stored_readings"))


def find_load_outages(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Count recently active meters with no reading per day, to tell outages from meter faults."""
    run = FetchRun(run_date, lookback_days, energy_types)
    return continuity.daily_completeness(read(spark, data_dir, "stored_readings"), run)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily series with gaps of up to two weeks linearly interpolated."""
    return continuity.interpolate_gaps(read(spark, data_dir, "stored_readings"))


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five or more consecutive days in which a meter reported the same value."""
    return continuity.find_flatline_runs(read(spark, data_dir, "stored_readings"))


def meter_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return when each stored property last reported electricity and heat, if ever."""
    return continuity.freshness(
        read(spark, data_dir, "stored_properties"),
        read(spark, data_dir, "stored_readings"),
        FetchRun(run_date),
    )


def final_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per meter and day, dropping duplicates and provisional values."""
    return deduplicate_daily_readings(read(spark, data_dir, "stored_readings"))
