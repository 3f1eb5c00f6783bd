"""Normalize and validate parsed service records, and track revisions to their readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions.dates import utc_day, written_date
from meterledger.functions.numbers import is_finite, stored_precision
from meterledger.operators.joins import as_skew_join_side
from meterledger.operators.requests import LOOKBACK_DAYS
from meterledger.operators.series import filter_valid_readings
from meterledger.schemas import (
    ENERGY_TYPES,
    METER_DAY_KEY,
    METER_KEY,
    PROPERTY_KEY,
    MAX_TEXT_LENGTH,
)

# Sort columns that order records as the service returned them.
FETCH_ORDER = ["fetched_at", "record_id"]

VALID_VERDICT = "ok"

# Maps each alternative source unit to its (storage unit, conversion factor).
UNIT_CONVERSIONS = {
    "wh": ("kWh", 0.001),
    "mwh": ("kWh", 1_000.0),
    "gwh": ("kWh", 1_000_000.0),
    "l": ("m3", 0.001),
}


def normalize_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map records to the reading table schema, with ``passthrough_cols`` as leading columns.

    No rows are dropped and strings are left unchanged. Unparseable dates become null, and the
    unit column is dropped without converting the value.
    """
    return records.select(
        *passthrough_cols,
        *PROPERTY_KEY,
        written_date("reading_time").alias("recorded_date"),
        F.col("reporting_group").alias("energy_type"),
        stored_precision("reading_value").alias("reading_value"),
    )


def convert_to_storage_units(records: DataFrame) -> DataFrame:
    """Convert values to kWh or m3 and add a ``converted`` flag. Unknown units are left unchanged.

    Call this before ``normalize_records``: rounding MWh to two decimals leaves a precision of only 10 kWh.
    """
    source_unit = F.lower(F.trim("unit_name"))
    value = F.col("reading_value")
    unit = F.col("unit_name")
    for name, (storage_unit, factor) in UNIT_CONVERSIONS.items():
        value = F.when(source_unit == name, F.col("reading_value") * factor).otherwise(
            value
        )
        unit = F.when(source_unit == name, storage_unit).otherwise(unit)
    is_converted = source_unit.isin(*UNIT_CONVERSIONS).eqNullSafe(True)
    return records.withColumns(
        {"reading_value": value, "unit_name": unit, "converted": is_converted}
    )


def extract_valid_readings(records: DataFrame) -> DataFrame:
    """Return readings with a non-null key and a finite value, keeping the ``FETCH_ORDER`` columns."""
    return filter_valid_readings(normalize_records(records, *FETCH_ORDER))


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading for each meter and day.

    Expects the output of ``extract_valid_readings``.
    """
    latest = F.max(F.struct(*FETCH_ORDER, "reading_value")).alias("latest")
    return (
        readings.groupBy(METER_DAY_KEY).agg(latest).select(*METER_DAY_KEY, "latest.*")
    )


def get_latest_per_meter(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading for each meter's latest day.

    Expects the output of ``extract_valid_readings``.
    """
    latest = F.max(F.struct("recorded_date", *FETCH_ORDER, "reading_value")).alias(
        "newest"
    )
    return readings.groupBy(METER_KEY).agg(latest).select(*METER_KEY, "newest.*")


def find_restatements(readings: DataFrame) -> DataFrame:
    """Return readings whose value differs from the previous fetch of the same meter and day.

    Expects the output of ``extract_valid_readings``. To limit skew, previous values are first
    looked up within one-minute buckets of fetch time. Only the first and last reading of each
    bucket are then compared across buckets, so a hot meter-day key is spread over many tasks.
    """
    value = F.col("reading_value")
    minute_window = Window.partitionBy(*METER_DAY_KEY, "minute").orderBy(*FETCH_ORDER)
    cross_minute_window = Window.partitionBy(*METER_DAY_KEY, "inside_minute").orderBy(
        *FETCH_ORDER
    )
    return (
        readings.withColumn("minute", F.floor(F.unix_seconds("fetched_at") / 60))
        .withColumns(
            {
                "old": F.lag(value).over(minute_window),
                "next": F.lead(value).over(minute_window),
            }
        )
        .withColumn(
            "inside_minute",
            F.when(
                F.col("old").isNotNull() & F.col("next").isNotNull(), F.col("minute")
            ),
        )
        .select(
            "record_id",
            *METER_DAY_KEY,
            "fetched_at",
            F.coalesce("old", F.lag(value).over(cross_minute_window)).alias(
                "old_value"
            ),
            value.alias("new_value"),
        )
        .where(F.col("old_value") != F.col("new_value"))
    )


def verdict(
    energy_types: Sequence[str] = ENERGY_TYPES, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Return the first validation rule a record fails, or ``VALID_VERDICT`` if it passes all."""
    code_length, location_length = (
        F.coalesce(F.length(column), F.lit(0)) for column in PROPERTY_KEY
    )
    age_days = F.datediff(utc_day("fetched_at"), written_date("reading_time"))
    return (
        F.when(F.least(code_length, location_length) == 0, "missing_key")
        .when(F.greatest(code_length, location_length) > MAX_TEXT_LENGTH, "too_long")
        .when(
            ~F.col("reporting_group").isin(*energy_types).eqNullSafe(True),
            "unknown_type",
        )
        .when(age_days.isNull(), "bad_date")
        .when(~age_days.between(0, lookback_days), "outside_window")
        .when(~is_finite(F.col("reading_value")).eqNullSafe(True), "bad_value")
        .otherwise(VALID_VERDICT)
    )


def compute_arrival_delays(records: DataFrame) -> DataFrame:
    """Count readings by energy type and days until first arrival, with the cumulative share.

    Readings dated before the first fetch are excluded because their arrival was not observed.
    """
    first_fetch_date = records.agg(utc_day(F.min("fetched_at"))).scalar()
    delays = (
        filter_valid_readings(normalize_records(records, "fetched_at"))
        .where(F.col("recorded_date") >= first_fetch_date)
        .groupBy(METER_DAY_KEY)
        .agg(
            F.datediff(utc_day(F.min("fetched_at")), "recorded_date").alias(
                "delay_days"
            )
        )
        .where(F.col("delay_days") >= 0)
        .groupBy("energy_type", "delay_days")
        .agg(F.count("*").alias("readings"))
    )
    type_window = Window.partitionBy("energy_type")
    cumulative_count = F.sum("readings").over(type_window.orderBy("delay_days"))
    return delays.withColumn(
        "share_arrived", cumulative_count / F.sum("readings").over(type_window)
    )


def find_unusual_units(records: DataFrame) -> DataFrame:
    """Find meters with records whose unit differs from the most common unit for their energy type."""
    meter_unit_counts = (
        records.withColumn("unit_name", F.lower("unit_name"))
        .where("reporting_group IS NOT NULL AND unit_name IS NOT NULL")
        .groupBy(*PROPERTY_KEY, "reporting_group", "unit_name")
        .agg(F.count_distinct("record_id").alias("records"))
    )
    most_common_unit = F.min(F.struct(-F.col("records"), "unit_name"))["unit_name"]
    usual_units = (
        meter_unit_counts.groupBy("reporting_group", "unit_name")
        .agg(F.sum("records").alias("records"))
        .groupBy("reporting_group")
        .agg(most_common_unit.alias("usual_unit"))
    )
    return (
        meter_unit_counts.join(as_skew_join_side(usual_units), "reporting_group")
        .where(F.col("unit_name") != F.col("usual_unit"))
        .select(*PROPERTY_KEY, "reporting_group", "unit_name", "usual_unit", "records")
    )
