"""Queries that fit models to historical meter readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterledger.models import adjusted, baselines, faults, profiles
from meterledger.models.day_factors import day_factors
from meterledger.models.forecast import forecast_usage
from meterledger.queries.trial import LAST_LOAD_DATE, read
from meterledger.schemas import ENERGY_TYPES


def fit_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily effect shared by all meters, such as weather, controlling for meter size."""
    return day_factors(read(spark, data_dir, "stored_readings"))


def weather_adjusted_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's monthly usage, normalized by the day factors so that months are comparable."""
    readings = read(spark, data_dir, "stored_readings")
    return adjusted.adjusted_monthly_usage(
        readings, day_factors(readings, ENERGY_TYPES)
    )


def usage_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters with a sustained usage shift relative to their peers, with its date and ratio."""
    readings = read(spark, data_dir, "stored_readings")
    return adjusted.detect_level_shifts(readings, day_factors(readings, ENERGY_TYPES))


def clipped_meter_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's baseline daily usage, with outliers removed by sigma clipping."""
    return baselines.clipped_baselines(read(spark, data_dir, "stored_readings"))


def fit_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-meter usage baseline with seasonal and weekend effects, for measuring savings."""
    return baselines.fit_seasonal_baselines(read(spark, data_dir, "stored_readings"))


def forecast_daily_use(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = LAST_LOAD_DATE - timedelta(days=14),
) -> DataFrame:
    """Forecast each meter's usage 14 days ahead. By default, backtest on the last 14 stored days."""
    return forecast_usage(read(spark, data_dir, "stored_readings"), cutoff_date)


def cluster_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings by weekly electricity load profile, for peer comparison."""
    weekly_profiles = profiles.weekly_profiles(read(spark, data_dir, "stored_readings"))
    return profiles.cluster_profiles(weekly_profiles)


def score_faulty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meters by signs of faults or waste, and report the main symptom for each."""
    return faults.rank_meters_for_inspection(read(spark, data_dir, "stored_readings"))
