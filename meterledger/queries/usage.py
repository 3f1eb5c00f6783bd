"""Energy usage queries."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import sketches, usage
from meterledger.queries.trial import read


def daily_energy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot electricity and heat into columns, with one row per property and day."""
    return usage.pivot_energy_types(read(spark, data_dir, "stored_readings"))


def monthly_property_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each listed property's usage by month and energy type, flagging complete months."""
    return usage.compute_monthly_totals_with_names(
        read(spark, data_dir, "stored_properties"),
        read(spark, data_dir, "stored_readings"),
    )


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage across all buildings by month, year and overall, counting each location once."""
    return usage.compute_portfolio_totals(read(spark, data_dir, "stored_readings"))


def rolling_fortnight_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's rolling 14-day total and mean."""
    return usage.compute_rolling_usage(read(spark, data_dir, "stored_readings"))


def year_over_year_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's monthly usage with the previous year, using only days present in both."""
    return usage.compute_year_over_year(read(spark, data_dir, "stored_readings"))


def top_consumers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten properties by usage for each energy type and month."""
    return usage.rank_top_consumers(read(spark, data_dir, "stored_readings"))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a meter's usage exceeded four times its median over the previous four weeks."""
    return usage.spikes(read(spark, data_dir, "stored_readings"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's usage distribution by day of week."""
    return usage.compute_weekday_profile(read(spark, data_dir, "stored_readings"))


def peak_and_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's yearly peak day, base load and load factor."""
    return usage.compute_peak_and_base_load(read(spark, data_dir, "stored_readings"))


def approx_reporting_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties reporting each energy type, per month and overall."""
    return sketches.estimate_distinct_properties(
        read(spark, data_dir, "stored_readings")
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of readings per energy type and month, for alert thresholds."""
    return sketches.estimate_reading_quantiles(read(spark, data_dir, "stored_readings"))


def approx_dominant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find property codes with roughly 1% or more of all readings, such as a catch-all code."""
    return sketches.find_frequent_codes(read(spark, data_dir, "stored_readings"))
