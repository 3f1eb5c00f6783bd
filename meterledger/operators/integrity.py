"""Integrity checks for the readings table: conflicting values, orphan readings and double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators.joins import (
    distinct_keys,
    anti_join_aggregate,
    as_skew_join_side,
)
from meterledger.operators.near_names import find_nearest_locations
from meterledger.operators.properties import find_duplicate_keys
from meterledger.operators.series import (
    explode_monthly_arrays,
    build_monthly_arrays,
    filter_valid_readings,
)
from meterledger.schemas import METER_DAY_KEY, PROPERTY_KEY
from meterledger.sources.scratch import materialize


def find_conflicting_days(readings: DataFrame) -> DataFrame:
    """Return the meter and date combinations that have more than one distinct value."""
    value = F.col("reading_value")
    return (
        filter_valid_readings(readings)
        .groupBy(*METER_DAY_KEY, value)
        .agg(F.count("*").alias("row_count"))
        .groupBy(METER_DAY_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("row_count").alias("row_count"),
            F.min(value).alias("low_value"),
            F.max(value).alias("high_value"),
        )
        .where(F.col("versions") > 1)
    )


def find_orphan_readings(readings: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the code and location pairs that have readings but no matching property, with the reason."""
    reading_stats_df = readings.groupBy(PROPERTY_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("recorded_date").alias("first_date"),
        F.max("recorded_date").alias("last_date"),
    )
    known_codes_df = distinct_keys(properties, ["property_code"]).withColumn(
        "known", F.lit(True)
    )
    reason = (
        F.when(
            F.col("property_code").isNull() | F.col("location_name").isNull(),
            "null_key",
        )
        .when(F.col("known").isNull(), "unknown_code")
        .otherwise("unknown_location")
    )
    return (
        anti_join_aggregate(reading_stats_df, properties, PROPERTY_KEY)
        .join(known_codes_df, "property_code", "left")
        .select(
            *PROPERTY_KEY,
            reason.alias("reason"),
            "row_count",
            "first_date",
            "last_date"
        )
    )


def suggest_locations(readings: DataFrame, properties: DataFrame) -> DataFrame:
    """For each unmatched code and location, suggest the code's closest listed location by edit distance."""
    property_keys_df = properties.select(PROPERTY_KEY).dropna().distinct()
    reading_keys_df = readings.select(PROPERTY_KEY).dropna().distinct()
    return find_nearest_locations(
        anti_join_aggregate(reading_keys_df, property_keys_df, PROPERTY_KEY),
        property_keys_df,
    )


def find_double_counted_usage(readings: DataFrame) -> DataFrame:
    """Return the usage double-counted per location and energy type because several codes report the same value.

    Only months in which a location has multiple codes are checked. Codes that share a non-zero
    value on the same day are counted by aggregation, avoiding a pairwise self-join.
    """
    location_key = ["location_name", "energy_type"]
    duplicate_key = [*location_key, "recorded_date", "reading_value"]
    monthly_df = materialize(build_monthly_arrays(readings), "months")
    multi_code_keys_df = find_duplicate_keys(monthly_df, [*location_key, "month_start"])
    multi_code_months_df = monthly_df.join(
        as_skew_join_side(multi_code_keys_df),
        [*location_key, "month_start"],
        "left_semi",
    )
    nonzero_df = explode_monthly_arrays(multi_code_months_df).where(
        F.col("reading_value") != 0
    )
    duplicates_df = (
        nonzero_df.groupBy(duplicate_key)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    totals_df = (
        duplicates_df.groupBy(*location_key, "recorded_date")
        .agg(F.sum(F.col("reading_value") * (F.col("copies") - 1)).alias("surplus"))
        .groupBy(location_key)
        .agg(F.count("*").alias("days"), F.sum("surplus").alias("surplus"))
    )
    code_counts_df = (
        nonzero_df.join(as_skew_join_side(duplicates_df), duplicate_key, "left_semi")
        .groupBy(location_key)
        .agg(F.count_distinct("property_code").alias("codes"))
    )
    return totals_df.join(code_counts_df, location_key).select(
        *location_key, "days", "codes", "surplus"
    )
