"""Energy usage aggregations by period, meter and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions.dates import day_of_week, month_start
from meterledger.functions.numbers import (
    STORED_DECIMALS,
    is_finite,
    ratio_to_positive,
    stored_precision,
)
from meterledger.operators.properties import get_unique_property_names
from meterledger.operators.series import (
    LONGEST_MONTH,
    array_sum,
    calendar_range_window,
    get_daily_values_by_meter,
    known,
    build_monthly_arrays,
    filter_energy_types,
    aggregate_monthly_arrays,
    filter_valid_readings,
)
from meterledger.schemas import MAIN_ENERGY_TYPES, METER_KEY, PROPERTY_KEY


def pivot_energy_types(
    readings: DataFrame, energy_types: Sequence[str] = MAIN_ENERGY_TYPES
) -> DataFrame:
    """Pivot to one row per property and day, with a column for each energy type and their total."""
    pivot_cols = {
        name.lower(): F.max(
            F.when(F.col("energy_type") == name, F.col("reading_value"))
        )
        for name in energy_types
    }
    pivoted = (
        filter_valid_readings(filter_energy_types(readings, energy_types))
        .groupBy(*PROPERTY_KEY, "recorded_date")
        .agg(*[value.alias(name) for name, value in pivot_cols.items()])
    )
    return pivoted.withColumn(
        "total", sum(F.coalesce(name, F.lit(0.0)) for name in pivot_cols)
    )


def monthly_totals(readings: DataFrame, key: Sequence[str] = METER_KEY) -> DataFrame:
    """Return the count and sum of daily values per ``key`` (by default, meter) and month."""
    return _sum_monthly_arrays(build_monthly_arrays(readings, key), key)


def _sum_monthly_arrays(monthly_arrays: DataFrame, key: Sequence[str]) -> DataFrame:
    # Unroll the sum, because a higher-order function would disable codegen for the aggregation.
    day_exprs = [f"`values`[{index}]" for index in range(LONGEST_MONTH)]
    return monthly_arrays.selectExpr(
        *key,
        "month_start",
        " + ".join(f"if({day_expr} IS NULL, 0L, 1L)" for day_expr in day_exprs)
        + " AS days",
        " + ".join(f"coalesce({day_expr}, 0D)" for day_expr in day_exprs) + " AS total",
    )


def compute_monthly_totals_with_names(
    properties: DataFrame, readings: DataFrame
) -> DataFrame:
    """Inner join monthly totals with property names, flagging months with no missing days as ``complete``."""
    return (
        monthly_totals(readings)
        .join(get_unique_property_names(properties), PROPERTY_KEY)
        .select(*METER_KEY, "month_start", "property_name", "days", "total")
        .withColumn(
            "complete", F.col("days") == F.dayofmonth(F.last_day("month_start"))
        )
    )


def summarize_months(readings: DataFrame) -> DataFrame:
    """Return the row count, date range and sum of finite values per month, including a null-date group."""
    value = F.col("reading_value")
    return readings.groupBy(month_start("recorded_date").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.min("recorded_date").alias("first_date"),
        F.max("recorded_date").alias("last_date"),
        F.sum(F.when(is_finite(value), value)).alias("value_sum"),
    )


def compute_portfolio_totals(readings: DataFrame) -> DataFrame:
    """Roll up usage per energy type by month, year and overall, deduplicating across a location's codes."""
    location_key = ["energy_type", "location_name"]
    period_cols = ["cal_year", "cal_month"]
    sum_exprs = [
        F.sum("total").alias("total"),
        F.sum("location_days").alias("location_days"),
    ]
    location_months = monthly_totals(readings, location_key).withColumns(
        {
            "cal_year": F.year("month_start"),
            "cal_month": F.month("month_start"),
            "location_days": F.col("days"),
        }
    )
    location_rollup = location_months.groupingSets(
        [[*location_key, *period_cols], [*location_key, "cal_year"], location_key],
        *location_key,
        *period_cols,
    ).agg(*sum_exprs)
    period_kind = (
        F.when(F.col("cal_year").isNull(), "all")
        .when(F.col("cal_month").isNull(), "year")
        .otherwise("month")
    )
    return location_rollup.groupBy(
        "energy_type", period_kind.alias("period_kind"), *period_cols
    ).agg(*sum_exprs, F.count("*").alias("locations"))


def compute_rolling_usage(readings: DataFrame, window_days: int = 14) -> DataFrame:
    """Return each daily value with its count, sum and mean over the trailing ``window_days`` calendar days."""
    rolling_window = calendar_range_window(1 - window_days, 0)
    return (
        get_daily_values_by_meter(readings)
        .withColumns(
            {
                "days": F.count("*").over(rolling_window),
                "total": F.sum("reading_value").over(rolling_window),
            }
        )
        .withColumn("mean_value", F.col("total") / F.col("days"))
    )


def compute_year_over_year(readings: DataFrame) -> DataFrame:
    """Compare each meter's monthly usage with the previous year, using only days present in both."""
    same_month_window = Window.partitionBy(*METER_KEY, F.month("month_start")).orderBy(
        "month_start"
    )

    def filter_paired_days(values_col: str, other_col: str) -> Column:
        return known(
            F.zip_with(values_col, other_col, lambda a, b: F.when(b.isNotNull(), a))
        )

    return (
        build_monthly_arrays(readings)
        .withColumns(
            {
                "previous_start": F.lag("month_start").over(same_month_window),
                "previous_values": F.lag("values").over(same_month_window),
            }
        )
        .where(F.year("month_start") - F.year("previous_start") == 1)
        .withColumn("later", filter_paired_days("values", "previous_values"))
        .select(
            *METER_KEY,
            "month_start",
            F.array_size("later").cast("long").alias("paired_days"),
            array_sum("later").alias("total"),
            array_sum(filter_paired_days("previous_values", "values")).alias(
                "previous_total"
            ),
        )
        .where(F.col("paired_days") > 0)
        .withColumn("ratio", ratio_to_positive(F.col("total"), F.col("previous_total")))
    )


def rank_top_consumers(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` meters by total usage for each energy type and month.

    Values are scaled to whole hundredths before summing, so equal totals tie exactly in any row order.
    """
    scale = 10**STORED_DECIMALS
    scaled_value = F.rint(stored_precision("reading_value") * scale)
    scaled_readings = filter_valid_readings(readings).withColumn(
        "reading_value", scaled_value
    )
    totals = _sum_monthly_arrays(aggregate_monthly_arrays(scaled_readings), METER_KEY)
    # Spark limits each partition to its top rows before shuffling for this window.
    rank_window = Window.partitionBy("energy_type", "month_start").orderBy(
        F.desc("total"), *PROPERTY_KEY
    )
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count)
        .select("energy_type", "month_start", "place", *PROPERTY_KEY, "total")
        .withColumn("total", F.col("total") / scale)
    )


def spikes(
    readings: DataFrame, factor: float = 4, window_days: int = 28, min_days: int = 14
) -> DataFrame:
    """Find days on which a meter's usage exceeds ``factor`` times its trailing lower median.

    Prefiltering on the same multiple of the trailing minimum avoids sorting the array for most days.
    """
    trailing_window = calendar_range_window(-window_days, -1)
    num_recent_days = F.array_size("recent")
    lower_median = F.get(F.sort_array("recent"), F.shiftright(num_recent_days - 1, 1))
    value = F.col("reading_value")
    baseline = F.col("usual_value")
    return (
        get_daily_values_by_meter(readings)
        .withColumn("recent", F.collect_list(value).over(trailing_window))
        .where((num_recent_days >= min_days) & (value > factor * F.array_min("recent")))
        .withColumn("usual_value", lower_median)
        .where((baseline > 0) & (value > factor * baseline))
        .drop("recent")
    )


def compute_weekday_profile(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean usage per day of the week and its ratio to the meter's overall mean."""
    weekday_totals = (
        get_daily_values_by_meter(readings)
        .groupBy(*METER_KEY, day_of_week("recorded_date").alias("day_of_week"))
        .agg(F.count("*").alias("days"), F.sum("reading_value").alias("total"))
    )
    meter_window = Window.partitionBy(METER_KEY)
    weekday_mean = F.col("total") / F.col("days")
    overall_mean = F.sum("total").over(meter_window) / F.sum("days").over(meter_window)
    return weekday_totals.select(
        *METER_KEY,
        "day_of_week",
        "days",
        weekday_mean.alias("mean_value"),
        ratio_to_positive(weekday_mean, overall_mean).alias("relative_use"),
    )


def compute_peak_and_base_load(readings: DataFrame) -> DataFrame:
    """Compute the peak day, base load (10th percentile) and load factor (mean / peak) per meter and year."""
    month_peak = F.array_max("values")
    peak_date = F.date_add(
        "month_start", F.array_position("values", month_peak).cast("int") - 1
    )
    meter_years = (
        build_monthly_arrays(readings)
        .groupBy(*METER_KEY, F.year("month_start").alias("cal_year"))
        .agg(
            F.min(F.struct(-month_peak, peak_date.alias("day")))["day"].alias(
                "peak_date"
            ),
            F.sort_array(F.flatten(F.collect_list(known("values")))).alias("ascending"),
        )
    )
    num_days = F.array_size("ascending")
    peak_value = F.element_at("ascending", -1)
    return meter_years.select(
        *METER_KEY,
        "cal_year",
        num_days.cast("long").alias("days"),
        peak_value.alias("peak_value"),
        "peak_date",
        F.element_at("ascending", F.ceil(num_days / 10).cast("int")).alias(
            "base_value"
        ),
        ratio_to_positive(array_sum("ascending") / num_days, peak_value).alias(
            "load_factor"
        ),
    )
