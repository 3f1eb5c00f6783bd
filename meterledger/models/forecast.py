"""Short-term forecasts of daily usage per meter."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal, is_weekend
from meterledger.functions.numbers import ratio_to_positive
from meterledger.operators.series import get_daily_values_by_meter, filter_energy_types
from meterledger.schemas import MAIN_ENERGY_TYPES, METER_KEY

TRAINING_DAYS = 28

# A 52-week lag preserves both the season and the day of the week.
YEAR_LAG = timedelta(weeks=52)

# Clip each meter's seasonal drift to at most a halving or doubling of usage.
MAX_LOG_DRIFT = math.log(2)

# Drifts are averaged as fixed-point integers, so that forecasts do not depend on row order.
DRIFT_RESOLUTION = 10**6


def forecast_usage(
    readings: DataFrame,
    cutoff_date: date,
    horizon_days: int = 14,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
    min_days: int = 14,
) -> DataFrame:
    """Forecast daily usage for the ``horizon_days`` after ``cutoff_date``, ignoring later readings.

    A forecast is the meter's median over the last four weeks for the same day type (weekday or
    weekend), adjusted for seasonal drift. The drift is estimated per energy type from all meters
    over the same weeks a year earlier, so it also applies to new meters; without that history no
    drift is applied. Meters with fewer than ``min_days`` recent values get no forecast.
    """
    if not 0 < horizon_days <= YEAR_LAG.days - TRAINING_DAYS:
        raise ValueError(
            "the horizon must be positive and end before last year's history does"
        )
    day = F.col("recorded_date")
    value = F.col("reading_value")
    on_weekend = is_weekend(day)

    def in_period_ending(end_date: date, num_days: int) -> Column:
        return day.between(
            date_literal(end_date - timedelta(days=num_days - 1)),
            date_literal(end_date),
        )

    def median_when(condition: Column) -> Column:
        return F.median(F.when(condition, value))

    in_training = in_period_ending(cutoff_date, TRAINING_DAYS)
    in_lagged_training = in_period_ending(cutoff_date - YEAR_LAG, TRAINING_DAYS)
    in_lagged_horizon = in_period_ending(
        cutoff_date - YEAR_LAG + timedelta(days=horizon_days), horizon_days
    )
    filtered_readings = filter_energy_types(readings, energy_types)

    levels = (
        get_daily_values_by_meter(filtered_readings.where(in_training))
        .groupBy(METER_KEY)
        .agg(
            F.count("*").alias("days"),
            median_when(~on_weekend).alias("working_level"),
            median_when(on_weekend).alias("weekend_level"),
        )
        .where(F.col("days") >= min_days)
    )
    log_drift = F.log(F.col("growth"))
    clipped_drift = F.least(
        F.greatest(log_drift, F.lit(-MAX_LOG_DRIFT)), F.lit(MAX_LOG_DRIFT)
    )
    drifts = (
        get_daily_values_by_meter(
            filtered_readings.where(
                (in_lagged_training | in_lagged_horizon) & ~on_weekend
            )
        )
        .groupBy(METER_KEY)
        .agg(
            ratio_to_positive(
                median_when(in_lagged_horizon), median_when(in_lagged_training)
            ).alias("growth")
        )
        .where(F.col("growth") > 0)
        .groupBy("energy_type")
        .agg(
            (F.avg(F.floor(clipped_drift * DRIFT_RESOLUTION)) / DRIFT_RESOLUTION).alias(
                "log_drift"
            )
        )
    )

    # The drift was measured between the midpoints of the two periods, so prorate it for each day.
    drift_fraction = (F.col("ahead") + (TRAINING_DAYS - 1) / 2) / (
        (TRAINING_DAYS + horizon_days) / 2
    )
    seasonal_factor = F.exp(F.coalesce("log_drift", F.lit(0.0)) * drift_fraction)
    level_if_weekend = F.when(is_weekend("forecast_date"), F.col("weekend_level"))
    level = F.coalesce(level_if_weekend, "working_level", "weekend_level")
    return (
        # Small enough to broadcast: one row per requested energy type.
        levels.join(F.broadcast(drifts), "energy_type", "left")
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn(
            "forecast_date", F.date_add(date_literal(cutoff_date), F.col("ahead"))
        )
        .select(
            *METER_KEY,
            "forecast_date",
            F.greatest(level * seasonal_factor, F.lit(0.0)).alias("forecast_value"),
        )
    )
