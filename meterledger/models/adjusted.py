"""Weather-normalised usage and level shift detection.

Both build on ``day_factors``. A factor captures any effect shared by all meters of an energy type
on a given day, so seasonality, weekends and holidays are removed along with the weather. A day
without a factor keeps its raw usage, so no meter is dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions.dates import day_of_week, month_start
from meterledger.operators.series import get_daily_values_by_meter, meter_history_window
from meterledger.schemas import METER_KEY

# Minimum size of a shift, in standard errors. The threshold is high because the best of hundreds
# of candidate dates is selected, and because consecutive days are autocorrelated.
MIN_SIGNIFICANCE = 8


def _with_day_factors(readings: DataFrame, factors: DataFrame) -> DataFrame:
    # Small enough to broadcast: one row per fitted energy type and calendar day.
    daily_factors = F.broadcast(
        factors.select("energy_type", "recorded_date", "day_factor")
    )
    daily_values = get_daily_values_by_meter(readings).join(
        daily_factors, ["energy_type", "recorded_date"], "left"
    )
    return daily_values.fillna({"day_factor": 1.0})


def adjusted_monthly_usage(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Return total usage per meter and month, both raw and normalised by the mean day factor."""
    return (
        _with_day_factors(readings, factors)
        .groupBy(*METER_KEY, month_start("recorded_date").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.sum("reading_value").alias("total"),
            (F.sum("reading_value") / F.avg("day_factor")).alias("adjusted_total"),
        )
    )


def detect_level_shifts(
    readings: DataFrame, factors: DataFrame, min_ratio: float = 1.25, min_days: int = 28
) -> DataFrame:
    """Return meters whose adjusted usage shifted up or down by a factor of at least ``min_ratio``.

    ``shift_date`` is the change point that best splits a meter's log usage into two levels, with at
    least ``min_days`` positive values on each side. ``ratio`` is the later level over the earlier one.
    """
    meter_window = Window.partitionBy(METER_KEY)
    preceding_window = meter_history_window().rowsBetween(Window.unboundedPreceding, -1)
    log_usage = F.log(F.col("reading_value") / F.col("day_factor"))
    day_of_week_mean = F.avg(log_usage).over(
        Window.partitionBy(*METER_KEY, day_of_week("recorded_date"))
    )
    candidate_splits = (
        _with_day_factors(readings.where(F.col("reading_value") > 0), factors)
        .withColumn("residual", log_usage - day_of_week_mean)
        .withColumns(
            {
                "days_before": F.count("*").over(preceding_window),
                "sum_before": F.sum("residual").over(preceding_window),
                "days": F.count("*").over(meter_window),
                "squares": F.sum(F.col("residual") ** 2).over(meter_window),
            }
        )
        .withColumn("days_after", F.col("days") - F.col("days_before"))
        .where(F.least("days_before", "days_after") >= min_days)
    )
    # A meter's residuals sum to zero, so the sum before a split determines the means on both sides.
    weight = F.col("days_before") * F.col("days_after") / F.col("days")
    log_shift = -F.col("sum_before") / weight
    split_stats = F.struct(
        (log_shift * log_shift * weight).alias("explained"),
        F.col("recorded_date").alias("shift_date"),
        F.exp(log_shift).alias("ratio"),
        "days_before",
        "days_after",
        "squares",
    )
    best_splits = (
        candidate_splits.groupBy(METER_KEY)
        .agg(F.max(split_stats).alias("cut"))
        .select(*METER_KEY, "cut.*")
    )
    residual_variance = (F.col("squares") - F.col("explained")) / (
        F.col("days_before") + F.col("days_after")
    )
    return (
        best_splits.where(F.col("explained") >= MIN_SIGNIFICANCE**2 * residual_variance)
        .where((F.col("ratio") >= min_ratio) | (F.col("ratio") <= 1 / min_ratio))
        .drop("explained", "squares")
    )
