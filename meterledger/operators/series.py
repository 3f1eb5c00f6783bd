"""Deduplicate the append-only reading table to one value per meter and day.

The maximum valid value is kept, since provisional values are usually lower than final ones.

Every analysis of a meter's history starts with ``build_monthly_arrays``, the only step that
shuffles raw readings. It deduplicates them and packs each month into one row, so later shuffles
move about 1/30 of the rows and no duplicate keys. After that, a meter's size is bounded by its
number of calendar days, regardless of its input row count, so per-meter windows and collected
lists are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterledger.functions.dates import month_start
from meterledger.functions.numbers import is_finite
from meterledger.operators.partitions import (
    repartition_by_row_count,
    repartition_to_core_multiple,
)
from meterledger.schemas import METER_DAY_KEY, METER_KEY, PROPERTY_KEY

LONGEST_MONTH = 31

# About 60 MB of monthly arrays in a hash table. A task that receives whole months holds two such tables.
MONTHS_PER_TASK = 150_000


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with no null key columns and a finite value."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in METER_DAY_KEY)
    return readings.where(key_not_null).where(is_finite(F.col("reading_value")))


def filter_energy_types(readings: DataFrame, energy_types: Sequence[str]) -> DataFrame:
    return readings.where(F.col("energy_type").isin(*energy_types))


def deduplicate_daily_readings(readings: DataFrame) -> DataFrame:
    """Return one row per meter and day, for callers that need no further shuffle by meter.

    Grouping by month keeps one aggregation entry per meter-month in each task, instead of nearly one per reading.
    """
    return explode_monthly_arrays(build_monthly_arrays(readings))


def build_monthly_arrays(
    readings: DataFrame, key: Sequence[str] = METER_KEY
) -> DataFrame:
    """Return one row per ``key`` and ``month_start``, with a daily ``values`` array (null if missing)."""
    return aggregate_monthly_arrays(filter_valid_readings(readings), key)


def aggregate_monthly_arrays(
    readings: DataFrame, key: Sequence[str] = METER_KEY
) -> DataFrame:
    """Like ``build_monthly_arrays``, for validated readings. Eagerly estimates the number of groups.

    Partial aggregation holds a full month's buffer for every group a task sees. A large table in load
    order has nearly one group per reading in each task, so it is repartitioned before aggregating.
    """
    daily_max_sql = ", ".join(
        f"max(if(day_of_month = {day}, reading_value, null))"
        for day in range(1, LONGEST_MONTH + 1)
    )
    month_key = [*key, "month_start"]
    daily_readings = readings.withColumns(
        {
            "month_start": month_start("recorded_date"),
            "day_of_month": F.dayofmonth("recorded_date"),
        }
    )
    total_groups, max_partition_groups = _estimate_distinct_keys(
        daily_readings, month_key
    )
    if max_partition_groups > MONTHS_PER_TASK:
        daily_readings = repartition_to_core_multiple(
            daily_readings, month_key, total_groups / MONTHS_PER_TASK
        )
    return daily_readings.groupBy(month_key).agg(
        F.expr(f"array({daily_max_sql})").alias("values")
    )


def _estimate_distinct_keys(rows: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Estimate the distinct count of ``key``, returning the total and the per-partition maximum."""
    sketches = rows.groupBy(F.spark_partition_id()).agg(
        F.hll_sketch_agg(F.xxhash64(*key)).alias("keys")
    )
    total_keys, max_partition_keys = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("keys")),
        F.max(F.hll_sketch_estimate("keys")),
    ).first()
    return total_keys, max_partition_keys or 0


def explode_monthly_arrays(monthly_arrays: DataFrame) -> DataFrame:
    """Explode per-meter monthly arrays back into readings, one per day with a non-null value."""
    exploded = monthly_arrays.select(
        *METER_KEY,
        "month_start",
        F.posexplode_outer("values").alias("slot", "reading_value"),
    )
    return exploded.where("reading_value IS NOT NULL").select(
        *PROPERTY_KEY,
        F.date_add("month_start", "slot").alias("recorded_date"),
        "energy_type",
        "reading_value",
    )


def get_daily_values_by_meter(readings: DataFrame) -> DataFrame:
    """Return one row per meter and day, partitioned so per-meter operations need no further shuffle.

    Eagerly counts the readings to size the partitions. Tasks sort the exploded daily rows, whose volume
    Spark cannot infer from the much smaller shuffled monthly arrays.
    """
    return explode_monthly_arrays(
        repartition_by_row_count(
            build_monthly_arrays(readings), METER_KEY, readings.count()
        )
    )


def build_meter_arrays(readings: DataFrame) -> DataFrame:
    """Return one row per meter, with arrays of ascending epoch ``days`` and their ``values``."""
    start_epoch_day = F.unix_date("month_start")
    epoch_days = F.transform(
        "values",
        lambda value, index: F.when(value.isNotNull(), start_epoch_day + index),
    )
    month_struct = F.struct(
        "month_start", known(epoch_days).alias("days"), known("values").alias("values")
    )
    return (
        build_monthly_arrays(readings)
        .groupBy(METER_KEY)
        .agg(F.sort_array(F.collect_list(month_struct)).alias("months"))
        .withColumns(
            {"days": F.flatten("months.days"), "values": F.flatten("months.values")}
        )
        .drop("months")
    )


def meter_history_window() -> WindowSpec:
    """Return a window partitioned by meter and ordered by date."""
    return Window.partitionBy(METER_KEY).orderBy("recorded_date")


def calendar_range_window(first: int, last_offset: int) -> WindowSpec:
    """Return a per-meter range window from ``first`` to ``last_offset`` days after the current row.

    Negative offsets refer to preceding days.
    """
    epoch_day_window = Window.partitionBy(METER_KEY).orderBy(
        F.unix_date("recorded_date")
    )
    return epoch_day_window.rangeBetween(first, last_offset)


def known(values: Column | str) -> Column:
    """Remove nulls (missing days) from a monthly array."""
    return F.array_compact(values)


def array_sum(values: Column | str) -> Column:
    """Sum an array that contains no nulls. Elements are added in order, so the result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
