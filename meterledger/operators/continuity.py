"""Continuity checks for meter readings: gaps, flatlines, freshness and backfill requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal
from meterledger.functions.numbers import is_finite
from meterledger.operators.properties import filter_nonempty_codes
from meterledger.operators.requests import LOOKBACK_DAYS, FetchRun, explode_energy_types
from meterledger.operators.series import (
    get_daily_values_by_meter,
    meter_history_window,
    filter_energy_types,
    filter_valid_readings,
)
from meterledger.schemas import MAIN_ENERGY_TYPES, METER_KEY, PROPERTY_KEY

DAYS_PER_BLOCK = 64


def find_date_gaps(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each maximal range of missing dates between two recorded dates, grouped by ``key_cols``."""
    return (
        _find_island_boundaries(df, key_cols)
        .where(F.col("closes") & (F.datediff("following", "day") > 1))
        .select(
            *key_cols,
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("following", 1).alias("gap_end"),
            (F.datediff("following", "day") - 1).alias("missing_days"),
        )
    )


def _find_island_boundaries(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the first and last ``day`` of each island of consecutive dates, grouped by ``key_cols``.

    ``closes`` flags the last day of an island, and ``following`` holds the next boundary date.

    Dates are packed into 64-day bitmaps, so months of a meter's rows collapse into one row before
    the shuffle. Only boundary dates are decoded. An island that spans two bitmaps is split: one part
    ends on the last day of the block, and the next starts on the day after.
    """
    epoch_day = F.unix_date("recorded_date")
    offset = F.pmod(epoch_day, DAYS_PER_BLOCK)
    bitmaps_df = df.groupBy(*key_cols, (epoch_day - offset).alias("block_start")).agg(
        F.bit_or(_bitmask(offset)).alias("present")
    )
    bitmap = F.col("present")
    interior_bits = bitmap.bitwiseAND(F.shiftleft(bitmap, 1)).bitwiseAND(
        F.shiftrightunsigned(bitmap, 1)
    )
    boundaries_df = (
        bitmaps_df.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_BLOCK - 1)))
        )
        .where(F.bit_get(bitmap.bitwiseXOR(interior_bits), "offset") == 1)
        .select(
            *key_cols,
            F.date_from_unix_date(F.col("block_start") + F.col("offset")).alias("day"),
            (F.bit_get(F.shiftrightunsigned(bitmap, 1), "offset") == 0).alias("closes"),
        )
    )
    return boundaries_df.withColumn(
        "following", F.lead("day").over(Window.partitionBy(*key_cols).orderBy("day"))
    )


def _bitmask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def find_meter_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of missing dates within each meter's history."""
    return find_date_gaps(filter_valid_readings(readings), METER_KEY)


def daily_completeness(readings: DataFrame, run: FetchRun) -> DataFrame:
    """Count ``due_meters`` and ``missing_meters`` per energy type and day, up to the run date.

    A meter is due if it reported within the lookback window before that day. ``outage`` is true if more than
    half of the due meters are missing, most likely because a load was lost. Days with no due meters are omitted.

    To avoid exploding each meter into daily rows, each island boundary emits +1/-1 deltas for the two counts.
    The deltas are partially aggregated before the shuffle, and a running sum by date gives the daily counts.
    """
    run_date = date_literal(run.run_date)
    valid_df = filter_valid_readings(
        filter_energy_types(readings, run.energy_types)
    ).where(F.col("recorded_date") <= run_date)
    day = F.col("day")
    next_boundary = F.col("following")
    due_until = F.date_add(day, run.lookback_days)
    island_continues = ~F.col("closes") & (run.lookback_days > 0)
    last_due = F.when(island_continues, next_boundary).otherwise(
        F.least(due_until, next_boundary)
    )
    last_missing = F.when(island_continues, day).otherwise(
        F.least(due_until, F.date_sub(next_boundary, 1))
    )

    def build_delta(after: Column, due: int, missing: int) -> Column:
        return F.struct(
            F.date_add(after, 1).alias("day"),
            F.lit(due).alias("due"),
            F.lit(missing).alias("missing"),
        )

    deltas = F.inline(
        F.array(
            build_delta(day, 1, 1),
            build_delta(last_due, -1, 0),
            build_delta(last_missing, 0, -1),
        )
    )
    date_window = Window.partitionBy("energy_type").orderBy("day")
    running_counts_df = (
        _find_island_boundaries(valid_df, METER_KEY)
        .select("energy_type", deltas)
        .groupBy("energy_type", "day")
        .agg(F.sum("due").alias("due"), F.sum("missing").alias("missing"))
        .withColumns(
            {
                f"{metric}_meters": F.sum(metric).over(date_window)
                for metric in ("due", "missing")
            }
        )
        .withColumn(
            "until", F.least(F.date_sub(F.lead(day).over(date_window), 1), run_date)
        )
    )
    return running_counts_df.where("due_meters > 0 AND day <= until").select(
        "energy_type",
        F.explode(F.sequence(day, "until")).alias("recorded_date"),
        "due_meters",
        "missing_meters",
        F.expr("2 * missing_meters > due_meters AS outage"),
    )


def build_backfill_requests(
    properties: DataFrame,
    readings: DataFrame,
    start_date: date,
    end_date: date,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
    days_per_request: int = LOOKBACK_DAYS + 1,
) -> DataFrame:
    """Build non-overlapping requests covering the missing dates of each listed code and energy type."""
    period_start = date_literal(start_date)
    period_end = date_literal(end_date)
    key_cols = ["property_code", "energy_type"]
    codes_df = filter_nonempty_codes(properties).select("property_code").distinct()
    existing_df = filter_energy_types(readings, energy_types).where(
        F.col("recorded_date").between(period_start, period_end)
        & is_finite(F.col("reading_value"))
    )
    # Add sentinel dates just outside the period so that leading and trailing gaps are detected too.
    sentinels_df = codes_df.withColumn(
        "energy_type", explode_energy_types(energy_types)
    ).withColumn(
        "recorded_date",
        F.explode(F.array(F.date_sub(period_start, 1), F.date_add(period_end, 1))),
    )
    gaps_df = find_date_gaps(
        existing_df.select(sentinels_df.columns).unionByName(sentinels_df), key_cols
    )
    offsets = F.sequence(F.lit(0), F.col("missing_days") - 1, F.lit(days_per_request))
    request_start = F.date_add("gap_start", F.col("offset"))
    return (
        gaps_df.join(codes_df, "property_code", "left_semi")
        .withColumn("offset", F.explode(offsets))
        .select(
            "property_code",
            F.col("energy_type").alias("reporting_group"),
            request_start.alias("start_date"),
            F.least(F.date_add(request_start, days_per_request - 1), "gap_end").alias(
                "end_date"
            ),
        )
    )


def interpolate_gaps(readings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Return daily values with gaps of up to ``max_gap_days`` linearly interpolated and flagged as ``filled``."""
    value = F.col("reading_value")
    step = F.col("step")
    span = F.col("span")
    meter_window = meter_history_window()
    intervals_df = get_daily_values_by_meter(readings).withColumns(
        {
            "span": F.datediff(
                F.lead("recorded_date").over(meter_window), "recorded_date"
            ),
            "rise": F.lead(value).over(meter_window) - value,
        }
    )
    last_step = F.when(span <= max_gap_days + 1, span - 1).otherwise(0)
    interpolated_value = F.when(step == 0, value).otherwise(
        value + F.col("rise") * step / span
    )
    return intervals_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        *PROPERTY_KEY,
        F.date_add("recorded_date", step).alias("recorded_date"),
        "energy_type",
        interpolated_value.alias("reading_value"),
        (step > 0).alias("filled"),
    )


def find_flatline_runs(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive days on which a meter reports the same value."""
    day = F.col("recorded_date")
    value = F.col("reading_value")
    meter_window = meter_history_window()

    def has_same_value_at(offset: int) -> Column:
        other_day, other_value = (
            F.lead(column, offset).over(meter_window) for column in (day, value)
        )
        return (
            (F.datediff(other_day, day) == offset) & (other_value == value)
        ).eqNullSafe(True)

    # Keep only the first and last day of each run, so starts and ends alternate in date order.
    boundaries_df = (
        get_daily_values_by_meter(readings)
        .withColumns(
            {"continued": has_same_value_at(-1), "continues": has_same_value_at(1)}
        )
        .where(
            F.col("continued") != F.col("continues") if min_days > 1 else F.lit(True)
        )
    )
    run_start = F.max(F.when(~F.col("continued"), day)).over(meter_window)
    return (
        boundaries_df.withColumn("run_start", run_start)
        .where(~F.col("continues"))
        .select(
            *METER_KEY,
            "run_start",
            day.alias("run_end"),
            (F.datediff(day, "run_start") + 1).alias("days"),
            value,
        )
        .where(F.col("days") >= min_days)
    )


def freshness(properties: DataFrame, readings: DataFrame, run: FetchRun) -> DataFrame:
    """Return the latest reading per listed property and energy type, marked stale if before ``run.start_date``."""
    meters_df = (
        properties.select(PROPERTY_KEY)
        .distinct()
        .withColumn("energy_type", explode_energy_types(run.energy_types))
    )
    history_df = filter_energy_types(readings, run.energy_types).where(
        F.col("recorded_date") <= date_literal(run.run_date)
    )
    latest_df = (
        filter_valid_readings(history_df)
        .groupBy(METER_KEY)
        .agg(F.max(F.struct("recorded_date", "reading_value")).alias("last"))
    )
    last_date = F.col("last.recorded_date")
    status = (
        F.when(last_date.isNull(), "never")
        .when(last_date < date_literal(run.start_date), "stale")
        .otherwise("fresh")
    )
    return meters_df.join(latest_df, METER_KEY, "left").select(
        *METER_KEY,
        last_date.alias("last_date"),
        F.col("last.reading_value").alias("last_value"),
        status.alias("freshness"),
    )
