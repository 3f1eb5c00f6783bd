"""Anomaly scoring that ranks meters for inspection by their deviation from peer meters."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.operators.series import array_sum, known, build_meter_arrays
from meterledger.schemas import ENERGY_TYPES, METER_KEY
from meterledger.sources.scratch import materialize

RECENT_DAYS = 28
SPIKE_FACTOR = 4

# Limits UDF memory: it allocates many intermediate arrays, and Spark bounds batches by meters, not days.
DAYS_AT_ONCE = 50_000

# Additive smoothing: rates are computed as if every meter had this many extra fault-free days, so
# that one bad week does not rank a new meter first.
BENEFIT_OF_DOUBT_DAYS = 56

# Each fault indicator and its minimum scale, the smallest excess over the median that can score 1.
# The first five are fractions of the meter's days; the last two are log differences.
SYMPTOMS = {
    "negative_values": 0.01,
    "zero_values": 0.05,
    "frozen_values": 0.02,
    "missing_days": 0.05,
    "spikes": 0.01,
    "erratic_use": 0.05,
    "rising_use": 0.10,
}


def rank_meters_for_inspection(
    readings: DataFrame, energy_types: Sequence[str] = ENERGY_TYPES, min_days: int = 28
) -> DataFrame:
    """Return all meters with their fault indicators, ordered by descending anomaly score.

    Indicators are scaled per energy type: each scores its excess over the median, divided by the
    distance from the median to the 90th percentile. Both statistics are robust to faulty meters.
    ``score`` is the Euclidean norm of a meter's indicator scores. Meters of other energy types or
    with fewer than ``min_days`` values cannot be scored; they come last, with a null score.
    """
    meters = materialize(build_meter_arrays(readings), "histories")
    is_scorable = F.col("energy_type").isin(*energy_types) & (
        F.array_size("days") >= min_days
    )
    unscored = meters.where(~is_scorable).select(
        *METER_KEY, F.array_size("days").alias("days")
    )
    indicators = materialize(
        _compute_fault_indicators(meters.where(is_scorable)), "symptoms"
    )
    percentiles = indicators.groupBy("energy_type").agg(
        *[
            F.percentile_approx(name, [0.5, 0.9]).alias(f"usual_{name}")
            for name in SYMPTOMS
        ]
    )

    def score_indicator(name: str) -> Column:
        median = F.col(f"usual_{name}")[0]
        p90 = F.col(f"usual_{name}")[1]
        scale = F.greatest(p90 - median, F.lit(SYMPTOMS[name]))
        return F.greatest((F.col(name) - median) / scale, F.lit(0.0))

    max_score = F.array_max("points")
    top_indicator = F.element_at(
        F.lit(list(SYMPTOMS)), F.array_position("points", max_score).cast("int")
    )
    return (
        # Small enough to broadcast: one row per requested energy type.
        indicators.join(F.broadcast(percentiles), "energy_type")
        .withColumn("points", F.array(*map(score_indicator, SYMPTOMS)))
        .select(
            *METER_KEY,
            F.sqrt(array_sum(F.transform("points", lambda p: p * p))).alias("score"),
            F.when(max_score > 0, top_indicator).alias("main_symptom"),
            "days",
            *SYMPTOMS,
        )
        .unionByName(unscored, allowMissingColumns=True)
        .orderBy(F.desc("score"), *METER_KEY)
    )


def _compute_fault_indicators(meters: DataFrame) -> DataFrame:
    peer_effects_by_type = _peer_use(meters)

    def compute_chunk(types: pa.Array, days: pa.Array, values: pa.Array) -> pa.Array:
        meter_idx = pc.list_parent_indices(days).to_numpy()
        days = days.flatten().to_numpy()
        values = values.flatten().to_numpy()
        day_effects = np.zeros(len(days))
        for energy_type, (peer_days, peer_effects) in peer_effects_by_type.items():
            type_mask = pc.equal(types, energy_type).to_numpy(zero_copy_only=False)[
                meter_idx
            ]
            day_effects[type_mask] = peer_effects[
                np.searchsorted(peer_days, days[type_mask])
            ]
        indicators = _examine(meter_idx, days, values, day_effects)
        return pa.StructArray.from_arrays(
            [indicators[name] for name in SYMPTOMS], list(SYMPTOMS)
        )

    @F.arrow_udf(", ".join(f"{name} double" for name in SYMPTOMS))
    def indicators_udf(types: pa.Array, days: pa.Array, values: pa.Array) -> pa.Array:
        chunks = _batch_slices(pc.list_value_length(days).to_numpy())
        return pa.concat_arrays(
            [
                compute_chunk(types[chunk], days[chunk], values[chunk])
                for chunk in chunks
            ]
        )

    with_indicators = meters.withColumn(
        "findings", indicators_udf("energy_type", "days", "values")
    )
    return with_indicators.select(
        *METER_KEY, F.array_size("days").alias("days"), "findings.*"
    )


def _batch_slices(n_days: np.ndarray) -> list[slice]:
    """Split a batch into slices of whole meters, each under ``DAYS_AT_ONCE`` days excluding its last meter."""
    _, starts = np.unique(
        (np.cumsum(n_days) - n_days) // DAYS_AT_ONCE, return_index=True
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(n_days)])]


def _peer_use(meters: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return, per energy type, the days and the meters' average deviation from their mean log usage on each.

    This captures the shared effect of weather, seasonality and holidays, with one entry per day.
    """
    day_effects_pdf = (
        meters.withColumn("logs", F.transform("values", lambda value: F.log(value)))
        .withColumn(
            "level", F.try_divide(array_sum(known("logs")), F.array_size(known("logs")))
        )
        .select(
            "energy_type",
            "level",
            F.inline(F.arrays_zip("days", "logs")).alias("day", "log"),
        )
        .groupBy("energy_type", "day")
        .agg(
            F.coalesce(F.avg(F.col("log") - F.col("level")), F.lit(0.0)).alias("shift")
        )
        .toPandas()
        .sort_values("day")
    )
    return {
        energy_type: (group["day"].to_numpy(), group["shift"].to_numpy())
        for energy_type, group in day_effects_pdf.groupby("energy_type")
    }


def _examine(
    meter_idx: np.ndarray, days: np.ndarray, values: np.ndarray, day_effects: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each meter's fault indicators after removing peer day effects and its weekly seasonality.

    The input arrays have one entry per meter and day, sorted by meter and then day.
    """
    n_days = np.bincount(meter_idx)
    last_day = days[np.cumsum(n_days) - 1]
    span_days = last_day - days[np.cumsum(n_days) - n_days] + 1

    def count_by_meter(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(n_days))

    def median_by_meter(indices: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Return each meter's median, or NaN for a meter without samples."""
        sorted_samples = np.append(samples[np.lexsort((samples, indices))], np.nan)
        counts = count_by_meter(indices)
        starts = np.where(counts > 0, np.cumsum(counts) - counts, len(samples))
        return (
            sorted_samples[starts + np.maximum(counts - 1, 0) // 2]
            + sorted_samples[starts + counts // 2]
        ) / 2

    is_positive = values > 0
    residual_idx = meter_idx[is_positive]
    residuals = np.log(values[is_positive]) - day_effects[is_positive]
    weekday_keys = residual_idx * 7 + days[is_positive] % 7
    residuals -= (
        np.bincount(weekday_keys, residuals)[weekday_keys]
        / np.bincount(weekday_keys)[weekday_keys]
    )
    diffs = np.diff(residuals)
    same_meter = residual_idx[1:] == residual_idx[:-1]
    is_recent = days[is_positive] > last_day[residual_idx] - RECENT_DAYS
    recent_increase = median_by_meter(
        residual_idx[is_recent], residuals[is_recent]
    ) - median_by_meter(residual_idx[~is_recent], residuals[~is_recent])
    fault_counts = {
        "negative_values": count_by_meter(meter_idx[values < 0]),
        "zero_values": count_by_meter(meter_idx[values == 0]),
        "frozen_values": count_by_meter(
            meter_idx[1:][
                (np.diff(meter_idx) == 0) & (np.diff(values) == 0) & (values[1:] != 0)
            ]
        ),
        "missing_days": span_days - n_days,
        "spikes": count_by_meter(
            residual_idx[1:][
                same_meter & (np.minimum(residuals[1:], diffs) > math.log(SPIKE_FACTOR))
            ]
        ),
    }
    return {
        name: counts / (span_days + BENEFIT_OF_DOUBT_DAYS)
        for name, counts in fault_counts.items()
    } | {
        "erratic_use": np.nan_to_num(
            median_by_meter(residual_idx[1:][same_meter], np.abs(diffs[same_meter]))
        ),
        "rising_use": np.nan_to_num(recent_increase),
    }
