"""Per-meter usage baselines for measuring savings and waste."""

import math
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import date_literal, is_weekend
from meterledger.operators.series import (
    get_daily_values_by_meter,
    known,
    build_monthly_arrays,
)
from meterledger.schemas import METER_KEY

DAYS_PER_YEAR = 365.25

# The date on which the seasonal phase angle is zero.
SEASON_ORIGIN = date(2023, 1, 1)


def clipped_baselines(readings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return each meter's sigma-clipped mean, removing outliers iteratively until none remain.

    The number of iterations varies by meter, so clipping runs inside the tasks, on one array per
    meter, instead of as one Spark job per iteration.
    """

    @F.arrow_udf("kept_days long, baseline double")
    def sigma_clip_udf(histories: pa.Array) -> pa.Array:
        kept_days, baselines = _sigma_clip(histories, num_stddevs)
        return pa.StructArray.from_arrays(
            [kept_days, baselines], ["kept_days", "baseline"]
        )

    return (
        build_monthly_arrays(readings)
        .groupBy(METER_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list(known("values")))).alias("history"))
        .select(
            *METER_KEY,
            F.array_size("history").alias("days"),
            sigma_clip_udf("history").alias("fit"),
        )
        .select(
            *METER_KEY,
            "fit.kept_days",
            (F.col("days") - F.col("fit.kept_days")).alias("dropped_days"),
            "fit.baseline",
        )
    )


def _sigma_clip(
    histories: pa.ListArray, num_stddevs: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sigma-clip a batch of meters, removing each from the working set once it has converged."""
    num_meters = len(histories)
    values = histories.flatten().to_numpy()
    meter_idx = np.repeat(np.arange(num_meters), histories.value_lengths().to_numpy())
    kept_days = np.zeros(num_meters, np.int64)
    baselines = np.zeros(num_meters)
    while len(values):
        counts = np.bincount(meter_idx, minlength=num_meters)
        means = np.bincount(meter_idx, values, num_meters) / np.maximum(counts, 1)
        is_active = counts > 0
        kept_days[is_active], baselines[is_active] = counts[is_active], means[is_active]
        deviations = np.abs(values - means[meter_idx])
        stddevs = np.sqrt(
            np.bincount(meter_idx, deviations**2, num_meters)
            / np.maximum(counts - 1, 1)
        )
        is_outlier = deviations > num_stddevs * stddevs[meter_idx]
        has_outliers = np.bincount(meter_idx, is_outlier, num_meters) > 0
        keep_mask = has_outliers[meter_idx] & ~is_outlier
        values = values[keep_mask]
        meter_idx = meter_idx[keep_mask]
    return kept_days, baselines


def fit_seasonal_baselines(
    readings: DataFrame, min_days: int = 180, origin: date = SEASON_ORIGIN
) -> DataFrame:
    """Fit a least-squares regression of usage on an annual harmonic and a weekend effect per meter.

    One aggregation computes the means and covariances, and the three normal equations are solved
    in closed form, so no meter's history is held in memory. Meters with fewer than ``min_days``
    values, or with only weekdays or only weekends, cannot be fitted and are excluded.
    """
    angle = (
        2 * math.pi * F.datediff("recorded_date", date_literal(origin)) / DAYS_PER_YEAR
    )
    terms = {
        "cos": F.cos(angle),
        "sin": F.sin(angle),
        "weekend": is_weekend("recorded_date").cast("double"),
        "use": F.col("reading_value"),
    }
    names = list(terms)
    predictors = names[:-1]
    pairs = combinations_with_replacement(names, 2)
    moments = (
        get_daily_values_by_meter(readings)
        .withColumns(terms)
        .groupBy(METER_KEY)
        .agg(
            F.count("*").alias("days"),
            *[F.avg(name).alias(f"mean_{name}") for name in names],
            *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
        )
        .where((F.col("days") >= min_days) & (F.col("weekend_weekend") > 0))
    )

    def get_covariances(name: str) -> list[Column]:
        return [
            F.col("_".join(sorted((name, other), key=names.index)))
            for other in predictors
        ]

    def cramer_determinant(replaced_predictor: str | None) -> Column:
        return _determinant(
            *(
                get_covariances("use" if p == replaced_predictor else p)
                for p in predictors
            )
        )

    # Solve the normal equations with Cramer's rule.
    fitted = moments.withColumn("determinant", cramer_determinant(None)).withColumns(
        {
            f"{p}_effect": F.try_divide(cramer_determinant(p), "determinant")
            for p in predictors
        }
    )
    effect_at_means = sum(F.col(f"{p}_effect") * F.col(f"mean_{p}") for p in predictors)
    explained_variance = sum(
        F.col(f"{p}_effect") * F.col(f"{p}_use") for p in predictors
    )
    return fitted.select(
        *METER_KEY,
        "days",
        (F.col("mean_use") - effect_at_means).alias("intercept"),
        *[f"{p}_effect" for p in predictors],
        F.sqrt(F.greatest(F.col("use_use") - explained_variance, F.lit(0.0))).alias(
            "rmse"
        ),
    )


def _determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
    return (
        a[0] * (b[1] * c[2] - b[2] * c[1])
        - a[1] * (b[0] * c[2] - b[2] * c[0])
        + a[2] * (b[0] * c[1] - b[1] * c[0])
    )
