"""Single-pass estimates and sampling. Only fixed-size sketches are shuffled, never readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions.dates import month_start
from meterledger.functions.numbers import is_finite
from meterledger.operators.series import filter_valid_readings
from meterledger.schemas import PROPERTY_KEY

# A theta sketch with 2**14 entries is exact up to that cardinality and has about 0.8% error above it.
THETA_LOG_ENTRIES = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking m items has an error of at most 3.5 / m of the total row count.
FREQUENT_ITEMS_ERROR = 3.5

SAMPLE_RESOLUTION = 2**32


def estimate_distinct_properties(readings: DataFrame) -> DataFrame:
    """Estimate distinct properties per energy type and month, plus an all-time row with a null month.

    A theta sketch retains the smallest hashes it has seen, so row order and duplicates do not
    affect the estimate. The all-time estimate is the union of the monthly sketches.
    """
    monthly_sketches = (
        filter_valid_readings(readings)
        .groupBy("energy_type", month_start("recorded_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*PROPERTY_KEY), THETA_LOG_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    grouping_sets = [["energy_type", "month_start"], ["energy_type"]]
    return monthly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_LOG_ENTRIES)).alias(
            "properties"
        ),
    )


def estimate_reading_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``QUANTILES`` per energy type and month, within ``rank_error`` of the true rank."""
    value = F.col("reading_value")
    estimates = F.percentile_approx(
        value, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        readings.where(is_finite(value))
        .dropna(subset=["energy_type", "recorded_date"])
        .groupBy("energy_type", month_start("recorded_date").alias("month_start"))
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def find_frequent_codes(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every property code with at least ``min_share`` of the rows, and none below half that share."""
    tolerance = min_share / 4
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(4 * FREQUENT_ITEMS_ERROR / tolerance)
    top_k = F.call_function(
        "approx_top_k",
        F.col("property_code"),
        F.lit(num_candidates),
        F.lit(max_items_tracked),
    )
    return (
        readings.where(F.col("property_code").isNotNull())
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            F.inline("frequent").alias("property_code", "estimated_rows"), "total_rows"
        )
        .where(F.col("estimated_rows") >= (min_share - tolerance) * F.col("total_rows"))
    )


def sample_properties(readings: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample about ``share`` of the properties and return all of their readings.

    Sampling is based on a hash of the seed and property key, so it needs no shuffle, is
    deterministic, and stays stable when rows are added.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), *PROPERTY_KEY), SAMPLE_RESOLUTION
    )
    return readings.dropna(subset=PROPERTY_KEY).where(
        hash_bucket < share * SAMPLE_RESOLUTION
    )
