"""Decomposition of daily usage into a per-meter level and a per-day factor shared across meters."""

import json
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.operators.series import (
    array_sum,
    build_meter_arrays,
    filter_energy_types,
)
from meterledger.schemas import MAIN_ENERGY_TYPES
from meterledger.sources.frames import create_small_df
from meterledger.sources.scratch import materialize

DAY_FACTOR_SCHEMA = schemas.nullable_columns(
    energy_type=schemas.TEXT,
    recorded_date=schemas.DATE,
    day_factor=schemas.DOUBLE,
    meters=schemas.LONG,
)

# Sums the levels of the meters that have a value in each slot. The factors are passed as a single
# JSON string, which Spark constant-folds into an array.
LEVEL_SUMS_SQL = """
SELECT slot, sum(level) FROM (
    SELECT explode(slots) AS slot, level FROM (
        SELECT slots, total / aggregate(slots, 0D, (exposure, slot) ->
                   exposure + from_json(:factors, 'array<double>')[slot - :first_slot]) AS level
        FROM {histories}))
GROUP BY slot"""


def day_factors(
    readings: DataFrame,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
    num_iterations: int = 10,
) -> DataFrame:
    """Fit ``value = meter level * day factor`` by iterative proportional fitting.

    Unlike a plain daily mean, the factors do not jump when a large meter starts or stops reporting.
    They are normalised to a mean of 1 within each energy type. Only positive values are used.

    The readings are materialized as one row per meter. Each iteration scans those rows and shuffles
    only per-day sums, so the shuffle size is bounded by the number of calendar days.
    """
    types = list(energy_types)
    histories = materialize(_collect_meter_histories(readings, types), "histories")
    daily_totals = (
        histories.select(
            F.inline(F.arrays_zip("slots", "values")).alias("slot", "value")
        )
        .groupBy("slot")
        .agg(F.sum("value").alias("total"), F.count("*").alias("meters"))
        .withColumn(
            "day",
            F.date_from_unix_date(F.floor(F.col("slot") / len(types)).cast("int")),
        )
        .collect()
    )
    factors = {row.slot: 1.0 for row in daily_totals}
    for _ in range(num_iterations if daily_totals else 0):
        level_sums = _sum_levels_by_slot(histories, factors)
        factors = {row.slot: row.total / level_sums[row.slot] for row in daily_totals}

    factor_rows = []
    for type_index, energy_type in enumerate(types):
        if type_totals := [
            row for row in daily_totals if row.slot % len(types) == type_index
        ]:
            mean_factor = fmean(factors[row.slot] for row in type_totals)
            factor_rows += [
                (energy_type, row.day, factors[row.slot] / mean_factor, row.meters)
                for row in type_totals
            ]
    return create_small_df(readings.sparkSession, factor_rows, DAY_FACTOR_SCHEMA)


def _collect_meter_histories(readings: DataFrame, types: list[str]) -> DataFrame:
    """Return one row per meter with its positive ``values``, their ``total`` and their ``slots``.

    A slot encodes a day and an energy type as one integer, so that it can index an array of factors.
    """
    type_index = F.array_position(F.lit(types), F.col("energy_type")).cast("int") - 1
    return (
        build_meter_arrays(
            filter_energy_types(readings, types).where(F.col("reading_value") > 0)
        )
        .withColumn("type_index", type_index)
        .select(
            F.transform(
                "days", lambda day: day * len(types) + F.col("type_index")
            ).alias("slots"),
            "values",
            array_sum("values").alias("total"),
        )
    )


def _sum_levels_by_slot(
    histories: DataFrame, factors: dict[int, float]
) -> dict[int, float]:
    first_slot = min(factors)
    dense_factors = [
        factors.get(slot, 0.0) for slot in range(first_slot, max(factors) + 1)
    ]
    sql_args = {"factors": json.dumps(dense_factors), "first_slot": first_slot}
    return dict(
        histories.sparkSession.sql(
            LEVEL_SUMS_SQL, sql_args, histories=histories
        ).collect()
    )
