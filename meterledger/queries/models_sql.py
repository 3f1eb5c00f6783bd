"""DuckDB SQL reference implementations of the ``models`` queries that have exactly defined results."""

from meterledger.queries.shared_sql import (
    DAILY_READINGS,
    METER_COLUMNS,
    truncate_to_month,
)
from meterledger.schemas import ENERGY_TYPES, MAIN_ENERGY_TYPES

SCALING_ITERATION_CTES = "".join(f""", levels_{n} AS (
    SELECT {METER_COLUMNS}, sum(reading_value) / sum(factor) AS level
    FROM positive JOIN factors_{n - 1} USING (energy_type, recorded_date) GROUP BY ALL
), factors_{n} AS (
    SELECT energy_type, recorded_date, sum(reading_value) / sum(level) AS factor, count(*) AS meters
    FROM positive JOIN levels_{n} USING ({METER_COLUMNS}) GROUP BY ALL
)""" for n in range(1, 11))


def _day_factors_sql(energy_types: tuple[str, ...]) -> str:
    return f"""
WITH positive AS MATERIALIZED (
    SELECT * FROM {DAILY_READINGS} WHERE reading_value > 0 AND energy_type IN {energy_types}
), factors_0 AS (
    SELECT DISTINCT energy_type, recorded_date, CAST(1 AS DOUBLE) AS factor FROM positive
){SCALING_ITERATION_CTES}
SELECT energy_type, recorded_date, factor / avg(factor) OVER (PARTITION BY energy_type) AS day_factor, meters
FROM factors_10"""


FIT_DAY_FACTORS = _day_factors_sql(MAIN_ENERGY_TYPES)

CLIPPED_METER_BASELINE = f"""
WITH RECURSIVE clipping AS (
    SELECT {METER_COLUMNS}, count(*) AS days, list(reading_value) AS kept FROM {DAILY_READINGS} GROUP BY ALL
    UNION ALL
    SELECT {METER_COLUMNS}, days, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation] AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipping)
    WHERE list_min(kept) < list_max(kept) AND len(fewer) < len(kept)
)
SELECT {METER_COLUMNS}, len(kept) AS kept_days, days - len(kept) AS dropped_days, list_avg(kept) AS baseline
FROM clipping QUALIFY row_number() OVER (PARTITION BY {METER_COLUMNS} ORDER BY len(kept)) = 1"""

WEATHER_ADJUSTED_USE = f"""
SELECT {METER_COLUMNS}, {truncate_to_month("recorded_date")} AS month_start, count(*) AS days,
       sum(reading_value) AS total, total * days / sum(coalesce(day_factor, 1)) AS adjusted_total
FROM {DAILY_READINGS} LEFT JOIN ({_day_factors_sql(ENERGY_TYPES)}) USING (energy_type, recorded_date)
GROUP BY {METER_COLUMNS}, month_start"""
