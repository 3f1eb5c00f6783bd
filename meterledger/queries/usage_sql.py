"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``usage``."""

from meterledger.queries.shared_sql import (
    DAILY_READINGS,
    IS_VALID_READING,
    METER_COLUMNS,
    PROPERTY_NAMES,
    to_hundredths,
    truncate_to_month,
)

MONTH_START = truncate_to_month("recorded_date")

DAILY_ENERGY_WIDE = f"""
SELECT property_code, location_name, recorded_date,
       max(reading_value) FILTER (energy_type = 'Electricity') AS electricity,
       max(reading_value) FILTER (energy_type = 'Heat') AS heat, sum(reading_value) AS total
FROM {DAILY_READINGS} WHERE energy_type IN ('Electricity', 'Heat') GROUP BY ALL"""

MONTHLY_PROPERTY_TOTALS = f"""
SELECT *, days = day(last_day(month_start)) AS complete
FROM (SELECT {METER_COLUMNS}, {MONTH_START} AS month_start, property_name, count(*) AS days, sum(reading_value) AS total
      FROM {DAILY_READINGS} JOIN {PROPERTY_NAMES} USING (property_code, location_name) GROUP BY ALL)"""

PORTFOLIO_ROLLUP = f"""
WITH location_days AS (
    SELECT energy_type, location_name, recorded_date, max(reading_value) AS reading_value,
           CAST(year(recorded_date) AS INTEGER) AS cal_year,
           CAST(month(recorded_date) AS INTEGER) AS cal_month
    FROM stored_readings WHERE {IS_VALID_READING} GROUP BY energy_type, location_name, recorded_date
)
SELECT energy_type, ['month', 'year', 'all'][1 + grouping(cal_year) + grouping(cal_month)] AS period_kind,
       cal_year, cal_month, sum(reading_value) AS total, count(*) AS location_days,
       count(DISTINCT location_name) AS locations
FROM location_days GROUP BY energy_type, ROLLUP (cal_year, cal_month)"""

ROLLING_FORTNIGHT_USE = f"""
SELECT *, count(*) OVER fortnight AS days, sum(reading_value) OVER fortnight AS total,
       avg(reading_value) OVER fortnight AS mean_value
FROM {DAILY_READINGS}
WINDOW fortnight AS (PARTITION BY {METER_COLUMNS} ORDER BY recorded_date
                     RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW)"""

YEAR_OVER_YEAR_USE = f"""
WITH dated AS (
    SELECT *, year(recorded_date) AS y, month(recorded_date) AS m, day(recorded_date) AS d FROM {DAILY_READINGS}
), earlier AS (
    SELECT {METER_COLUMNS}, y + 1 AS y, m, d, reading_value AS previous_value FROM dated
)
SELECT {METER_COLUMNS}, {MONTH_START} AS month_start, count(*) AS paired_days, sum(reading_value) AS total,
       sum(previous_value) AS previous_total,
       CASE WHEN previous_total > 0 THEN total / previous_total END AS ratio
FROM dated JOIN earlier USING ({METER_COLUMNS}, y, m, d) GROUP BY {METER_COLUMNS}, month_start"""

TOP_CONSUMERS_BY_MONTH = f"""
SELECT energy_type, month_start,
       CAST(row_number() OVER (PARTITION BY energy_type, month_start
                               ORDER BY amount DESC, property_code, location_name) AS INTEGER) AS place,
       property_code, location_name, amount / 100 AS total
FROM (SELECT {METER_COLUMNS}, {MONTH_START} AS month_start, sum({to_hundredths("reading_value")}) AS amount
      FROM {DAILY_READINGS} GROUP BY ALL)
QUALIFY place <= 10"""

USAGE_SPIKES = f"""
SELECT * EXCLUDE (recent), recent[(len(recent) + 1) // 2] AS usual_value
FROM (SELECT *, list_sort(list(reading_value) OVER (PARTITION BY {METER_COLUMNS} ORDER BY recorded_date
                RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS recent
      FROM {DAILY_READINGS})
WHERE len(recent) >= 14 AND usual_value > 0 AND reading_value > 4 * usual_value"""

WEEKDAY_PROFILE = f"""
SELECT {METER_COLUMNS}, CAST(isodow(recorded_date) AS INTEGER) AS day_of_week, count(*) AS days,
       avg(reading_value) AS mean_value,
       CASE WHEN min(meter_mean) > 0 THEN mean_value / min(meter_mean) END AS relative_use
FROM (SELECT *, avg(reading_value) OVER (PARTITION BY {METER_COLUMNS}) AS meter_mean FROM {DAILY_READINGS})
GROUP BY {METER_COLUMNS}, day_of_week"""

PEAK_AND_BASE_LOAD = f"""
SELECT {METER_COLUMNS}, CAST(year(recorded_date) AS INTEGER) AS cal_year, count(*) AS days,
       max(reading_value) AS peak_value,
       first(recorded_date ORDER BY reading_value DESC, recorded_date) AS peak_date,
       list(reading_value ORDER BY reading_value)[(count(*) + 9) // 10] AS base_value,
       CASE WHEN peak_value > 0 THEN avg(reading_value) / peak_value END AS load_factor
FROM {DAILY_READINGS} GROUP BY {METER_COLUMNS}, cal_year"""
