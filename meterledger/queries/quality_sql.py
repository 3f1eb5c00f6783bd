"""DuckDB reference SQL for the ``quality`` queries."""

from meterledger.queries.shared_sql import (
    DAILY_READINGS,
    IS_VALID_READING,
    LATEST_READINGS,
    METER_COLUMNS,
    METER_DAY_COLUMNS,
    READING_COLUMNS,
)

RESTATED_READINGS = f"""
SELECT {METER_DAY_COLUMNS}, count(DISTINCT reading_value) AS versions, count(*) AS row_count,
       min(reading_value) AS low_value, max(reading_value) AS high_value
FROM stored_readings WHERE {IS_VALID_READING} GROUP BY ALL HAVING versions > 1"""

RECONCILE_STORE_WITH_SERVICE = f"""
WITH stored AS (
    SELECT {METER_DAY_COLUMNS}, list(reading_value) AS stored_values
    FROM stored_readings WHERE {IS_VALID_READING} GROUP BY ALL
)
SELECT {METER_DAY_COLUMNS},
       CASE WHEN stored_values IS NULL THEN 'missing_in_store'
            WHEN reading_value IS NULL THEN 'missing_at_service' ELSE 'differs' END AS finding,
       reading_value AS service_value, list_max(stored_values) AS stored_value
FROM {LATEST_READINGS} FULL JOIN stored USING ({METER_DAY_COLUMNS})
WHERE energy_type IN ('Electricity', 'Heat')
  AND recorded_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-24'
  AND NOT coalesce(list_contains(stored_values, reading_value), false)"""

ORPHAN_READINGS = """
SELECT property_code, location_name,
       CASE WHEN property_code IS NULL OR location_name IS NULL THEN 'null_key'
            WHEN property_code IN (SELECT property_code FROM stored_properties) THEN 'unknown_location'
            ELSE 'unknown_code' END AS reason,
       count(*) AS row_count, min(recorded_date) AS first_date, max(recorded_date) AS last_date
FROM stored_readings ANTI JOIN stored_properties USING (property_code, location_name)
GROUP BY property_code, location_name"""

DOUBLE_COUNTED_LOCATIONS = f"""
WITH copy_sets AS (
    SELECT location_name, energy_type, recorded_date, reading_value, list(property_code) AS members
    FROM {DAILY_READINGS} WHERE reading_value <> 0 GROUP BY ALL HAVING count(*) > 1
)
SELECT location_name, energy_type, count(DISTINCT recorded_date) AS days,
       CAST(len(list_distinct(flatten(list(members)))) AS BIGINT) AS codes,
       sum(reading_value * (len(members) - 1)) AS surplus
FROM copy_sets GROUP BY location_name, energy_type"""

WITH_NEXT_DAY = f"""(
    SELECT *, lead(recorded_date) OVER history AS next_date, lead(reading_value) OVER history AS next_value
    FROM {DAILY_READINGS} WINDOW history AS (PARTITION BY {METER_COLUMNS} ORDER BY recorded_date))"""

READING_GAPS = f"""
SELECT {METER_COLUMNS}, recorded_date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - recorded_date - 1 AS INTEGER) AS missing_days
FROM {WITH_NEXT_DAY} WHERE next_date - recorded_date > 1"""

FILL_MISSING_DAYS = f"""
SELECT {READING_COLUMNS}, false AS filled FROM {DAILY_READINGS}
UNION ALL
SELECT property_code, location_name, recorded_date + CAST(step AS INTEGER), energy_type,
       reading_value + (next_value - reading_value) * step / (next_date - recorded_date), true
FROM (SELECT *, unnest(range(1, next_date - recorded_date)) AS step
      FROM {WITH_NEXT_DAY} WHERE next_date - recorded_date - 1 <= 14)"""

STUCK_METERS = f"""
SELECT {METER_COLUMNS}, min(recorded_date) AS run_start, max(recorded_date) AS run_end,
       CAST(count(*) AS INTEGER) AS days, reading_value
FROM (SELECT *, recorded_date - CAST(row_number() OVER (
                    PARTITION BY {METER_COLUMNS}, reading_value ORDER BY recorded_date) AS INTEGER) AS run
      FROM {DAILY_READINGS})
GROUP BY {METER_COLUMNS}, reading_value, run HAVING count(*) >= 5"""

METER_FRESHNESS = f"""
WITH meters AS (
    SELECT *, unnest(['Electricity', 'Heat']) AS energy_type
    FROM (SELECT DISTINCT property_code, location_name FROM stored_properties)
), newest AS (
    SELECT {METER_COLUMNS}, max(recorded_date) AS last_date, arg_max(reading_value, recorded_date) AS last_value
    FROM {DAILY_READINGS} WHERE recorded_date <= DATE '2024-03-31' GROUP BY ALL
)
SELECT *, CASE WHEN last_date IS NULL THEN 'never' WHEN last_date < DATE '2024-03-17' THEN 'stale'
               ELSE 'fresh' END AS freshness
FROM meters LEFT JOIN newest USING ({METER_COLUMNS})"""

FINAL_DAILY_READINGS = f"SELECT * FROM {DAILY_READINGS}"

FIND_LOAD_OUTAGES = f"""
WITH reported AS (SELECT {METER_DAY_COLUMNS} FROM {DAILY_READINGS} WHERE energy_type IN ('Electricity', 'Heat')),
     due AS (SELECT DISTINCT {METER_COLUMNS}, recorded_date + CAST(unnest(range(1, 15)) AS INTEGER) AS recorded_date
             FROM reported)
SELECT energy_type, recorded_date, count(*) AS due_meters, count(*) - count(present) AS missing_meters,
       2 * missing_meters > due_meters AS outage
FROM due LEFT JOIN (SELECT *, true AS present FROM reported) USING ({METER_DAY_COLUMNS})
WHERE recorded_date <= DATE '2024-03-31' GROUP BY energy_type, recorded_date"""
