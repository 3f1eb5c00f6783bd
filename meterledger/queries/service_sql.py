"""DuckDB reference SQL for the ``service`` queries."""

from meterledger.queries.shared_sql import (
    CLEANSED_PROPERTIES,
    IS_VALID_READING,
    METER_DAY_COLUMNS,
    READING_COLUMNS,
    RUN_REQUESTS,
    STORED_READINGS,
    decode_responses_sql,
    classify_responses_sql,
    normalize_records_sql,
    build_requests_sql,
    run_responses_sql,
    to_utc_date,
    with_request_url_sql,
)

BUILD_READING_REQUESTS = with_request_url_sql(
    build_requests_sql(
        f"(SELECT property_code, location_name FROM {CLEANSED_PROPERTIES})"
    )
)

FETCH_REQUEST_OUTCOMES = f"""
SELECT property_code, reporting_group, count(response_id) AS responses,
       CASE WHEN bool_or(outcome = 'ok') THEN 'ok'
            WHEN bool_or(outcome = 'empty') THEN 'empty'
            WHEN bool_or(outcome = 'bad_payload') THEN 'bad_payload'
            WHEN bool_or(outcome = 'http_error') THEN 'http_error'
            WHEN bool_or(outcome = 'transport_error') THEN 'transport_error'
            ELSE 'unanswered' END AS outcome,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records
FROM {RUN_REQUESTS} LEFT JOIN {classify_responses_sql("api_responses")}
     USING (property_code, reporting_group, start_date, end_date)
GROUP BY property_code, reporting_group"""

DECODE_RESPONSES = (
    f"SELECT * EXCLUDE (end_date) FROM {decode_responses_sql('api_responses')}"
)

NORMALIZE_READINGS = (
    f"SELECT * FROM {normalize_records_sql('api_records', 'record_id')}"
)

EXTRACT_ALL_ENERGY_TYPES = "SELECT * FROM " + normalize_records_sql(
    decode_responses_sql(
        run_responses_sql(
            "stored_properties", "'Electricity', 'Heat', 'Water', 'DistrictCooling'"
        )
    )
)

LOAD_RUN_SUMMARY = f"""
WITH received AS MATERIALIZED {normalize_records_sql(decode_responses_sql("api_responses"), "end_date")},
     unstored AS (SELECT {READING_COLUMNS} FROM received EXCEPT SELECT * FROM {STORED_READINGS}),
     firsts AS (SELECT {READING_COLUMNS}, min(end_date) AS end_date FROM received GROUP BY ALL),
     fresh AS (SELECT end_date FROM firsts f JOIN unstored u ON
               {" AND ".join(f"f.{c} IS NOT DISTINCT FROM u.{c}" for c in READING_COLUMNS.split(", "))})
SELECT end_date, calls,
       (SELECT count(*) FROM received r WHERE r.end_date = runs.end_date) AS received,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM received) r WHERE r.end_date = runs.end_date)
           AS distinct_readings,
       (SELECT count(*) FROM fresh r WHERE r.end_date = runs.end_date) AS new_readings
FROM (SELECT end_date, count(*) AS calls FROM api_responses GROUP BY ALL) runs"""

RETRY_FAILED_REQUESTS = f"""
SELECT property_code, reporting_group, start_date, end_date, count(*) OVER request AS attempts,
       fetched_at AS last_fetched_at, http_status AS last_status, error_text AS last_error
FROM {classify_responses_sql("api_responses")}
WINDOW request AS (PARTITION BY property_code, reporting_group, start_date, end_date)
QUALIFY count(CASE WHEN http_status = 404 OR outcome IN ('ok', 'empty') THEN 1 END) OVER request = 0
    AND row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1"""

PLAN_BACKFILL_REQUESTS = """
WITH wanted AS (
    SELECT *, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-03-31', INTERVAL 1 DAY))
                   AS DATE) AS day
    FROM (SELECT property_code, unnest(['Electricity', 'Heat']) AS reporting_group
          FROM (SELECT DISTINCT property_code FROM stored_properties WHERE property_code <> ''))
), missing AS (
    SELECT * FROM wanted
    EXCEPT
    SELECT property_code, energy_type, recorded_date FROM stored_readings WHERE isfinite(reading_value)
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY property_code, reporting_group ORDER BY day)
                         AS INTEGER) AS run
    FROM missing
), ranges AS (
    SELECT *, (row_number() OVER (PARTITION BY property_code, reporting_group, run ORDER BY day) - 1)
              // 15 AS part
    FROM runs
)
SELECT property_code, reporting_group, min(day) AS start_date, max(day) AS end_date
FROM ranges GROUP BY property_code, reporting_group, run, part"""

ENERGY_TYPE_COVERAGE = f"""
SELECT end_date, reporting_group, count(*) AS calls, count(DISTINCT property_code) AS asked_codes,
       count(DISTINCT property_code) FILTER (outcome = 'ok') AS codes_with_data,
       codes_with_data / asked_codes AS coverage
FROM {classify_responses_sql("api_responses")} GROUP BY end_date, reporting_group"""

READING_ARRIVAL_DELAY = f"""
WITH arrivals AS (
    SELECT {METER_DAY_COLUMNS}, CAST({to_utc_date("min(fetched_at)")} - recorded_date AS INTEGER) AS delay_days
    FROM {normalize_records_sql("api_records", "fetched_at")} WHERE {IS_VALID_READING} GROUP BY {METER_DAY_COLUMNS}
), counted AS (
    SELECT energy_type, delay_days, count(*) AS readings FROM arrivals
    WHERE delay_days >= 0 AND recorded_date >= (SELECT {to_utc_date("min(fetched_at)")} FROM api_records)
    GROUP BY ALL
)
SELECT *, sum(readings) OVER (PARTITION BY energy_type ORDER BY delay_days)
          / sum(readings) OVER (PARTITION BY energy_type) AS share_arrived
FROM counted"""

UNUSUAL_UNIT_METERS = """
WITH units AS (
    SELECT DISTINCT record_id, property_code, location_name, reporting_group, lower(unit_name) AS unit_name
    FROM api_records WHERE reporting_group IS NOT NULL AND unit_name IS NOT NULL
), usual AS (
    SELECT reporting_group, unit_name AS usual_unit FROM units GROUP BY reporting_group, unit_name
    QUALIFY row_number() OVER (PARTITION BY reporting_group ORDER BY count(*) DESC, unit_name) = 1
)
SELECT property_code, location_name, reporting_group, unit_name, usual_unit, count(*) AS records
FROM units JOIN usual USING (reporting_group) WHERE unit_name <> usual_unit GROUP BY ALL"""

RECORDS_IN_STORAGE_UNITS = """(
    SELECT * REPLACE (reading_value * coalesce(factor, 1) AS reading_value),
           factor IS NOT NULL AS converted
    FROM api_records
    LEFT JOIN (VALUES ('wh', 1e-3), ('mwh', 1e3), ('gwh', 1e6), ('l', 1e-3)) units(unit, factor)
      ON unit = lower(trim(unit_name, ' ')))"""

CONVERT_READING_UNITS = f"SELECT * FROM {normalize_records_sql(RECORDS_IN_STORAGE_UNITS, 'record_id, converted')}"
