"""DuckDB SQL batch equivalents of the final ``streams`` tables, computed over the full input."""

from meterledger.queries.shared_sql import (
    FETCHED_READINGS,
    LATEST_READINGS,
    METER_COLUMNS,
    METER_DAY_COLUMNS,
    PROPERTY_NAMES,
    STORED_READINGS,
    decode_responses_sql,
    classify_responses_sql,
    normalize_records_sql,
    to_utc_date,
)

STREAM_LOAD_RESPONSES = f"SELECT * FROM {normalize_records_sql(decode_responses_sql('api_responses'))} EXCEPT {STORED_READINGS}"

STREAM_LATEST_VALUES = f"""
SELECT {METER_COLUMNS}, recorded_date, reading_value, fetched_at FROM {FETCHED_READINGS}
WHERE recorded_date <= {to_utc_date("fetched_at")}
QUALIFY row_number() OVER (PARTITION BY {METER_COLUMNS}
                           ORDER BY recorded_date DESC, fetched_at DESC, record_id DESC) = 1"""

STREAM_DAILY_TOTALS = f"""
SELECT recorded_date, energy_type, count(*) AS meters, sum(reading_value) AS total
FROM {LATEST_READINGS} GROUP BY ALL"""

STREAM_NAMED_READINGS = f"""
SELECT r.*, n.property_name, n.property_code IS NOT NULL AS listed
FROM (SELECT DISTINCT * FROM {normalize_records_sql("api_records", "record_id")}) r LEFT JOIN {PROPERTY_NAMES} n
  ON r.property_code = n.property_code AND r.location_name = n.location_name"""

STREAM_RESTATEMENT_ALERTS = f"""
SELECT record_id, {METER_DAY_COLUMNS}, fetched_at,
       lag(reading_value) OVER (PARTITION BY {METER_DAY_COLUMNS} ORDER BY fetched_at, record_id) AS old_value,
       reading_value AS new_value
FROM {FETCHED_READINGS} QUALIFY old_value <> new_value"""

STREAM_CALL_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, reporting_group,
       count(*) AS calls, count(*) FILTER (outcome = 'ok') AS ok_calls,
       count(*) FILTER (outcome = 'empty') AS empty_calls,
       count(*) FILTER (outcome = 'bad_payload') AS bad_payloads,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'transport_error') AS transport_errors
FROM {classify_responses_sql("api_responses")} GROUP BY ALL"""

STREAM_FAILURE_BURSTS = """
WITH failed AS (
    SELECT property_code, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at))
               OVER (PARTITION BY property_code ORDER BY fetched_at) > 600000000 AS opens
    FROM api_responses WHERE http_status IS NULL OR http_status = 429 OR http_status >= 500
), numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END)
                  OVER (PARTITION BY property_code ORDER BY fetched_at) AS incident
    FROM failed
)
SELECT property_code, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures
FROM numbered GROUP BY property_code, incident"""
