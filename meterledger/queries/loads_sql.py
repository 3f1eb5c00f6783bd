"""DuckDB SQL reference implementations of the ``loads`` queries."""

from meterledger.queries.shared_sql import (
    CLEANSED_PROPERTIES,
    FILE_ENTRIES,
    FILE_OBJECTS,
    IS_VALID_READING,
    LATEST_READINGS,
    METER_COLUMNS,
    METER_DAY_COLUMNS,
    PROPERTY_NAMES,
    READING_COLUMNS,
    STORED_READINGS,
    PENDING_READINGS,
    cleanse_properties_sql,
    daily,
    decode_responses_sql,
    fits_text_width,
    parse_date_prefix,
    truncate_to_month,
    normalize_records_sql,
    report,
    run_responses_sql,
    to_utc_date,
)

LOAD_PROPERTY_DIMENSION = f"SELECT * FROM {cleanse_properties_sql(FILE_ENTRIES)}"

LOAD_DAILY_READINGS = f"""
SELECT * FROM {normalize_records_sql(decode_responses_sql(run_responses_sql(CLEANSED_PROPERTIES)))} EXCEPT SELECT * FROM {STORED_READINGS}"""

RUN_DAILY_ETL = f"""
WITH listed AS MATERIALIZED ({LOAD_PROPERTY_DIMENSION}),
     fetched AS {normalize_records_sql(decode_responses_sql(run_responses_sql("listed")))},
     updated AS ({STORED_READINGS} UNION ALL (SELECT * FROM fetched EXCEPT {STORED_READINGS}))
{report("listed", "updated")}"""

RESUME_INTERRUPTED_LOAD = f"SELECT * FROM {STORED_READINGS} UNION ALL ({PENDING_READINGS} EXCEPT {STORED_READINGS})"

SYNC_READINGS_TO_DATABASE = f"""
SELECT DISTINCT * FROM {STORED_READINGS}
WHERE {fits_text_width("property_code", "location_name", "energy_type")}
  AND coalesce(isfinite(reading_value), true)"""

REPLACE_PROPERTIES_IN_DATABASE = f"""
SELECT * FROM {CLEANSED_PROPERTIES} WHERE {fits_text_width("property_code", "location_name", "property_name")}"""

VALIDATE_API_RECORDS = f"""
SELECT DISTINCT record_id,
       CASE WHEN coalesce(property_code, '') = '' OR coalesce(location_name, '') = '' THEN 'missing_key'
            WHEN length(property_code) > 100 OR length(location_name) > 100 THEN 'too_long'
            WHEN coalesce(reporting_group, '') NOT IN ('Electricity', 'Heat', 'Water', 'DistrictCooling')
                THEN 'unknown_type'
            WHEN day IS NULL THEN 'bad_date'
            WHEN day > fetch_day OR day < fetch_day - 14 THEN 'outside_window'
            WHEN reading_value IS NULL OR NOT isfinite(reading_value) THEN 'bad_value'
            ELSE 'ok' END AS verdict
FROM (SELECT *, {parse_date_prefix("reading_time")} AS day, {to_utc_date("fetched_at")} AS fetch_day
      FROM api_records)"""

UPSERT_LATEST_READINGS = f"""
WITH latest AS MATERIALIZED {LATEST_READINGS}
SELECT * FROM latest UNION ALL SELECT * FROM {STORED_READINGS} ANTI JOIN latest USING ({METER_DAY_COLUMNS})"""

COMPACT_STORED_READINGS = f"SELECT DISTINCT * FROM {STORED_READINGS}"

REPORT_AFTER_COMPACTION = report(
    "stored_properties", f"({STORED_READINGS} UNION {PENDING_READINGS})"
)

EXPORT_READINGS_BY_MONTH = f"""
SELECT {truncate_to_month("recorded_date")} AS month_start, count(*) AS row_count,
       min(recorded_date) AS first_date, max(recorded_date) AS last_date,
       sum(reading_value) FILTER (isfinite(reading_value)) AS value_sum
FROM stored_readings GROUP BY ALL"""

REFRESH_MONTHLY_TOTALS = f"""
SELECT {METER_COLUMNS}, {truncate_to_month("recorded_date")} AS month_start, count(*) AS days, sum(reading_value) AS total
FROM {daily(f"({STORED_READINGS} UNION ALL {PENDING_READINGS})")} GROUP BY ALL"""

KEEP_PROPERTY_HISTORY = f"""
WITH earlier AS {PROPERTY_NAMES},
     later AS (SELECT property_code, location_name, min(property_name) FROM {CLEANSED_PROPERTIES} GROUP BY ALL)
SELECT *, DATE '2023-01-01' AS valid_from, DATE '2024-03-31' AS valid_until
FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, DATE '2023-01-01', NULL FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, DATE '2024-03-31', NULL FROM (FROM later EXCEPT FROM earlier)"""


LOAD_AND_REPORT_CHOSEN = f"""
WITH fetched AS {normalize_records_sql(decode_responses_sql(run_responses_sql("chosen_properties")))},
     updated AS ({STORED_READINGS} UNION ALL (SELECT * FROM fetched EXCEPT {STORED_READINGS}))
{report("chosen_properties", "updated")}"""

REPORT_CHOSEN_FROM_DATABASE = f"""
WITH held AS (
    SELECT * FROM stored_readings
    WHERE {fits_text_width("property_code", "location_name")} AND coalesce(isfinite(reading_value), true)
      AND energy_type IN ('Electricity', 'Heat'))
{report("chosen_properties", "held")}"""

BACKFILL_MISSING_READINGS = f"""
SELECT r.* EXCLUDE (response_id)
FROM {normalize_records_sql(decode_responses_sql("history_responses"), "response_id")} r JOIN history_responses h USING (response_id)
WHERE h.property_code IN (SELECT property_code FROM stored_properties WHERE property_code <> '')
  AND h.reporting_group IN ('Electricity', 'Heat')
  AND r.recorded_date BETWEEN greatest(h.start_date, DATE '2023-01-01')
                          AND least(h.end_date, DATE '2024-03-31')
  AND NOT EXISTS (SELECT 1 FROM stored_readings s
                  WHERE s.property_code = h.property_code AND s.energy_type = h.reporting_group
                    AND s.recorded_date = r.recorded_date AND isfinite(s.reading_value))
EXCEPT SELECT * FROM {STORED_READINGS}"""

LOAD_EXTRA_PROPERTY_FIELDS = f"""
WITH RECURSIVE objects AS MATERIALIZED (
    SELECT row_number() OVER () AS number, * FROM {FILE_OBJECTS} WHERE property_code <> ''
), nodes (number, field_path, node) AS (
    SELECT number, field.key, field.value FROM objects, json_each(item) field
    WHERE field.key NOT IN ('propertyCode', 'locationName', 'propertyName')
    UNION ALL
    SELECT number, field_path || '.' || field.key, field.value FROM nodes, json_each(node) field
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), leaves AS (
    SELECT number, field_path, node ->> '$' AS written, json_type(node) IN ('VARCHAR', 'BOOLEAN') AS is_text
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT unnest(regexp_split_to_array(property_code, ',| ja ')) AS property_code, location_name, property_name,
       field_path, CASE WHEN is_text THEN written END AS text_value,
       CASE WHEN NOT is_text THEN CAST(written AS DOUBLE) END AS number_value
FROM objects LEFT JOIN leaves USING (number)"""


def _fetched_readings_sql(responses: str) -> str:
    return f"""
    SELECT fetched_at, r.* EXCLUDE (response_id)
    FROM {normalize_records_sql(decode_responses_sql(responses), "response_id")} r JOIN {responses} USING (response_id)"""


REBUILD_READING_HISTORY = f"""
WITH sighted AS (
    FROM {normalize_records_sql("api_records", "fetched_at")}
    UNION ALL {_fetched_readings_sql("api_responses")} UNION ALL {_fetched_readings_sql("history_responses")}
), per_instant AS (
    SELECT {METER_DAY_COLUMNS}, max(reading_value) AS reading_value, fetched_at AS known_from
    FROM sighted WHERE {IS_VALID_READING} GROUP BY ALL
), changes AS (
    FROM per_instant
    QUALIFY reading_value IS DISTINCT FROM lag(reading_value) OVER (PARTITION BY {METER_DAY_COLUMNS} ORDER BY known_from)
)
SELECT {READING_COLUMNS}, known_from, lead(known_from) OVER (PARTITION BY {METER_DAY_COLUMNS} ORDER BY known_from) AS known_until
FROM changes"""
