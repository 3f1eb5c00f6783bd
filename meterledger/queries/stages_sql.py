"""DuckDB reference SQL for the ``stages`` queries, ignoring row order."""

from meterledger.queries.shared_sql import (
    CLEANSED_PROPERTIES,
    RUN_REQUESTS,
    STORED_READINGS,
    PENDING_READINGS,
    decode_responses_sql,
    first_five_properties_sql,
    parse_date_prefix,
    normalize_records_sql,
    report,
    run_responses_sql,
    series,
    round_two_decimals,
    with_request_url_sql,
)

RAW_PROPERTIES = (
    "(SELECT property_code, location_name, property_name FROM raw_properties)"
)

ROWS_WITH_ANY_CODE = f"SELECT * FROM {RAW_PROPERTIES} WHERE property_code IS NOT NULL"

ROWS_WITH_WRITTEN_CODE = f"SELECT * FROM {RAW_PROPERTIES} WHERE property_code <> ''"

CODE_PIECES = f"""
SELECT property_code, location_name,
       flatten([string_split(piece, ' ja ') FOR piece IN string_split(property_code, ',')]) AS pieces
FROM ({ROWS_WITH_WRITTEN_CODE})"""

CODES_SPLIT_AT_COMMAS = f"""
SELECT unnest(string_split(property_code, ',')) AS property_code, location_name, property_name
FROM ({ROWS_WITH_WRITTEN_CODE})"""

CODES_SPLIT_AT_CONJUNCTIONS = f"""
SELECT unnest(string_split(property_code, ' ja ')) AS property_code, location_name, property_name
FROM ({ROWS_WITH_WRITTEN_CODE})"""

ROWS_PER_CODE = (
    f"SELECT property_code, count(*) AS counts FROM {CLEANSED_PROPERTIES} GROUP BY ALL"
)

ROWS_PER_LISTING = (
    f"SELECT *, count(*) AS counts FROM {CLEANSED_PROPERTIES} GROUP BY ALL"
)

REPEATED_CODES = f"{ROWS_PER_CODE} HAVING counts > 1"

REPEATED_CODE_TOTAL = f"SELECT count(*) AS repeated_codes FROM ({REPEATED_CODES})"

FIRST_LISTED = f"SELECT * FROM {first_five_properties_sql(CLEANSED_PROPERTIES)}"

TRIAL_SELECTION = f"SELECT * FROM {first_five_properties_sql('stored_properties')}"

LISTED_METERS = f"SELECT *, unnest(['Electricity', 'Heat']) AS reporting_group FROM {CLEANSED_PROPERTIES}"

REQUEST_WINDOWS = f"SELECT * FROM {RUN_REQUESTS}"

REQUEST_ADDRESSES = with_request_url_sql(RUN_REQUESTS)

RUN_RESPONSES = f"SELECT * FROM {run_responses_sql(CLEANSED_PROPERTIES)}"

RUN_RECORDS = f"""
SELECT * EXCLUDE (response_id, end_date, record_index) FROM {decode_responses_sql(run_responses_sql(CLEANSED_PROPERTIES))}"""

RUN_READINGS = f"SELECT * FROM {normalize_records_sql(decode_responses_sql(run_responses_sql(CLEANSED_PROPERTIES)))}"

RECORDS_WITH_TABLE_NAMES = (
    "SELECT * RENAME (reporting_group AS energy_type) FROM api_records"
)

RECORDS_WITHOUT_UNIT = "SELECT * EXCLUDE (unit_name) FROM api_records"

RECORDS_WITH_STORED_VALUES = f"""
SELECT *, {parse_date_prefix("reading_time")} AS recorded_date, {round_two_decimals("reading_value")} AS stored_value
FROM api_records"""

RECORD_DATES = (
    f"SELECT record_id, reading_time, recorded_date FROM ({RECORDS_WITH_STORED_VALUES})"
)

RECORD_VALUES = (
    f"SELECT record_id, reading_value, stored_value FROM ({RECORDS_WITH_STORED_VALUES})"
)

WAITING_READINGS = f"SELECT * FROM {PENDING_READINGS}"

ALL_FETCHED_READINGS = f"{WAITING_READINGS} UNION ALL {normalize_records_sql(decode_responses_sql('api_responses'))}"

STORED_IN_LOAD_ORDER = f"SELECT * FROM {STORED_READINGS}"

UNSTORED_READINGS = f"{WAITING_READINGS} EXCEPT {STORED_READINGS}"

TABLE_AFTER_APPEND = f"{STORED_IN_LOAD_ORDER} UNION ALL ({UNSTORED_READINGS})"

READINGS_BY_DATE = f"{STORED_IN_LOAD_ORDER} ORDER BY recorded_date NULLS FIRST"

READINGS_OF_TYPE = f"{STORED_IN_LOAD_ORDER} WHERE energy_type = 'Heat'"

CHOSEN_WITH_READINGS = report("chosen_properties")

CHOSEN_REPORT = f"{CHOSEN_WITH_READINGS} ORDER BY recorded_date NULLS FIRST"

CHOSEN_SERIES = series("chosen_properties", "Heat")
