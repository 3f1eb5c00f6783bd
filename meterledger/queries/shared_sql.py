"""DuckDB SQL fragments shared by the reference queries.

The SQL assumes that each snapshot table is registered as a view with the same name.
"""

METER_COLUMNS = "property_code, location_name, energy_type"
METER_DAY_COLUMNS = "property_code, location_name, recorded_date, energy_type"
READING_COLUMNS = f"{METER_DAY_COLUMNS}, reading_value"

IS_VALID_READING = """
    property_code IS NOT NULL AND location_name IS NOT NULL AND recorded_date IS NOT NULL
    AND energy_type IS NOT NULL AND isfinite(reading_value)"""


def to_hundredths(value: str) -> str:
    """Build SQL that converts to integer hundredths, casting via VARCHAR so 2.675 gives 268."""
    return f"CAST(round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)), 2) * 100 AS BIGINT)"


def round_two_decimals(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {to_hundredths(value)} / 100 ELSE {value} END"


def parse_date_prefix(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN TRY_CAST(left({text}, 10) AS DATE) END"""


def to_utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def truncate_to_month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def fits_text_width(*columns: str) -> str:
    """Build a predicate that checks no column exceeds 100 UTF-16 code units.

    Characters outside the Basic Multilingual Plane count as two units.
    """
    return " AND ".join(
        rf"coalesce(length(regexp_replace({column}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')), 0) <= 100"
        for column in columns
    )


def cleanse_properties_sql(source: str) -> str:
    """Build SQL that splits non-empty property codes on commas, then on "ja" (Finnish "and")."""
    return f"""(
    SELECT unnest(string_split(piece, ' ja ')) AS property_code, location_name, property_name
    FROM (SELECT unnest(string_split(property_code, ',')) AS piece, location_name, property_name
          FROM {source} WHERE property_code <> ''))"""


def run_responses_sql(
    properties: str, reporting_groups: str = "'Electricity', 'Heat'"
) -> str:
    return f"""(
    SELECT * FROM api_responses
    WHERE property_code IN (SELECT property_code FROM {properties})
      AND reporting_group IN ({reporting_groups})
      AND start_date = DATE '2024-03-17' AND end_date = DATE '2024-03-31')"""


def classify_responses_sql(responses: str) -> str:
    """Build SQL that adds each response's outcome and JSON array length, if any."""
    return f"""(
    SELECT *, CASE WHEN http_status IS NULL THEN 'transport_error'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN records IS NULL THEN 'bad_payload'
                   WHEN records = 0 THEN 'empty' ELSE 'ok' END AS outcome
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(response_body) THEN
                      CASE WHEN json_type(response_body) = 'ARRAY'
                           THEN CAST(json_array_length(response_body) AS BIGINT) END END AS records
          FROM {responses}))"""


def decode_responses_sql(responses: str) -> str:
    return f"""(
    SELECT response_id, end_date, CAST(place - 1 AS INTEGER) AS record_index, property_code,
           item ->> 'timestamp' AS reading_time, item ->> 'reportingGroup' AS reporting_group,
           item ->> 'locationName' AS location_name,
           CASE WHEN json_type(item, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(item ->> 'value' AS DOUBLE) END AS reading_value,
           item ->> 'unit' AS unit_name
    FROM (SELECT response_id, end_date, property_code,
                 unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM (SELECT *, json_extract(CASE WHEN outcome = 'ok' THEN response_body END, '$[*]') AS items
                FROM {classify_responses_sql(responses)}))
    WHERE json_type(item) = 'OBJECT')"""


def normalize_records_sql(records: str, extra_columns: str = "") -> str:
    return f"""(
    SELECT {extra_columns}{", " if extra_columns else ""}property_code, location_name,
           {parse_date_prefix("reading_time")} AS recorded_date, reporting_group AS energy_type,
           {round_two_decimals("reading_value")} AS reading_value
    FROM {records})"""


def daily(readings: str = "stored_readings") -> str:
    return f"""(
    SELECT {METER_DAY_COLUMNS}, max(reading_value) AS reading_value
    FROM {readings} WHERE {IS_VALID_READING} GROUP BY ALL)"""


def report(
    properties: str, readings: str = "stored_readings", join: str = "LEFT JOIN"
) -> str:
    return f"""
    SELECT p.property_code, p.location_name, p.property_name,
           r.recorded_date, r.energy_type, r.reading_value
    FROM {properties} p {join} {readings} r
      ON p.property_code = r.property_code AND p.location_name = r.location_name"""


def series(properties: str, energy_type: str) -> str:
    return f"""
    SELECT property_code, location_name, recorded_date, reading_value AS {energy_type.lower()}
    FROM ({report(properties)}) WHERE energy_type = '{energy_type}'"""


def first_five_properties_sql(properties: str) -> str:
    return f"""(
    SELECT property_code, location_name, property_name FROM {properties}
    ORDER BY location_name NULLS LAST, property_code NULLS LAST, property_name NULLS LAST
    LIMIT 5)"""


def with_request_url_sql(requests: str) -> str:
    return f"""
    SELECT *, 'https://meters.example/daily?Record=PropertyCode&SearchString='
              || url_encode(property_code) || '&ReportingGroup=' || reporting_group
              || '&StartTime=' || start_date || '&EndTime=' || end_date AS request_url
    FROM {requests}"""


def build_requests_sql(properties: str) -> str:
    return f"""(
    SELECT *, unnest(['Electricity', 'Heat']) AS reporting_group,
           DATE '2024-03-17' AS start_date, DATE '2024-03-31' AS end_date
    FROM {properties})"""


CLEANSED_PROPERTIES = cleanse_properties_sql("raw_properties")
RUN_REQUESTS = build_requests_sql(
    f"(SELECT DISTINCT property_code FROM {CLEANSED_PROPERTIES})"
)
STORED_READINGS = f"(SELECT {READING_COLUMNS} FROM stored_readings)"
DAILY_READINGS = daily()
PENDING_READINGS = normalize_records_sql("api_records")

FETCHED_READINGS = f"""(
    SELECT DISTINCT * FROM {normalize_records_sql("api_records", "record_id, fetched_at")} WHERE {IS_VALID_READING})"""

LATEST_READINGS = f"""(
    SELECT {READING_COLUMNS} FROM {FETCHED_READINGS}
    QUALIFY row_number() OVER (PARTITION BY {METER_DAY_COLUMNS} ORDER BY fetched_at DESC, record_id DESC) = 1)"""

PROPERTY_NAMES = """(
    SELECT property_code, location_name, min(property_name) AS property_name
    FROM stored_properties GROUP BY ALL)"""

FILE_OBJECTS = """(
    WITH documents AS (
        SELECT file_id, CASE WHEN json_valid(file_text) THEN file_text END AS document
        FROM property_files
    ), lists AS (
        SELECT file_id, CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                                                 WHEN 'OBJECT' THEN [json(document)] END AS items
        FROM documents
    ), checked AS (
        SELECT *, items IS NULL
                  OR len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) > 0 AS malformed
        FROM lists
    )
    SELECT file_id, item ->> 'locationName' AS location_name, item ->> 'propertyCode' AS property_code,
           item ->> 'propertyName' AS property_name, malformed, item
    FROM (SELECT file_id, malformed, unnest(CASE WHEN malformed THEN [NULL::JSON] ELSE items END) AS item
          FROM checked))"""

FILE_ENTRIES = f"(SELECT * EXCLUDE (item) FROM {FILE_OBJECTS})"
