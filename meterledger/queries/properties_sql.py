"""DuckDB SQL reference implementations of the ``properties`` queries."""

from meterledger.queries.shared_sql import (
    CLEANSED_PROPERTIES,
    FILE_ENTRIES,
    PROPERTY_NAMES,
)

READ_PROPERTY_FILES = f"SELECT * FROM {FILE_ENTRIES}"

CLEANSE_PROPERTY_CODES = f"SELECT * FROM {CLEANSED_PROPERTIES}"

CLEANSE_PROPERTY_CODES_TRIMMED = rf"""
SELECT * FROM (
    SELECT regexp_replace(property_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS property_code,
           location_name, property_name
    FROM {CLEANSED_PROPERTIES})
WHERE property_code <> ''"""

AUDIT_PROPERTY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key_name}' AS key_name, count(*) AS key_values, count(*) FILTER (n > 1) AS repeated_values,
           count(*) FILTER (n > 1) = 0 AS is_unique
    FROM (SELECT count(*) AS n FROM {CLEANSED_PROPERTIES} GROUP BY {key_cols})"""
    for key_name, key_cols in {
        "code": "property_code",
        "code_location": "property_code, location_name",
        "whole_row": "property_code, location_name, property_name",
    }.items()
)

PROPERTY_CODE_COUNTS = f"""
SELECT property_code, count(*) AS counts, count(DISTINCT location_name) AS locations,
       count(*) > 1 AS repeated
FROM {CLEANSED_PROPERTIES} GROUP BY property_code"""

REPEATED_PROPERTY_ROWS = f"""
SELECT property_code, location_name, property_name, count(*) AS counts
FROM {CLEANSED_PROPERTIES} GROUP BY ALL HAVING count(*) > 1"""

PROPERTY_LIST_CHANGES = f"""
WITH earlier AS (SELECT *, true AS present FROM {PROPERTY_NAMES}),
     later AS (SELECT property_code, location_name, min(property_name) AS property_name, true AS present
               FROM {CLEANSED_PROPERTIES} GROUP BY property_code, location_name)
SELECT coalesce(e.property_code, l.property_code) AS property_code,
       coalesce(e.location_name, l.location_name) AS location_name,
       CASE WHEN e.present IS NULL THEN 'added' WHEN l.present IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_kind,
       e.property_name AS old_name, l.property_name AS new_name
FROM earlier e FULL JOIN later l
  ON e.property_code IS NOT DISTINCT FROM l.property_code
 AND e.location_name IS NOT DISTINCT FROM l.location_name
WHERE e.present IS NULL OR l.present IS NULL OR e.property_name IS DISTINCT FROM l.property_name"""

LINKED_PROPERTY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT property_code, location_name FROM stored_properties
    WHERE replace(property_code, ' ', '') <> '' AND replace(location_name, ' ', '') <> ''
), neighbours AS (
    SELECT DISTINCT a.property_code AS code, b.property_code AS other
    FROM pairs a JOIN pairs b USING (location_name)
), reached(code, other) AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.code, n.other FROM reached r JOIN neighbours n ON r.other = n.code
), members AS (
    SELECT property_code, location_name, min(other) AS group_code
    FROM pairs JOIN reached ON code = property_code GROUP BY ALL
)
SELECT *, count(DISTINCT property_code) OVER (PARTITION BY group_code) AS group_codes,
       count(DISTINCT location_name) OVER (PARTITION BY group_code) AS group_locations
FROM members"""
