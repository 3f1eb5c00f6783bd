"""DuckDB reference SQL for the ``reports`` queries, ignoring row order."""

from meterledger.queries.shared_sql import (
    CLEANSED_PROPERTIES,
    STORED_READINGS,
    first_five_properties_sql,
    report,
    series,
)

PROPERTY_ENERGY_REPORT = report("stored_properties")

HEAT_SERIES = series("stored_properties", "Heat")

ELECTRICITY_SERIES = series("stored_properties", "Electricity")

FIRST_FIVE_REPORT = report(first_five_properties_sql(CLEANSED_PROPERTIES))

READINGS_OF_CHOSEN_PROPERTIES = f"""
SELECT * FROM {STORED_READINGS} SEMI JOIN chosen_properties USING (property_code, location_name)"""

MATCHED_PROPERTY_REPORT = report("chosen_properties", join="JOIN")
