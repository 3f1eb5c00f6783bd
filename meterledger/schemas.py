"""Explicit schemas and keys. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()


def nullable_columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Codes and locations have a many-to-many relationship, so a property is identified by the
# composite key of both.
PROPERTY_KEY = ["property_code", "location_name"]
METER_KEY = [*PROPERTY_KEY, "energy_type"]
METER_DAY_KEY = [*PROPERTY_KEY, "recorded_date", "energy_type"]
SERIES_KEY = ["property_code", "reporting_group"]
REQUEST_KEY = [*SERIES_KEY, "start_date", "end_date"]

# The reporting groups of the readings service. Few buildings have the last two.
ENERGY_TYPES = ("Electricity", "Heat", "Water", "DistrictCooling")
MAIN_ENERGY_TYPES = ("Electricity", "Heat")

# The width of the VARCHAR columns in the SQL database.
MAX_TEXT_LENGTH = 100

# JSON schemas for the property list and the readings service, using the source field names.
PROPERTY_JSON = nullable_columns(
    locationName=TEXT, propertyCode=TEXT, propertyName=TEXT
)
READING_JSON = nullable_columns(
    timestamp=TEXT, reportingGroup=TEXT, locationName=TEXT, value=DOUBLE, unit=TEXT
)

PROPERTY_FILE = nullable_columns(file_id=LONG, file_name=TEXT, file_text=TEXT)

PROPERTY = nullable_columns(property_code=TEXT, location_name=TEXT, property_name=TEXT)

# Any additional fields from the property list, stored as a single VARIANT object.
EXTRA_FIELDS = "extra_fields"
PROPERTY_WITH_EXTRA_FIELDS = StructType(
    [*PROPERTY, StructField(EXTRA_FIELDS, VariantType())]
)

READING = nullable_columns(
    property_code=TEXT,
    location_name=TEXT,
    recorded_date=DATE,
    energy_type=TEXT,
    reading_value=DOUBLE,
)

READING_VERSION = StructType(
    [*READING, *nullable_columns(known_from=TIMESTAMP, known_until=TIMESTAMP)]
)

# In the SQL database, the date column comes before the location column.
DATABASE_READING = nullable_columns(
    property_code=TEXT,
    recorded_date=DATE,
    location_name=TEXT,
    energy_type=TEXT,
    reading_value=DOUBLE,
)

RESPONSE = nullable_columns(
    response_id=LONG,
    property_code=TEXT,
    reporting_group=TEXT,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    response_body=TEXT,
    error_text=TEXT,
)

RECORD = nullable_columns(
    record_id=LONG,
    property_code=TEXT,
    fetched_at=TIMESTAMP,
    reading_time=TEXT,
    reporting_group=TEXT,
    location_name=TEXT,
    reading_value=DOUBLE,
    unit_name=TEXT,
)

MONTHLY_TOTAL = nullable_columns(
    property_code=TEXT,
    location_name=TEXT,
    energy_type=TEXT,
    month_start=DATE,
    days=LONG,
    total=DOUBLE,
)
