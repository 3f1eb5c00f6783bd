from dataclasses import replace
from datetime import date

import pytest

from meterledger.plans.loads import append_new_rows, overwrite_table
from meterledger.schemas import READING
from meterledger.sources.database import JDBC_CONFIG_PREFIX, Database, DatabaseTable
from meterledger.sources.days import Days
from meterledger.sources.tables import database_property_table, database_reading_table
from tests.helpers import INF, NAN, to_multiset, day, create_properties_df, readings_of

NON_BMP_CHAR = chr(0x1F3E0)

VALID_ROWS = [
    ("A", "L", day(1), "Heat", 12.34),
    ("A", "L", day(1), "Heat ", 12.34),
    ("A", "L", day(1), "Heat", 12.34000015258789),
    ("", NON_BMP_CHAR * 50, date(1970, 1, 1), "it's", -1e300),
    (None, None, None, None, None),
]
INVALID_ROWS = [
    ("A", NON_BMP_CHAR * 50 + "x", day(1), "Heat", 1.0),
    ("A" * 100 + " ", "L", day(1), "Heat", 1.0),
    ("A", "L", day(1), "Heat", NAN),
    ("A", "L", day(1), "Heat", -INF),
]


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def catalog(spark, database, query):
    reader = spark.read.format("jdbc").option("url", database.url)
    return [tuple(row) for row in reader.option("query", query).load().collect()]


def get_declared_columns(spark, database, table_name):
    columns = catalog(
        spark,
        database,
        "SELECT columnnumber, columnname, CAST(columndatatype AS VARCHAR(30)) AS kind"
        f" FROM sys.syscolumns JOIN sys.systables ON referenceid = tableid WHERE tablename = '{table_name}'",
    )
    return [column[1:] for column in sorted(columns)]


def list_table_names(spark, database):
    return catalog(
        spark, database, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )


def test_readings_round_trip_and_append_is_idempotent(spark, database):
    table = database_reading_table(spark, database)
    incoming_df = readings_of(spark, VALID_ROWS * 2 + INVALID_ROWS)
    first_result = append_new_rows(table, incoming_df)
    second_result = append_new_rows(table, incoming_df)
    assert to_multiset(first_result.rows.select(READING.names)) == to_multiset(
        VALID_ROWS
    )
    assert to_multiset(first_result.set_aside.select(READING.names)) == to_multiset(
        INVALID_ROWS
    )
    assert first_result.set_aside_count == len(INVALID_ROWS)
    assert second_result.rows.isEmpty()
    assert to_multiset(table.read().select(READING.names)) == to_multiset(VALID_ROWS)
    assert list_table_names(spark, database) == [("READINGS",)]


def test_creates_table_with_declared_schema(spark, database):
    database_reading_table(spark, database, camel_case=True).create_if_missing()
    assert get_declared_columns(spark, database, "READINGS") == [
        ("propertyCode", "VARCHAR(100)"),
        ("recordedDate", "DATE"),
        ("locationName", "VARCHAR(100)"),
        ("EnergyType", "VARCHAR(100)"),
        ("Value", "DOUBLE"),
    ]


def test_overwrite_preserves_column_types_and_duplicates(spark, database):
    table = database_property_table(spark, database)
    overwrite_table(table, create_properties_df(spark, [("old", "L", "N")]))
    rows = [(" A ", None, ""), (" A ", None, "")]
    assert to_multiset(
        overwrite_table(table, create_properties_df(spark, rows)).rows
    ) == to_multiset(rows)
    assert {
        data_type
        for _, data_type in get_declared_columns(spark, database, "PROPERTIES")
    } == {"VARCHAR(100)"}
    assert overwrite_table(table, create_properties_df(spark, [])).rows.isEmpty()


def test_rejected_write_raises_and_preserves_existing_rows(spark, database):
    table = database_property_table(spark, database)
    overwrite_table(table, create_properties_df(spark, [("old", "L", "N")]))
    with pytest.raises(Exception, match="truncation"):
        table.overwrite(
            create_properties_df(spark, [("new", "L", "N"), ("x" * 101, "L", "N")])
        )
    assert to_multiset(table.read()) == to_multiset([("old", "L", "N")])
    assert list_table_names(spark, database) == [("PROPERTIES",)]


def test_task_committing_twice_does_not_duplicate_rows(spark, database, monkeypatch):
    table = database_property_table(spark, database)
    table.create_if_missing()
    original_writer = DatabaseTable._writer
    writes = []

    def duplicate_first_write(self, df, table_name):
        if not df.isEmpty():
            writes.append(table_name)
            df = df.union(df) if len(writes) == 1 else df
        return original_writer(self, df, table_name)

    monkeypatch.setattr(DatabaseTable, "_writer", duplicate_first_write)
    table.append(create_properties_df(spark, [("A", "L", "N")]))
    assert len(writes) == 2
    assert to_multiset(table.read()) == to_multiset([("A", "L", "N")])


def test_read_is_partitioned_by_date_across_connections(spark, database):
    table = database_reading_table(
        spark, replace(database, connections=3), camel_case=True
    )
    rows = [
        ("A", "L", recorded_date, "Heat", 1.0)
        for recorded_date in [*map(day, range(1, 31)), None]
    ]
    append_new_rows(table, readings_of(spark, rows))
    assert table.read().rdd.getNumPartitions() == 3
    assert to_multiset(table.read().select(READING.names)) == to_multiset(rows)
    filtered_df = table.read(Days(((day(2), day(3)), (day(20), day(20))), undated=True))
    assert to_multiset(filtered_df.select(READING.names)) == to_multiset(
        [rows[1], rows[2], rows[19], rows[-1]]
    )
    assert table.read(Days()).isEmpty()


def test_connection_settings_load_from_spark_conf_and_are_hidden_from_repr(spark):
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:example://host/db",
        "password": "not-a-secret",
        "connections": "2",
    }
    assert Database.from_settings(spark) is None
    try:
        for key, value in settings.items():
            spark.conf.set(JDBC_CONFIG_PREFIX + key, value)
        database = Database.from_settings(spark)
    finally:
        for key in settings:
            spark.conf.unset(JDBC_CONFIG_PREFIX + key)
    assert database == Database(settings["url"], {"password": "not-a-secret"}, 2)
    assert "secret" not in repr(database) and "host" not in repr(database)
