"""Streaming jobs that maintain the reading tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterledger.functions.dates import utc_day
from meterledger.functions.numbers import stored_precision
from meterledger.operators.increments import row_changes, unseen_rows
from meterledger.operators.joins import distinct_keys
from meterledger.operators.properties import get_unique_property_names
from meterledger.operators.records import (
    FETCH_ORDER,
    extract_valid_readings,
    get_latest_versions,
    get_latest_per_meter,
    normalize_records,
    find_restatements,
)
from meterledger.operators.responses import extract_response_readings
from meterledger.plans.loads import append_new_rows
from meterledger.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    METER_DAY_KEY,
    METER_KEY,
    PROPERTY_KEY,
    READING,
    TEXT,
    nullable_columns,
)
from meterledger.sources.days import Days
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.scratch import cached
from meterledger.sources.table import Table
from meterledger.streaming.changes import ChangeLog, append_batch
from meterledger.streaming.runner import StreamConfig

FETCHED_READING = StructType(
    [*nullable_columns(record_id=LONG, fetched_at=TIMESTAMP), *READING]
)

CURRENT_VALUE = nullable_columns(
    property_code=TEXT,
    location_name=TEXT,
    energy_type=TEXT,
    recorded_date=DATE,
    reading_value=DOUBLE,
    fetched_at=TIMESTAMP,
)

DAILY_TOTAL = nullable_columns(
    recorded_date=DATE, energy_type=TEXT, meters=LONG, total=DOUBLE
)

NAMED_READING = StructType(
    [
        *nullable_columns(record_id=LONG),
        *READING,
        *nullable_columns(property_name=TEXT, listed=BOOLEAN),
    ]
)

ALERT = nullable_columns(
    record_id=LONG,
    property_code=TEXT,
    location_name=TEXT,
    recorded_date=DATE,
    energy_type=TEXT,
    fetched_at=TIMESTAMP,
    old_value=DOUBLE,
    new_value=DOUBLE,
)


def load_responses(
    responses_df: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append new readings from successful responses to the reading table, skipping duplicates."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            append_new_rows(table, batch_df)

    table.create_if_missing()
    return config.start(extract_response_readings(responses_df), load_batch)


class CurrentValues:
    """Maintain the latest reading per meter, ignoring readings dated after their fetch date."""

    def __init__(self, spark: SparkSession, base_path: str):
        order_cols = ["recorded_date", "fetched_at"]
        self.table = ChangeLog(
            spark, f"{base_path}/current_values", CURRENT_VALUE, METER_KEY, order_cols
        )

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Track each meter's latest reading in the state store and emit it for the meters in each batch."""
        valid_df = extract_valid_readings(records_df).where(
            F.col("recorded_date") <= utc_day("fetched_at")
        )
        return config.start(get_latest_per_meter(valid_df), self.update, mode="update")

    def update(self, changes_df: DataFrame, _: int) -> None:
        self.table.apply(changes_df)


class DailyTotals:
    """Maintain totals per day and energy type, using the most recently fetched version of each reading.

    Each batch looks up only its own meter-day keys, upserts those that changed, and applies the deltas
    to the totals. Readings have two decimals, so rounding totals to two removes floating-point drift.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.latest = ChangeLog(
            spark,
            f"{base_path}/latest",
            FETCHED_READING,
            METER_DAY_KEY,
            FETCH_ORDER,
            "recorded_date",
        )
        self.table = ParquetTable(
            spark, f"{base_path}/daily_totals", DAILY_TOTAL, "recorded_date"
        )

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(extract_valid_readings(records_df), self.update)

    def update(self, readings_df: DataFrame, _: int) -> None:
        with cached(get_latest_versions(readings_df)) as incoming_df:
            days = self.latest.log.days_of(incoming_df)
            existing_df = self.latest.read(days, incoming_df.select(METER_DAY_KEY))
            existing_df = existing_df.select(
                *METER_DAY_KEY, F.struct(*FETCH_ORDER, "reading_value").alias("old")
            )
            is_newer = F.struct(*FETCH_ORDER, "reading_value") > F.col("old")
            changes_df = incoming_df.join(existing_df, METER_DAY_KEY, "left").where(
                F.col("old").isNull() | is_newer
            )
            with cached(changes_df):
                # Write totals first, labeled with their base log version, so a replay cannot double-count.
                base_version = str(self.latest.log.version().number)
                if self.table.version().label != base_version:
                    self.table.overwrite(
                        self._moved_totals(changes_df, days), days, label=base_version
                    )
                self.latest.apply(changes_df)

    def _moved_totals(self, changes_df: DataFrame, days: Days) -> DataFrame:
        deltas_df = changes_df.select(
            "recorded_date",
            "energy_type",
            F.col("old").isNull().cast("long").alias("meters"),
            (
                F.col("reading_value") - F.coalesce("old.reading_value", F.lit(0.0))
            ).alias("total"),
        )
        grouped = (
            self.table.read(days)
            .unionByName(deltas_df)
            .groupBy("recorded_date", "energy_type")
        )
        return grouped.agg(
            F.sum("meters").alias("meters"),
            stored_precision(F.sum("total")).alias("total"),
        )


class NamedReadings:
    """Deduplicate records and enrich each with its property name as of the record's first arrival."""

    def __init__(self, spark: SparkSession, base_path: str, properties: Table):
        self.properties = properties
        self.table = ParquetTable(
            spark, f"{base_path}/named_readings", NAMED_READING, "recorded_date"
        )

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(normalize_records(records_df, "record_id"), self.update)

    def update(self, readings_df: DataFrame, _: int) -> None:
        # Redelivered records are exact duplicates with the same date, so other days need not be scanned.
        existing_df = self.table.read(self.table.days_of(readings_df))
        names_df = get_unique_property_names(self.properties.read()).withColumn(
            "listed", F.lit(True)
        )
        new_df = readings_df.distinct().join(existing_df, "record_id", "left_anti")
        append_batch(
            self.table,
            new_df.join(names_df, PROPERTY_KEY, "left").fillna({"listed": False}),
        )


class RestatementAlerts:
    """Emit an alert for each value that differs from the previously fetched one.

    Alerts for a batch's meter-day keys are recomputed from the stored history, so a late-arriving
    record updates or retracts earlier alerts. Only the changes are written.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.history = ParquetTable(
            spark, f"{base_path}/history", FETCHED_READING, "recorded_date"
        )
        self.table = ChangeLog(
            spark, f"{base_path}/alerts", ALERT, ["record_id"], dated_by="recorded_date"
        )

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(extract_valid_readings(records_df), self.update)

    def update(self, readings_df: DataFrame, _: int) -> None:
        with cached(readings_df):
            days = Days.of(readings_df, self.history.day)
            keys_df = distinct_keys(readings_df, METER_DAY_KEY)

            def read_affected_history() -> DataFrame:
                return self.history.read(days).join(keys_df, METER_DAY_KEY, "left_semi")

            append_batch(
                self.history, unseen_rows(readings_df, read_affected_history())
            )
            recomputed_df = find_restatements(read_affected_history())
            existing_df = self.table.read(days, keys_df)
            self.table.apply(row_changes(existing_df, recomputed_df, ["record_id"]))
