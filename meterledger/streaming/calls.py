"""Streaming jobs that monitor calls to the readings service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterledger.functions.dates import utc_day
from meterledger.operators.health import (
    OUTCOME_COUNT_COLUMNS,
    merge_incidents,
    count_outcomes_per_window,
    failures_to_incidents,
)
from meterledger.schemas import TIMESTAMP, LONG, TEXT, nullable_columns
from meterledger.sources.days import Days
from meterledger.sources.parquet_table import ParquetTable
from meterledger.streaming.runner import StreamConfig

CALL_HEALTH = nullable_columns(
    window_start=TIMESTAMP,
    reporting_group=TEXT,
    calls=LONG,
    **dict.fromkeys(OUTCOME_COUNT_COLUMNS.values(), LONG),
)

INCIDENT = nullable_columns(
    property_code=TEXT, first_failure=TIMESTAMP, last_failure=TIMESTAMP, failures=LONG
)


class CallHealth:
    """Count call outcomes per 15-minute window and energy type.

    State grows by only 96 rows per day and type regardless of call volume, so it is never evicted.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = ParquetTable(spark, f"{base_path}/call_health", CALL_HEALTH)

    def start(self, responses_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(
            count_outcomes_per_window(responses_df), self.update, mode="complete"
        )

    def update(self, counts_df: DataFrame, _: int) -> None:
        self.table.overwrite(counts_df)


class FailureBursts:
    """Sessionize each property code's failed calls into incidents, with a gap of ``gap_minutes``.

    A late-arriving call can merge two earlier incidents, which a session window with a watermark
    would already have finalized.
    """

    def __init__(self, spark: SparkSession, base_path: str, gap_minutes: int = 10):
        self.gap_minutes = gap_minutes
        self.table = ParquetTable(
            spark, f"{base_path}/incidents", INCIDENT, "last_failure"
        )

    def start(self, responses_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(failures_to_incidents(responses_df), self.update)

    def update(self, failures_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so this is the only job that must detect replays by batch ID.
        label = f"batch {batch_id}"
        if self.table.version().label == label:
            return
        lookback_start = F.min("first_failure") - F.lit(
            timedelta(minutes=self.gap_minutes)
        )
        (first_day,) = failures_df.agg(utc_day(lookback_start)).first()
        if first_day is None:
            return
        days = Days.since(first_day)
        incidents_df = merge_incidents(
            self.table.read(days).unionByName(failures_df), self.gap_minutes
        )
        self.table.overwrite(incidents_df, days, label)
