"""Queries that run a streaming job over a snapshot's files and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.queries.trial import (
    create_trial_property_table,
    create_trial_reading_table,
)
from meterledger.sources.scratch import create_scratch_folder
from meterledger.sources.snapshot import TABLES, Snapshot
from meterledger.streaming import calls, readings
from meterledger.streaming.runner import StreamConfig, read_file_stream


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_file_stream(
        spark, Snapshot(spark, data_dir).path(table_name), TABLES[table_name]
    )


def _run_streaming_job(
    spark: SparkSession, data_dir: str, source: str, job_class: type, *job_args
) -> DataFrame:
    job_dir = create_scratch_folder(spark, "stream")
    job = job_class(spark, job_dir, *job_args)
    job.start(
        _read_stream(spark, data_dir, source), StreamConfig(f"{job_dir}/checkpoint")
    ).awaitTermination()
    return job.table.read()


def stream_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the readings table with deduplication and return the appended rows."""
    table = create_trial_reading_table(spark, data_dir)
    initial_version = table.version()
    stream_config = StreamConfig(create_scratch_folder(spark, "checkpoint"))
    responses_df = _read_stream(spark, data_dir, "api_responses")
    readings.load_responses(responses_df, table, stream_config).awaitTermination()
    return table.written_since(initial_version)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each meter from the record stream."""
    return _run_streaming_job(spark, data_dir, "api_records", readings.CurrentValues)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming totals per day and energy type; corrections replace earlier readings."""
    return _run_streaming_job(spark, data_dir, "api_records", readings.DailyTotals)


def stream_named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records, enrich them with property names and flag unknown properties."""
    property_table = create_trial_property_table(spark, data_dir)
    return _run_streaming_job(
        spark, data_dir, "api_records", readings.NamedReadings, property_table
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when the service changes a previously reported value."""
    return _run_streaming_job(
        spark, data_dir, "api_records", readings.RestatementAlerts
    )


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API call outcomes per 15-minute window of the response stream."""
    return _run_streaming_job(spark, data_dir, "api_responses", calls.CallHealth)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each property code's failed API calls into incidents as they arrive."""
    return _run_streaming_job(spark, data_dir, "api_responses", calls.FailureBursts)
