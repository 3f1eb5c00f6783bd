"""Queries on the readings service's requests, responses and reliability."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import fields, records, responses
from meterledger.operators.continuity import build_backfill_requests
from meterledger.operators.increments import run_summary
from meterledger.operators.requests import (
    FetchRun,
    build_distinct_requests,
    build_requests_per_row,
    with_request_url,
)
from meterledger.plans.loads import extract_readings
from meterledger.queries.trial import (
    EXAMPLE_SERVICE_URL,
    HISTORY_START,
    RUN_DATE,
    SERVICE_URL_SETTING,
    read_cleansed_properties,
    read,
    create_recorded_service,
)
from meterledger.schemas import ENERGY_TYPES, PROPERTY_KEY
from meterledger.sources.http_service import HttpClient, LiveService
from meterledger.sources.scratch import create_scratch_folder
from meterledger.sources.tables import response_table


def build_reading_requests(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    base_url: str = EXAMPLE_SERVICE_URL,
) -> DataFrame:
    """Build a request and its URL for each property and energy type, without sending it."""
    properties_df = read_cleansed_properties(spark, data_dir).select(PROPERTY_KEY)
    return with_request_url(
        build_requests_per_row(properties_df, FetchRun(run_date)), base_url
    )


def fetch_request_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each request in a run returned data, returned nothing or failed."""
    requests_df = build_distinct_requests(
        read_cleansed_properties(spark, data_dir), FetchRun(run_date)
    )
    responses_df = create_recorded_service(spark, data_dir).call(requests_df)
    return responses.summarize_request_outcomes(requests_df, responses_df).drop(
        "start_date", "end_date"
    )


def fetch_from_live_service(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Call the service at ``spark.meterledger.service.url`` and return the persisted responses."""
    client = HttpClient(spark.conf.get(SERVICE_URL_SETTING))
    service = LiveService(
        client, response_table(spark, create_scratch_folder(spark, "responses"))
    )
    properties_df = read(spark, data_dir, "stored_properties")
    return service.call(build_distinct_requests(properties_df, FetchRun(run_date)))


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses into one typed row per record, keeping the raw values."""
    return responses.decode(read(spark, data_dir, "api_responses"), "response_id")


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each parsed record to the readings table schema."""
    return records.normalize_records(read(spark, data_dir, "api_records"), "record_id")


def extract_all_energy_types(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    energy_types: Sequence[str] = ENERGY_TYPES,
) -> DataFrame:
    """Extract one run's readings for stored properties, including water and district cooling."""
    return extract_readings(
        read(spark, data_dir, "stored_properties"),
        create_recorded_service(spark, data_dir),
        FetchRun(run_date, energy_types=energy_types),
    )


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched and new readings for each run."""
    return run_summary(
        read(spark, data_dir, "api_responses"), read(spark, data_dir, "stored_readings")
    )


def retry_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retryable requests that never received a usable response."""
    return responses.find_requests_to_retry(read(spark, data_dir, "api_responses"))


def plan_backfill_requests(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Build the requests needed to backfill all days missed by the daily lookback window."""
    return build_backfill_requests(
        read(spark, data_dir, "stored_properties"),
        read(spark, data_dir, "stored_readings"),
        first_day,
        last_day,
    )


def energy_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property codes with data per energy type, to decide which types are worth fetching."""
    return responses.compute_coverage_by_type(read(spark, data_dir, "api_responses"))


def reading_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays in days, to help size the lookback window."""
    return records.compute_arrival_delays(read(spark, data_dir, "api_records"))


def unusual_unit_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that report in an unusual unit, which the load would store unconverted."""
    return records.find_unusual_units(read(spark, data_dir, "api_records"))


def convert_reading_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize pending records to readings in kWh or m3, flagging rows that were converted."""
    converted_df = records.convert_to_storage_units(
        read(spark, data_dir, "api_records")
    )
    return records.normalize_records(converted_df, "record_id", "converted")


def audit_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types found in the property files and each run's responses."""
    file_records_df = fields.extract_file_records(
        read(spark, data_dir, "property_files")
    )
    response_records_df = fields.extract_response_records(
        read(spark, data_dir, "api_responses")
    )
    return fields.profile_fields(file_records_df.unionByName(response_records_df))
