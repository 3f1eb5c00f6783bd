"""Intermediate stages of the daily job, for tracing where a row was dropped, split or changed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions.dates import written_date
from meterledger.functions.numbers import stored_precision
from meterledger.functions.text import split_on_delimiters
from meterledger.operators import properties, reports, requests, responses
from meterledger.operators.date_order import in_date_order
from meterledger.operators.records import normalize_records
from meterledger.operators.requests import FetchRun
from meterledger.operators.series import filter_energy_types
from meterledger.plans.loads import append_new_rows, extract_readings, find_new_rows
from meterledger.queries.trial import (
    EXAMPLE_SERVICE_URL,
    RUN_DATE,
    get_selected_properties_and_history,
    read_cleansed_properties,
    read,
    create_recorded_service,
    create_trial_reading_table,
)
from meterledger.schemas import PROPERTY, PROPERTY_KEY, READING
from meterledger.sources.frames import create_empty_df


def rows_with_any_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw property rows whose code is not null."""
    return read(spark, data_dir, "raw_properties").dropna(subset=["property_code"])


def rows_with_written_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw property rows whose code is neither null nor empty."""
    return properties.filter_nonempty_codes(read(spark, data_dir, "raw_properties"))


def code_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw property code with the array of tokens it splits into."""
    code_tokens = split_on_delimiters("property_code", properties.CODE_DELIMITERS)
    return rows_with_written_code(spark, data_dir).select(
        *PROPERTY_KEY, code_tokens.alias("pieces")
    )


def codes_split_at_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split property codes on commas, returning one row per token."""
    return properties.split_codes(
        rows_with_written_code(spark, data_dir), [properties.COMMA]
    )


def codes_split_at_conjunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split property codes on "ja" (Finnish "and"), returning one row per token."""
    return properties.split_codes(
        rows_with_written_code(spark, data_dir), [properties.CONJUNCTION]
    )


def rows_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows per property code."""
    return properties.count_by(
        read_cleansed_properties(spark, data_dir), ["property_code"]
    )


def rows_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows per property code, location and name."""
    return properties.count_by(
        read_cleansed_properties(spark, data_dir), PROPERTY.names
    )


def repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property codes that occur in more than one cleansed row."""
    return properties.find_duplicate_keys(
        read_cleansed_properties(spark, data_dir), ["property_code"]
    )


def repeated_code_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the property codes that have duplicates."""
    return repeated_codes(spark, data_dir).agg(F.count("*").alias("repeated_codes"))


def first_listed(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` cleansed properties, as selected for a trial run."""
    return properties.get_first_properties(
        read_cleansed_properties(spark, data_dir), count
    )


def trial_selection(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Materialize the first ``count`` stored properties as the input to a trial report."""
    return properties.materialize_first_properties(
        read(spark, data_dir, "stored_properties"), count
    )


def listed_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleansed property row into one row per requested energy type."""
    return read_cleansed_properties(spark, data_dir).withColumn(
        "reporting_group",
        requests.explode_energy_types(FetchRun(RUN_DATE).energy_types),
    )


def request_windows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a run's distinct requests with their start and end dates."""
    return requests.build_distinct_requests(
        read_cleansed_properties(spark, data_dir), FetchRun(run_date)
    )


def request_addresses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a run's distinct requests with their URLs."""
    requests_df = request_windows(spark, data_dir, run_date)
    return requests.with_request_url(requests_df, EXAMPLE_SERVICE_URL)


def run_responses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw responses to a run's requests, including failures."""
    return create_recorded_service(spark, data_dir).call(
        request_windows(spark, data_dir, run_date)
    )


def run_records(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a run's raw records, each tagged with the requested property code."""
    return responses.decode(run_responses(spark, data_dir, run_date)).drop(
        "record_index"
    )


def run_readings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a run's readings before deduplication against the readings table."""
    service = create_recorded_service(spark, data_dir)
    return extract_readings(
        read_cleansed_properties(spark, data_dir), service, FetchRun(run_date)
    )


def records_with_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the energy type column of the pending records to match the readings table."""
    return read(spark, data_dir, "api_records").withColumnRenamed(
        "reporting_group", "energy_type"
    )


def records_without_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unit column from the pending records, as the readings table does not store it."""
    return read(spark, data_dir, "api_records").drop("unit_name")


def records_with_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed date and rounded value that would be stored for each pending record."""
    return read(spark, data_dir, "api_records").withColumns(
        {
            "recorded_date": written_date("reading_time"),
            "stored_value": stored_precision("reading_value"),
        }
    )


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp and the date parsed from it."""
    records_df = records_with_stored_values(spark, data_dir)
    return records_df.select("record_id", "reading_time", "recorded_date")


def record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw value and the rounded value that would be stored."""
    records_df = records_with_stored_values(spark, data_dir)
    return records_df.select("record_id", "reading_value", "stored_value")


def waiting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the pending records to readings, preserving the schema if there are none."""
    return create_empty_df(spark, READING).unionByName(
        normalize_records(read(spark, data_dir, "api_records"))
    )


def all_fetched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending readings with the readings from all responses, keeping duplicates."""
    response_readings_df = responses.extract_response_readings(
        read(spark, data_dir, "api_responses")
    )
    return waiting_readings(spark, data_dir).unionByName(response_readings_df)


def stored_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings table in the same column order as newly fetched readings."""
    return read(spark, data_dir, "stored_readings")


def unstored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pending readings not yet in the readings table, without writing them."""
    return find_new_rows(
        create_trial_reading_table(spark, data_dir), waiting_readings(spark, data_dir)
    )


def table_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending readings not yet in the readings table and return the updated table."""
    table = create_trial_reading_table(spark, data_dir)
    append_new_rows(table, waiting_readings(spark, data_dir))
    return table.read()


def readings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings table sorted by date, nulls first."""
    return in_date_order(read(spark, data_dir, "stored_readings"))


def readings_of_type(
    spark: SparkSession, data_dir: str, energy_type: str = "Heat"
) -> DataFrame:
    """Return the stored readings of one energy type, including those with no matching property."""
    return filter_energy_types(read(spark, data_dir, "stored_readings"), [energy_type])


def chosen_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the selected properties with their readings, without sorting."""
    return reports.all_with_readings(
        *get_selected_properties_and_history(spark, data_dir)
    )


def chosen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for selected properties; those without readings keep code and location."""
    return reports.property_report(
        *get_selected_properties_and_history(spark, data_dir)
    )


def chosen_series(
    spark: SparkSession, data_dir: str, energy_type: str = "Heat"
) -> DataFrame:
    """Return the selected properties' series for one energy type, in a column named after it."""
    return reports.energy_series(
        *get_selected_properties_and_history(spark, data_dir), energy_type
    )
