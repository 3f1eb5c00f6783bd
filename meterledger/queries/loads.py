"""Queries that run a write job on a trial table and return its output."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.operators.fields import flatten_extra_fields
from meterledger.operators.inference import with_inferred_columns
from meterledger.operators.records import VALID_VERDICT, normalize_records
from meterledger.operators.reports import property_report
from meterledger.operators.requests import LOOKBACK_DAYS, FetchRun
from meterledger.operators.usage import summarize_months
from meterledger.plans import backlog, history, maintenance
from meterledger.plans.daily import refresh_selection, report_selection, run_daily_job
from meterledger.plans.loads import (
    append_new_rows,
    backfill_readings,
    populate_if_empty,
    load_properties,
    load_readings,
    overwrite_table,
)
from meterledger.queries.trial import (
    HISTORY_START,
    RUN_DATE,
    read_cleansed_properties,
    read,
    create_recorded_service,
    get_trial_database,
    create_trial_property_table,
    create_trial_reading_table,
    generate_trial_table_name,
)
from meterledger.schemas import MAIN_ENERGY_TYPES, READING
from meterledger.sources.database import Database
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.property_files import read_delivery
from meterledger.sources.scratch import create_scratch_folder
from meterledger.sources.service import ArchivedService
from meterledger.sources.snapshot import Snapshot
from meterledger.sources.tables import (
    database_property_table,
    database_reading_table,
    property_table,
)


def load_property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the property table from the source JSON files and return its contents."""
    files = read_delivery(spark, Snapshot(spark, data_dir).path("property_files"))
    return load_properties(
        files, create_trial_property_table(spark, data_dir)
    ).written.rows


def _load_properties_with_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_delivery(spark, Snapshot(spark, data_dir).path("property_files"))
    table = property_table(
        spark, create_trial_property_table(spark, data_dir).path, extra_fields=True
    )
    return load_properties(files, table).written.rows


def load_extra_property_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the property table with its extra source fields and return those fields flattened."""
    return flatten_extra_fields(_load_properties_with_extra_fields(spark, data_dir))


def infer_property_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the property table and return it with a typed column inferred for each source field."""
    return with_inferred_columns(_load_properties_with_extra_fields(spark, data_dir))


def load_daily_readings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Run one daily load and return the rows appended to the reading table."""
    result = load_readings(
        read_cleansed_properties(spark, data_dir),
        create_recorded_service(spark, data_dir),
        create_trial_reading_table(spark, data_dir),
        FetchRun(run_date, lookback_days, energy_types),
    )
    return result.written.rows


def run_daily_etl(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Run the full daily job and return its report. The job also outputs one series per energy type."""
    result = run_daily_job(
        spark,
        property_list=Snapshot(spark, data_dir).path("property_files"),
        property_table=create_trial_property_table(spark, data_dir),
        reading_table=create_trial_reading_table(spark, data_dir),
        service=create_recorded_service(spark, data_dir),
        run=FetchRun(run_date, lookback_days, energy_types),
        allow_empty_list=True,
    )
    return result.report


def load_and_report_chosen(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Load new readings for the selected properties only, then report their full history."""
    return refresh_selection(
        read(spark, data_dir, "chosen_properties"),
        create_recorded_service(spark, data_dir),
        create_trial_reading_table(spark, data_dir),
        FetchRun(run_date, lookback_days, energy_types),
    ).report


def backfill_missing_readings(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = RUN_DATE,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Backfill gaps older than the lookback window and return the appended readings."""
    return backfill_readings(
        read(spark, data_dir, "stored_properties"),
        ArchivedService(read(spark, data_dir, "history_responses")),
        create_trial_reading_table(spark, data_dir),
        FetchRun(last_day, (last_day - first_day).days, energy_types),
    ).written.rows


class _SimulatedCrash(Exception):
    pass


class _CrashingTable(ParquetTable):
    """Simulates a crash by writing about half of its first append and then raising."""

    def append(self, rows: DataFrame) -> DataFrame:
        super().append(rows.where(F.xxhash64(*rows.columns) < 0))
        raise _SimulatedCrash


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery by interrupting and restarting a backlog load. Return the reading table."""
    records = read(spark, data_dir, "api_records")
    table = create_trial_reading_table(spark, data_dir)
    checkpoint_dir = create_scratch_folder(spark, "progress")
    with suppress(_SimulatedCrash):
        crashing_table = _CrashingTable(spark, table.path, table.schema, table.dated_by)
        backlog.load_backlog(records, crashing_table, checkpoint_dir)
    backlog.load_backlog(records, table, checkpoint_dir)
    return table.read()


def sync_readings_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Sync the readings to the database twice and return the table. The second sync is a no-op."""
    database = database or get_trial_database(spark)
    table = database_reading_table(
        spark, database, generate_trial_table_name("readings")
    )
    for _ in range(2):
        append_new_rows(table, read(spark, data_dir, "stored_readings"))
    return table.read().select(READING.names)


def replace_properties_in_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the stored properties in the database with the cleansed list and return the table."""
    database = database or get_trial_database(spark)
    table = database_property_table(
        spark, database, generate_trial_table_name("properties")
    )
    overwrite_table(table, read(spark, data_dir, "stored_properties"))
    return overwrite_table(table, read_cleansed_properties(spark, data_dir)).rows


def report_chosen_from_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    energy_types: Sequence[str] = MAIN_ENERGY_TYPES,
) -> DataFrame:
    """Report on the selected properties, fetching only their readings from the database."""
    table = database_reading_table(
        spark,
        database or get_trial_database(spark),
        generate_trial_table_name("readings"),
    )
    populate_if_empty(table, read(spark, data_dir, "stored_readings"))
    return report_selection(
        read(spark, data_dir, "chosen_properties"), table, energy_types
    )


def validate_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result, read back from the accepted and quarantine tables."""
    accepted = backlog.accepted_table(spark, create_scratch_folder(spark, "accepted"))
    quarantine = backlog.quarantine_table(
        spark, create_scratch_folder(spark, "quarantine")
    )
    backlog.validate_and_route_records(
        read(spark, data_dir, "api_records"), accepted, quarantine
    )
    valid_df = accepted.read().select(
        "record_id", F.lit(VALID_VERDICT).alias("verdict")
    )
    return valid_df.unionByName(quarantine.read().select(valid_df.columns))


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched values and return the reading table."""
    table = create_trial_reading_table(spark, data_dir)
    maintenance.upsert_latest(read(spark, data_dir, "api_records"), table)
    return table.read()


def compact_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the reading table, removing exact duplicates, and return its contents."""
    table = create_trial_reading_table(spark, data_dir)
    maintenance.compact(table)
    return table.read()


def report_after_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table into buckets, append the pending records and return the property report."""
    table = create_trial_reading_table(spark, data_dir)
    maintenance.compact(table)
    append_new_rows(table, normalize_records(read(spark, data_dir, "api_records")))
    return property_report(read(spark, data_dir, "stored_properties"), table.history())


def repair_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled locations using the property list and return the reading table."""
    table = create_trial_reading_table(spark, data_dir)
    maintenance.repair_locations(table, read(spark, data_dir, "stored_properties"))
    return table.read()


def export_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reading table and return a summary of each month partition."""
    readings = read(spark, data_dir, "stored_readings")
    exported_df = maintenance.export_by_month(
        readings, create_scratch_folder(spark, "export")
    )
    return summarize_months(exported_df)


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from the reading table, then refresh it with the pending records."""
    readings = create_trial_reading_table(spark, data_dir)
    summary = maintenance.monthly_summary_table(
        spark, create_scratch_folder(spark, "monthly-totals")
    )
    maintenance.build_monthly_summary(readings, summary)
    new_readings = normalize_records(read(spark, data_dir, "api_records"))
    maintenance.refresh_monthly_summary(readings, new_readings, summary)
    return summary.read()


def keep_property_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 history of property names from the stored and new property lists."""
    table = history.property_history_table(
        spark, create_scratch_folder(spark, "history")
    )
    history.update_property_history(
        table, read(spark, data_dir, "stored_properties"), HISTORY_START
    )
    history.update_property_history(
        table, read_cleansed_properties(spark, data_dir), run_date
    )
    return table.read()


def rebuild_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched version of each meter's daily reading, with its validity interval."""
    responses = read(spark, data_dir, "api_responses").unionByName(
        read(spark, data_dir, "history_responses")
    )
    table = history.reading_version_table(
        spark, create_scratch_folder(spark, "versions")
    )
    return history.rebuild_versions(
        read(spark, data_dir, "api_records"), responses, table
    )
