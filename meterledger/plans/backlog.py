"""Load the backlog of records that have been fetched but not yet loaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger import schemas
from meterledger.functions.dates import utc_day, within_utc_day
from meterledger.operators.records import VALID_VERDICT, normalize_records, verdict
from meterledger.plans.loads import append_new_rows
from meterledger.sources.days import Days
from meterledger.sources.folders import Folder
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.table import Table

log = logging.getLogger(__name__)

QUARANTINED_RECORD = StructType(
    [*schemas.RECORD, *schemas.nullable_columns(verdict=schemas.TEXT)]
)


def load_backlog(records: DataFrame, table: Table, checkpoint_dir: str) -> list[date]:
    """Append new readings one run at a time, oldest first, and return the run dates loaded.

    A run is all records fetched on one UTC day. Completed runs are checkpointed with their record
    count in ``checkpoint_dir``, which must be unique to this backlog, and are skipped on restart.
    A run that was interrupted or has late-arriving records is reloaded, appending only missing rows.
    """
    checkpoints = Folder(records.sparkSession, checkpoint_dir)
    run_counts = records.groupBy(utc_day("fetched_at")).count().collect()
    markers = {run: f"{run}_{count}" for run, count in run_counts}
    completed_markers = set(checkpoints.names())
    readings = normalize_records(records, "fetched_at")
    days_by_run = Days.of_each(
        readings, F.col("recorded_date"), batch=utc_day("fetched_at")
    )
    pending_runs = sorted(
        run for run in days_by_run if markers[run] not in completed_markers
    )
    for run_date in pending_runs:
        run_readings = readings.where(within_utc_day(F.col("fetched_at"), run_date))
        append_new_rows(table, run_readings, days_by_run[run_date])
        checkpoints.add(markers[run_date])
        log.info("loaded the run of %s", run_date)
    return pending_runs


def accepted_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, schemas.RECORD, dated_by="fetched_at")


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, QUARANTINED_RECORD, dated_by="fetched_at")


def validate_and_route_records(
    records: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Idempotently append valid records to ``accepted`` and invalid records to ``quarantine``.

    Quarantined records are stored unchanged, with the rejection reason in ``verdict``.
    """
    with_verdict = records.withColumn("verdict", verdict())
    append_new_rows(accepted, with_verdict.where(F.col("verdict") == VALID_VERDICT))
    append_new_rows(quarantine, with_verdict.where(F.col("verdict") != VALID_VERDICT))
