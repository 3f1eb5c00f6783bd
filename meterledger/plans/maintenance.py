"""Jobs that rewrite the reading table or maintain tables derived from it."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions.dates import month_start
from meterledger.operators.date_order import DateRanges
from meterledger.operators.increments import replace_by_key
from meterledger.operators.integrity import suggest_locations
from meterledger.operators.records import extract_valid_readings, get_latest_versions
from meterledger.operators.series import filter_valid_readings
from meterledger.operators.usage import monthly_totals
from meterledger.schemas import (
    METER_DAY_KEY,
    METER_KEY,
    MONTHLY_TOTAL,
    PROPERTY_KEY,
    READING,
)
from meterledger.session import with_settings
from meterledger.sources.buckets import Buckets, History, Layout
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.folders import Folder
from meterledger.sources.parquet_table import ParquetTable
from meterledger.sources.reading_table import ReadingTable
from meterledger.sources.scratch import materialize
from meterledger.sources.table import Table

log = logging.getLogger(__name__)

# Each task keeps one file open per month partition, and only sorts its remaining rows beyond this limit.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def upsert_latest(records: DataFrame, table: Table) -> None:
    """Upsert the latest fetched value per meter and day, replacing all stored rows for that key.

    Only the dates affected by the records are read and rewritten.
    """
    latest_df = materialize(
        get_latest_versions(extract_valid_readings(records)).select(READING.names),
        "latest",
    )
    affected_days = table.days_of(latest_df)
    table.overwrite(
        replace_by_key(table.read(affected_days), latest_df, METER_DAY_KEY),
        affected_days,
    )


def compact(table: Table, days: Days = ALL_DAYS, buckets: int | None = None) -> int:
    """Rewrite the table without exact duplicates and return the number of rows removed.

    A full compaction of a file-based table buckets it by property. ``buckets`` defaults to a count
    based on table size. Reports can then join without shuffling readings, and selections read only
    their own buckets. ``days`` limits the rewrite, e.g. to weeks fragmented by recent loads; those rows
    are written by month. Both layouts colocate each meter's month, which analyses pack before shuffling.
    """
    existing_df = table.read(days)
    count_before = existing_df.count()
    if isinstance(table, ReadingTable) and days == ALL_DAYS:
        table.overwrite_with(compact_into_buckets(table.history(), buckets))
    else:
        table.overwrite(
            _repartition_by_month_and_meter(existing_df.distinct(), table), days
        )
    removed_count = count_before - table.read(days).count()
    log.info("compaction removed %d of %d rows", removed_count, count_before)
    return removed_count


def compact_into_buckets(history: History, buckets: int | None = None) -> Buckets:
    """Deduplicate and bucket the readings.

    Bucketed rows stay in place, and only rows loaded since are shuffled. All rows are rebucketed if
    the table or one of its properties has outgrown the layout, or a different bucket count is requested.
    """
    existing = history.buckets
    target_layout = Layout.fit(history.rows, buckets)
    if (
        existing
        and buckets in (None, existing.layout.buckets)
        and existing.layout.suffices_for(target_layout)
    ):
        return existing.absorb(history.loose)
    return Buckets(target_layout.deal_distinct(history.rows), target_layout)


def repair_locations(table: Table, properties: DataFrame) -> DataFrame:
    """Correct misspelled locations in the readings using the property list, and return all suggestions.

    A name is ``renamed`` only if its closest match is unique and has the same digits: names start with
    a site number, so a different digit more likely means another building. The rest are left for review.
    No rows are added or removed, and only dates with renamed readings are rewritten.
    """
    candidates = suggest_locations(table.read(), properties).dropna(
        subset=["suggested_location"]
    )
    digits = [
        F.regexp_replace(name, r"\D", "")
        for name in ("location_name", "suggested_location")
    ]
    is_safe_rename = F.col("unrivalled") & (digits[0] == digits[1])
    suggestions = materialize(
        candidates.withColumn("renamed", is_safe_rename), "renames"
    )
    renames = suggestions.where("renamed")
    affected_days = table.days_of(table.read().join(renames, PROPERTY_KEY, "left_semi"))
    if affected_days:
        joined_df = table.read(affected_days).join(renames, PROPERTY_KEY, "left")
        corrected_name = F.coalesce("suggested_location", "location_name")
        repaired_df = table.conform(
            joined_df.withColumn("location_name", corrected_name)
        )
        # Each task sorts its output, so give it a balanced date range rather than a whole input split.
        table.overwrite(
            DateRanges.of(table.read(affected_days)).deal(repaired_df), affected_days
        )
    return suggestions


def export_by_month(readings: DataFrame, path: str) -> DataFrame:
    """Export the readings as plain Parquet partitioned by ``month``, and return the exported dataset.

    Rows are written to a hidden staging folder first, so a failed job leaves the previous export intact.
    The old partitions are then moved to ``_replaced``, which readers ignore and the owner can expire.
    There is no shuffle or sort: the reading table is loaded daily, so each task sees only a few months.
    """
    spark = readings.sparkSession
    export_id = uuid4().hex
    export = Folder(spark, path)
    staging = Folder(spark, export.add_temporary_folder("_draft"))
    df = readings.select(*READING.names, month_start("recorded_date").alias("month"))
    with_settings(df, CONCURRENT_WRITER_SETTINGS).write.mode("append").partitionBy(
        "month"
    ).parquet(staging.path)
    for source, target in (
        (export, Folder(spark, f"{export.path}/_replaced/{export_id}")),
        (staging, export),
    ):
        for name in source.names():
            if name.startswith("month="):
                source.move(name, target)
    export.remove_temporary_folders()
    return spark.read.schema(df.schema).parquet(export.path)


def monthly_summary_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, MONTHLY_TOTAL, dated_by="month_start")


def build_monthly_summary(readings: Table, summary: Table) -> None:
    summary.overwrite(
        _repartition_by_month_and_meter(monthly_totals(readings.read()), summary)
    )


def refresh_monthly_summary(
    readings: Table, new_readings: DataFrame, summary: Table
) -> None:
    """Recompute the months affected by ``new_readings``, leaving the other months' files untouched.

    The result is the same whether or not the new readings have been loaded into ``readings``.
    """
    new_readings = filter_valid_readings(new_readings).select(READING.names)
    affected_months = Days.of(new_readings, F.col("recorded_date")).whole_months()
    summary.overwrite(
        monthly_totals(readings.read(affected_months).unionByName(new_readings)),
        affected_months,
    )


def _repartition_by_month_and_meter(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition the rows so that each file holds one month for a contiguous range of meters.

    With the partitioning left by an aggregation, every task would write a file to every month. The
    remaining columns are included only so that a skewed meter can be split across partitions.
    """
    non_key_cols = [column for column in df.columns if column not in METER_KEY]
    return df.repartitionByRange(month_start(table.day), *METER_KEY, *non_key_cols)
