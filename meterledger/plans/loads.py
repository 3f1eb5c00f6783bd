"""Load steps for the property and reading tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from meterledger.operators.continuity import build_backfill_requests
from meterledger.operators.difference import rows_not_in
from meterledger.operators.properties import audit_keys, cleanse_codes
from meterledger.operators.records import normalize_records
from meterledger.operators.requests import FetchRun, build_distinct_requests
from meterledger.operators.responses import (
    FAILURE_OUTCOMES,
    UNANSWERED,
    parse_response_bodies,
    extract_response_readings,
    find_unanswered_requests,
    explode_payload,
)
from meterledger.schemas import EXTRA_FIELDS
from meterledger.sources.buckets import History
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.property_files import (
    select_listed_properties,
    parse_property_files,
)
from meterledger.sources.scratch import cached, materialize
from meterledger.sources.service import Service
from meterledger.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The rows written, and the rows rejected because the table could not store them unchanged."""

    rows: DataFrame
    set_aside: DataFrame
    set_aside_count: int


@dataclass(frozen=True)
class PropertyLoadResult:
    written: WriteResult
    unreadable_files: int
    audit: list[Row]


@dataclass(frozen=True)
class ReadingLoadResult:
    written: WriteResult
    calls_by_outcome: dict[str, int]


def find_new_rows(
    table: Table,
    df: DataFrame,
    days: Days | None = None,
    excerpt: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows not yet in the table. Cost scales with ``df``, not with the table.

    Only the dates present in ``df`` are read. Callers can pass ``days`` explicitly, or skip the table
    scan by passing an ``excerpt`` that contains every stored row that could match. ``df`` is evaluated
    several times, so it should be cached or cheap to compute.
    """
    if excerpt is not None:
        return rows_not_in(df, History(excerpt))
    if days is not None:
        return rows_not_in(df, table.history(days))
    days, row_count = (
        Days.with_count(df, table.day) if table.dated_by else (ALL_DAYS, None)
    )
    return rows_not_in(df, table.history(days), row_count)


def append_new_rows(
    table: Table,
    df: DataFrame,
    days: Days | None = None,
    excerpt: DataFrame | None = None,
) -> WriteResult:
    """Append only the rows returned by ``find_new_rows``, which makes the load idempotent."""
    table.create_if_missing()
    valid_df, rejected_df, rejected_count = _split_valid_and_rejected(
        table, table.conform(df)
    )
    return WriteResult(
        table.append(find_new_rows(table, valid_df, days, excerpt)),
        rejected_df,
        rejected_count,
    )


def overwrite_table(table: Table, df: DataFrame) -> WriteResult:
    table.create_if_missing()
    valid_df, rejected_df, rejected_count = _split_valid_and_rejected(
        table, table.conform(df)
    )
    table.overwrite(valid_df)
    return WriteResult(table.read(), rejected_df, rejected_count)


def populate_if_empty(table: Table, df: DataFrame) -> WriteResult | None:
    """Create and populate the table without deduplicating. Do nothing if it already has rows.

    An interrupted initial load leaves an empty table, so an empty table is treated as missing.
    """
    table.create_if_missing()
    if not table.read().isEmpty():
        return None
    valid_df, rejected_df, rejected_count = _split_valid_and_rejected(
        table, table.conform(df)
    )
    return WriteResult(table.append(valid_df), rejected_df, rejected_count)


def _split_valid_and_rejected(
    table: Table, df: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    reject_condition = table.misfit()
    if reject_condition is None:
        return df, df.limit(0), 0
    rejected_df = df.where(reject_condition)
    rejected_count = rejected_df.count()
    if rejected_count:
        log.warning(
            "%d rows do not fit the table's columns and are set aside", rejected_count
        )
    return df.where(~reject_condition), rejected_df, rejected_count


def load_properties(
    files: DataFrame, table: Table, allow_empty: bool = True
) -> PropertyLoadResult:
    """Overwrite the property table with the cleansed contents of the input files.

    Unreadable files and duplicate keys are reported but do not fail the load. If ``allow_empty`` is
    false, input with no property codes raises ``ValueError`` and leaves the table unchanged. If the
    table has the extra fields column, all other source fields are loaded as well.
    """
    entries = parse_property_files(
        files, extra_fields=EXTRA_FIELDS in table.schema.names
    )
    if not allow_empty and cleanse_codes(select_listed_properties(entries)).isEmpty():
        raise ValueError(
            "the delivery holds no property code and would empty the property table"
        )
    parse_metrics = Observation()
    entries = entries.observe(parse_metrics, F.count_if("malformed").alias("files"))
    write_result = overwrite_table(
        table, cleanse_codes(select_listed_properties(entries))
    )
    unreadable_files = parse_metrics.get.get("files", 0)
    if unreadable_files:
        log.warning(
            "%d property files are unreadable and were left out", unreadable_files
        )
    audit = audit_keys(write_result.rows).collect()
    for key in audit:
        level = logging.INFO if key.is_unique else logging.WARNING
        log.log(
            level,
            "%d of %d %s keys repeat",
            key.repeated_values,
            key.key_values,
            key.key_name,
        )
    return PropertyLoadResult(write_result, unreadable_files, audit)


def extract_readings(
    properties: DataFrame, service: Service, run: FetchRun
) -> DataFrame:
    """Fetch all readings for the given property codes. Failed calls produce no rows."""
    return extract_response_readings(
        service.call(build_distinct_requests(properties, run))
    )


def load_readings(
    properties: DataFrame, service: Service, table: Table, run: FetchRun
) -> ReadingLoadResult:
    """Fetch the run's readings for the given property codes and append the new ones.

    Rows are compared on all columns, so a restated value is stored alongside the earlier one.
    """
    with _parse_and_cache_responses(
        service.call(build_distinct_requests(properties, run))
    ) as (readings, call_counts):
        return ReadingLoadResult(append_new_rows(table, readings), call_counts)


def load_selected_readings(
    selection: DataFrame, service: Service, table: Table, run: FetchRun
) -> tuple[ReadingLoadResult, DataFrame]:
    """Like ``load_readings``, but also return a subset of the updated table that covers the selection.

    The table is queried once, for the selected properties and those in the service's responses.
    That subset is used to identify new rows, then unioned with them to give the full history.
    """
    table.create_if_missing()
    with _parse_and_cache_responses(
        service.call(build_distinct_requests(selection, run))
    ) as (readings, call_counts):
        existing_df = table.read_for(
            selection.select(table.looked_up_by).union(
                readings.select(table.looked_up_by)
            )
        )
        write_result = append_new_rows(table, readings, excerpt=existing_df)
    return ReadingLoadResult(write_result, call_counts), existing_df.unionByName(
        write_result.rows
    )


def backfill_readings(
    properties: DataFrame, service: Service, table: Table, run: FetchRun
) -> ReadingLoadResult:
    """Like ``load_readings``, but request only the missing dates. Intended for long lookbacks.

    Readings outside their request's date range are dropped, so a date that already has a value does
    not get a second one. Requests with no response are counted as ``unanswered``.
    """
    table.create_if_missing()
    existing_df = table.read(Days(((run.start_date, run.run_date),)))
    gap_requests = build_backfill_requests(
        properties, existing_df, run.start_date, run.run_date, run.energy_types
    )
    requests = materialize(gap_requests, "requests")
    responses = service.call(requests)
    with _parse_and_cache_responses(responses) as (readings, call_counts):
        write_result = append_new_rows(
            table, readings.where("recorded_date BETWEEN start_date AND end_date")
        )
    if unanswered_count := find_unanswered_requests(requests, responses).count():
        log.warning("%d requests got no answer", unanswered_count)
        call_counts[UNANSWERED] = unanswered_count
    return ReadingLoadResult(write_result, call_counts)


@contextmanager
def _parse_and_cache_responses(
    responses: DataFrame,
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield the readings with their requested date range, and the call count per outcome.

    Response bodies are parsed once and cached for the duration of the block. Failed calls are logged.
    """
    range_cols = ["start_date", "end_date"]
    with cached(
        parse_response_bodies(responses).select(
            "property_code", *range_cols, "outcome", "payload"
        )
    ) as parsed:
        call_counts = dict(parsed.groupBy("outcome").count().collect())
        failure_counts = {
            outcome: call_counts[outcome]
            for outcome in FAILURE_OUTCOMES
            if outcome in call_counts
        }
        if total_failures := sum(failure_counts.values()):
            log.warning(
                "%d of %d calls failed: %s",
                total_failures,
                sum(call_counts.values()),
                failure_counts,
            )
        yield normalize_records(
            explode_payload(parsed, *range_cols), *range_cols
        ), call_counts
