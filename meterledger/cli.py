"""Command-line interface: ``python -m meterledger COMMAND``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from meterledger import schemas
from meterledger.operators.requests import LOOKBACK_DAYS, FetchRun
from meterledger.operators.versions import get_readings_as_of
from meterledger.plans import backlog, history, maintenance
from meterledger.plans.daily import Refresh, refresh_selection, run_daily_job
from meterledger.plans.loads import backfill_readings
from meterledger.queries.catalog import all_queries
from meterledger.session import start_session
from meterledger.sources import tables
from meterledger.sources.database import Database
from meterledger.sources.days import ALL_DAYS, Days
from meterledger.sources.frames import create_empty_df
from meterledger.sources.http_service import HttpClient, LiveService
from meterledger.sources.service import ArchivedService, RecordedService, Service
from meterledger.sources.snapshot import Snapshot
from meterledger.sources.table import Table
from meterledger.streaming import calls, readings
from meterledger.streaming.runner import StreamConfig, read_file_stream

RECORD_STREAMS = {
    "current-values": readings.CurrentValues,
    "daily-totals": readings.DailyTotals,
    "restatement-alerts": readings.RestatementAlerts,
}
RESPONSE_STREAMS = {
    "call-health": calls.CallHealth,
    "failure-bursts": calls.FailureBursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterledger").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        options.run(start_session(options.master, dict(options.conf)), options)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    result = run_daily_job(
        spark,
        options.property_list,
        *_open_tables(spark, options, options.extra_fields),
        _create_service(spark, options),
        FetchRun(options.run_date, options.lookback_days, options.energy_types),
        first=options.first,
        allow_empty_list=options.allow_empty_list,
    )
    _write_outputs(result, options)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    selection_df = spark.read.schema(schemas.PROPERTY).parquet(options.selection)
    run = FetchRun(options.run_date, options.lookback_days, options.energy_types)
    _, reading_table = _open_tables(spark, options)
    _write_outputs(
        refresh_selection(
            selection_df, _create_service(spark, options), reading_table, run
        ),
        options,
    )


def _write_outputs(result: Refresh, options: argparse.Namespace) -> None:
    """Write outputs to new directories only, so a trial run can never overwrite a full run's results."""
    if options.output:
        result.report.write.parquet(options.output)
    if options.series_output:
        for energy_type, series_df in result.series.items():
            series_df.write.parquet(f"{options.series_output}/{energy_type.lower()}")


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    property_table, reading_table = _open_tables(spark, options)
    run = FetchRun(
        options.run_date, (options.run_date - options.since).days, options.energy_types
    )
    service = _create_service(spark, options, recorded=ArchivedService)
    backfill_readings(property_table.read(), service, reading_table, run)


def _run_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    records_df = spark.read.schema(schemas.RECORD).parquet(options.records)
    backlog.load_backlog(records_df, _open_tables(spark, options)[1], options.progress)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    days = Days.since(options.since) if options.since else ALL_DAYS
    maintenance.compact(_open_tables(spark, options)[1], days, options.buckets)


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    table = history.reading_version_table(spark, f"{options.tables}/reading_versions")
    if options.rebuild:
        records_df, responses_df = (
            (
                spark.read.schema(schema).parquet(*paths)
                if paths
                else create_empty_df(spark, schema)
            )
            for paths, schema in (
                (options.records, schemas.RECORD),
                (options.responses, schemas.RESPONSE),
            )
        )
        landed_df = Snapshot(spark, options.tables).kept_table("api_responses").read()
        history.rebuild_versions(records_df, landed_df.unionByName(responses_df), table)
    if options.output:
        get_readings_as_of(table.read(), options.as_of).write.parquet(options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_dir = f"{options.tables}/live/{options.job}"
    stream_config = StreamConfig(f"{job_dir}/checkpoint", options.interval)
    property_table, reading_table = _open_tables(spark, options)
    is_record_stream = options.job in (*RECORD_STREAMS, "named-readings")
    schema = schemas.RECORD if is_record_stream else schemas.RESPONSE
    stream_df = read_file_stream(spark, options.source, schema)
    if options.job == "load-responses":
        query = readings.load_responses(stream_df, reading_table, stream_config)
    elif options.job == "named-readings":
        query = readings.NamedReadings(spark, job_dir, property_table).start(
            stream_df, stream_config
        )
    else:
        job_class = (RECORD_STREAMS | RESPONSE_STREAMS)[options.job]
        query = job_class(spark, job_dir).start(stream_df, stream_config)
    query.awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](spark, options.snapshot)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _create_service(
    spark: SparkSession, options: argparse.Namespace, recorded: type = RecordedService
) -> Service:
    if options.responses:
        return recorded(spark.read.schema(schemas.RESPONSE).parquet(options.responses))
    client = HttpClient(
        *(options.service_url, options.timeout, options.tasks, options.threads),
        calls_per_second=options.calls_per_second,
        longest_pause_seconds=options.longest_pause,
    )
    return LiveService(
        client, Snapshot(spark, options.tables).kept_table("api_responses")
    )


def _open_tables(
    spark: SparkSession, options: argparse.Namespace, extra_fields: bool = False
) -> tuple[Table, Table]:
    """Return the property and reading tables, from the database if configured, otherwise from ``--tables``."""
    database = Database.from_settings(spark)
    if database is None:
        snapshot = Snapshot(spark, options.tables)
        property_table = tables.property_table(
            spark, snapshot.kept_table("stored_properties").path, extra_fields
        )
        return property_table, snapshot.kept_table("stored_readings")
    return (
        tables.database_property_table(
            spark, database, options.property_table, options.camel_case, extra_fields
        ),
        tables.database_reading_table(
            spark, database, options.reading_table, options.camel_case
        ),
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )

    storage_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    storage_parser.add_argument(
        "--tables", required=True, help="the folder in which tables are kept"
    )
    database_group = storage_parser.add_argument_group(
        "if spark.meterledger.jdbc.url is set"
    )
    database_group.add_argument("--property-table", default="properties")
    database_group.add_argument("--reading-table", default="readings")
    database_group.add_argument(
        "--camel-case", action="store_true", help="columns such as propertyCode"
    )

    fetch_parser = argparse.ArgumentParser(add_help=False, parents=[storage_parser])
    service_group = fetch_parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--service-url", help="the address of the readings service"
    )
    service_group.add_argument(
        "--responses", help="recorded responses to use instead of calling"
    )
    fetch_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    fetch_parser.add_argument(
        "--energy-types", nargs="+", default=schemas.MAIN_ENERGY_TYPES
    )
    fetch_parser.add_argument(
        "--timeout", type=float, default=HttpClient.timeout_seconds
    )
    fetch_parser.add_argument(
        "--tasks", type=int, default=HttpClient.tasks, help="tasks that call"
    )
    fetch_parser.add_argument(
        "--threads", type=int, default=HttpClient.threads, help="calls per task"
    )
    fetch_parser.add_argument(
        "--calls-per-second",
        type=float,
        help="the most that all tasks together may start",
    )
    fetch_parser.add_argument(
        "--longest-pause",
        type=float,
        default=HttpClient.longest_pause_seconds,
        help="seconds to wait if asked to",
    )

    report_parser = argparse.ArgumentParser(add_help=False, parents=[fetch_parser])
    report_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    report_parser.add_argument("--output", help="a new folder for the report")
    report_parser.add_argument(
        "--series-output", help="a new folder for one series per energy type"
    )

    parser = argparse.ArgumentParser(prog="meterledger")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made queries")

    daily_parser = subparsers.add_parser(
        "daily", parents=[report_parser], help="load properties and readings"
    )
    daily_parser.set_defaults(run=_run_daily)
    daily_parser.add_argument(
        "--property-list", required=True, help="a JSON file or a folder of them"
    )
    daily_parser.add_argument(
        "--first", type=int, help="fetch and report only this many properties"
    )
    daily_parser.add_argument(
        "--allow-empty-list", action="store_true", help="let it empty the table"
    )
    daily_parser.add_argument(
        "--extra-fields",
        action="store_true",
        help="keep all other fields of the list too",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[report_parser], help="fetch for chosen properties"
    )
    refresh_parser.set_defaults(run=_run_refresh)
    refresh_parser.add_argument(
        "--selection", required=True, help="a Parquet dataset of properties"
    )

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[fetch_parser], help="fetch missing days"
    )
    backfill_parser.set_defaults(run=_run_backfill)
    backfill_parser.add_argument("--since", type=date.fromisoformat, required=True)

    backlog_parser = subparsers.add_parser(
        "backlog", parents=[storage_parser], help="load records fetched earlier"
    )
    backlog_parser.set_defaults(run=_run_backlog)
    backlog_parser.add_argument(
        "--records", required=True, help="a Parquet dataset of records"
    )
    backlog_parser.add_argument(
        "--progress", required=True, help="a folder for this backlog's progress"
    )

    compact_parser = subparsers.add_parser(
        "compact", parents=[storage_parser], help="remove repeats, lay out by property"
    )
    compact_parser.set_defaults(run=_run_compact)
    compact_parser.add_argument(
        "--since", type=date.fromisoformat, help="leave earlier days as they are"
    )
    compact_parser.add_argument(
        "--buckets",
        type=int,
        help="for a whole table; by default as its size calls for",
    )

    versions_parser = subparsers.add_parser(
        "versions",
        parents=[storage_parser],
        help="rebuild or read when each value held",
    )
    versions_parser.set_defaults(run=_versions)
    versions_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="from the landed responses and those named",
    )
    versions_parser.add_argument(
        "--records", nargs="+", help="Parquet datasets of records"
    )
    versions_parser.add_argument(
        "--responses", nargs="+", help="Parquet datasets of further responses"
    )
    versions_parser.add_argument(
        "--output",
        help="a new folder for the readings as known, by default the final ones",
    )
    versions_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="an instant such as 2024-03-28T12:00Z",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[storage_parser], help="keep a live table"
    )
    stream_parser.set_defaults(run=_run_stream)
    stream_parser.add_argument(
        "job",
        choices=[
            "load-responses",
            "named-readings",
            *RECORD_STREAMS,
            *RESPONSE_STREAMS,
        ],
    )
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )

    query_parser = subparsers.add_parser(
        "query", parents=[session_parser], help="run a ready-made query"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--snapshot", required=True, help="the folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    return parser
