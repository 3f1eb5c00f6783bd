"""HTTP client that calls the live readings service in parallel on the executors."""

import gzip
import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from meterledger.operators.requests import with_request_url
from meterledger.operators.responses import (
    HTTP_SERVER_ERROR,
    HTTP_TOO_MANY_REQUESTS,
    is_final_response,
)
from meterledger.schemas import REQUEST_KEY, RESPONSE
from meterledger.sources.pacing import Clock, NotSent, RateLimiter, parse_retry_after
from meterledger.sources.scratch import materialize
from meterledger.sources.service import RecordedService
from meterledger.sources.table import Table


class CallResult(NamedTuple):
    status: int | None = None
    body: str | None = None
    retry_after: str | None = None
    error: str | None = None


# A transport takes a request row and a timeout in seconds. It either raises or returns the status and body,
# followed by the Retry-After header if present.
Transport = Callable[
    [Mapping[str, Any], float], tuple[int, str | None] | tuple[int, str | None, str]
]

# Response bodies can be large, so a task buffers only this many calls per thread before yielding to Spark.
CALLS_PER_THREAD_AND_BATCH = 16


def http_get(
    request: Mapping[str, Any], timeout: float
) -> tuple[int, str] | tuple[int, str, str]:
    headers = {"Accept": "application/json", "Accept-Encoding": "gzip"}
    try:
        resp = urllib.request.urlopen(
            urllib.request.Request(request["request_url"], headers=headers),
            timeout=timeout,
        )
    except urllib.error.HTTPError as http_error:
        resp = http_error
    with resp:
        body = resp.read()
        if resp.headers.get("Content-Encoding") == "gzip":
            body = gzip.decompress(body)
        charset = resp.headers.get_content_charset("utf-8-sig")
        return (
            resp.status,
            body.decode(charset, errors="replace"),
            *resp.headers.get_all("Retry-After", [])[:1],
        )


class MaxTimestampParam(AccumulatorParam):
    """Accumulates the maximum timestamp reported by any task. Updates are idempotent, so task retries are safe."""

    def zero(self, value: float) -> float:
        return -math.inf

    def addInPlace(self, value1: float, value2: float) -> float:
        return max(value1, value2)


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with at most ``tasks * threads`` requests in flight, regardless of cluster size.

    ``calls_per_second`` sets an overall rate limit, including retries, that is split evenly across tasks.
    A 429 halves the affected task's rate, which then recovers with each accepted request.
    Keep speculative execution disabled, since a duplicate task would use the same time slots.

    A request that gets no response, a 429 or a 5xx is tried up to ``attempts`` times in total, with exponential
    backoff starting at ``backoff_seconds``. A ``Retry-After`` header on such a response pauses all threads of
    the task for that duration. If it exceeds ``longest_pause_seconds``, the task marks its remaining requests
    as failed without sending them, and the next run retries them.
    """

    base_url: str
    timeout_seconds: float = 30.0
    tasks: int = 8
    threads: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_get
    calls_per_second: float | None = None
    longest_pause_seconds: float = 300.0
    clock: Clock = Clock()

    def __post_init__(self) -> None:
        if (
            self.calls_per_second is not None
            and not 0 < self.calls_per_second < math.inf
        ):
            raise ValueError("calls_per_second must be a positive number")

    def responses(
        self, requests_df: DataFrame, pause_accumulator: Accumulator | None = None
    ) -> DataFrame:
        """Return one row per attempt. Every action on the result calls the service again.

        All tasks honor the pause deadline currently in ``pause_accumulator`` and report new deadlines to it.
        """
        pause_accumulator = pause_accumulator or _create_pause_accumulator(requests_df)
        with_url_df = with_request_url(requests_df, self.base_url)
        partitioned_df = with_url_df.repartition(self.tasks, *REQUEST_KEY)
        return partitioned_df.mapInArrow(
            partial(self._call_all, pause_accumulator.value, pause_accumulator),
            RESPONSE,
        )

    def _call_all(
        self,
        paused_until: float,
        pause_accumulator: Accumulator,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSE)
        partition_id = TaskContext.get().partitionId()
        limiter = RateLimiter(
            self.clock,
            self.calls_per_second,
            partition_id,
            self.tasks,
            self.longest_pause_seconds,
        )
        limiter.pause(paused_until - self.clock.now())
        requests = (request for batch in batches for request in batch.to_pylist())
        with ThreadPoolExecutor(self.threads) as pool:
            for group in batched(requests, self.threads * CALLS_PER_THREAD_AND_BATCH):
                rows = [
                    row
                    for attempt_rows in pool.map(partial(self._call, limiter), group)
                    for row in attempt_rows
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
        pause_accumulator.add(limiter.paused_until)
        limiter.sit_out_pause()

    def _call(
        self, limiter: RateLimiter, request: Mapping[str, Any]
    ) -> list[dict[str, Any]]:
        attempt_rows = []
        for attempt in range(self.attempts):
            if attempt:
                self.clock.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                limiter.wait_for_turn()
            except NotSent as exc:
                return [
                    *attempt_rows,
                    _build_response_row(
                        request, self.clock.now(), _result_from_exception(exc)
                    ),
                ]
            started_at = self.clock.now()
            try:
                result = CallResult(*self.transport(request, self.timeout_seconds))
            except Exception as exc:
                result = _result_from_exception(exc)
            attempt_rows.append(_build_response_row(request, started_at, result))
            if result.status == HTTP_TOO_MANY_REQUESTS:
                limiter.slow_down(started_at)
            elif result.status is not None and result.status < HTTP_SERVER_ERROR:
                limiter.speed_up()
                break
            if retry_after_seconds := parse_retry_after(
                result.retry_after, self.clock.now()
            ):
                limiter.pause(retry_after_seconds)
        return attempt_rows


def _create_pause_accumulator(requests_df: DataFrame) -> Accumulator:
    return requests_df.sparkSession.sparkContext.accumulator(
        -math.inf, MaxTimestampParam()
    )


def _result_from_exception(exc: Exception) -> CallResult:
    return CallResult(error=f"{type(exc).__name__}: {exc}")


def _build_response_row(
    request: Mapping[str, Any], started_at: float, result: CallResult
) -> dict[str, Any]:
    return {column: request[column] for column in REQUEST_KEY} | {
        "response_id": uuid4().int >> 65,
        "fetched_at": datetime.fromtimestamp(started_at, UTC),
        "http_status": result.status,
        "response_body": result.body,
        "error_text": result.error,
    }


@dataclass(frozen=True)
class LiveService:
    """Calls the service and writes the raw responses to a landing table before they are read.

    Spark commits the output of only one attempt per task, so each response is written once even if an
    executor is lost. Requests are sent in batches that are committed separately, which limits the calls
    repeated after such a failure. A rerun sends only the requests that have no final response yet.

    A ``Retry-After`` pause received by one task applies to all tasks in later batches.
    """

    client: HttpClient
    landing: Table
    requests_per_wave: int = 100_000

    def call(self, requests_df: DataFrame) -> DataFrame:
        self.landing.create_if_missing()
        days = self.landing.days_of(requests_df)
        completed_df = (
            self.landing.read(days)
            .where(is_final_response())
            .select(REQUEST_KEY)
            .distinct()
        )
        pending_df = materialize(
            requests_df.join(completed_df, REQUEST_KEY, "left_anti"), "requests"
        )
        num_batches = math.ceil(pending_df.count() / self.requests_per_wave)
        pause_accumulator = _create_pause_accumulator(requests_df)
        for batch_index in range(num_batches):
            batch_df = pending_df.where(
                F.pmod(F.xxhash64(*REQUEST_KEY), num_batches) == batch_index
            )
            self.landing.append(self.client.responses(batch_df, pause_accumulator))
        return RecordedService(self.landing.read(days)).call(requests_df)
