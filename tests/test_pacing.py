"""Tests for rate limiting and Retry-After handling, using a fake clock and stubbed responses."""

import threading
import time
import urllib.request
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from email.message import Message
from io import BytesIO
from itertools import pairwise
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from meterledger.sources.http_service import HttpClient, LiveService, http_get
from meterledger.sources.pacing import Clock, RateLimiter, parse_retry_after
from meterledger.sources.tables import response_table
from tests.helpers import at, to_multiset, collect_rows
from tests.test_service import URL, create_requests_df

START = at(31, 6).timestamp() + 0.013


def make_fake_clock():
    """Return a clock that advances only on sleep. The class is local so it is pickled by value for Spark tasks."""

    class FakeClock:
        time = START

        def now(self):
            return self.time

        def sleep(self, seconds):
            assert seconds >= 0
            self.time += seconds

    return FakeClock()


def collect_call_attempts(client: HttpClient, requests_df) -> list[tuple]:
    """Return (seconds since START, partition ID, status, error) for every attempt, sorted by time."""
    elapsed_seconds = F.unix_micros("fetched_at") / 1e6 - START
    attempts_df = client.responses(requests_df).select(
        elapsed_seconds, F.spark_partition_id(), "http_status", "error_text"
    )
    return sorted(collect_rows(attempts_df), key=lambda call: call[:2])


def test_tasks_respect_and_saturate_global_rate_limit_including_retries(spark):
    def transport(request, timeout):
        return (503, None) if request["property_code"].endswith("7") else (200, "[]")

    rate_limit_options = {
        "calls_per_second": 20,
        "backoff_seconds": 0.01,
        "clock": make_fake_clock(),
    }
    client = HttpClient(
        URL, tasks=4, threads=1, transport=transport, **rate_limit_options
    )
    calls = collect_call_attempts(
        client, create_requests_df(spark, map(str, range(1_000)))
    )
    start_times = [call[0] for call in calls]
    assert len(calls) == 1_200 and len({call[1] for call in calls}) == 4
    assert (
        start_times[0] >= 0
        and min(later - earlier for earlier, later in pairwise(start_times)) > 0.0499
    )
    assert start_times[-1] < 1.25 * 1_200 / 20


@pytest.mark.parametrize("header", ["90", "Sun, 31 Mar 2024 06:01:31 GMT"])
def test_task_honors_retry_after_header(spark, header):
    clock = make_fake_clock()

    def transport(request, timeout):
        return (429, None, header) if clock.now() < START + 90 else (200, "[]")

    client = HttpClient(
        URL, tasks=3, threads=1, transport=transport, calls_per_second=50, clock=clock
    )
    calls_by_task = defaultdict(list)
    for seconds, task, status, _ in collect_call_attempts(
        client, create_requests_df(spark, map(str, range(60)))
    ):
        calls_by_task[task].append((seconds, status))
    for (throttled_at, first_status), *later_calls in calls_by_task.values():
        assert first_status == 429 and {status for _, status in later_calls} == {200}
        assert 89.999 <= later_calls[0][0] - throttled_at < 92
    assert sum(map(len, calls_by_task.values())) == 63


def test_long_retry_after_ends_run_and_next_run_retries(spark, tmp_path):
    landing_table = response_table(spark, str(tmp_path))
    requests_df = create_requests_df(spark, map(str, range(5)))

    def run_with_response(*response):
        client = HttpClient(
            URL,
            tasks=1,
            threads=1,
            transport=lambda request, timeout: response,
            clock=make_fake_clock(),
        )
        return (
            LiveService(client, landing_table)
            .call(requests_df)
            .select("http_status", F.left("error_text", F.lit(7)))
        )

    failed_rows = [(503, None)] + [(None, "NotSent")] * 5
    assert to_multiset(run_with_response(503, None, "86400")) == to_multiset(
        failed_rows
    )
    assert to_multiset(run_with_response(200, "[]")) == to_multiset(
        failed_rows + [(200, None)] * 5
    )


def test_long_retry_after_applies_to_all_tasks_in_later_batches(spark, tmp_path):
    def transport(request, timeout):
        return 503, None, "86400"

    client = HttpClient(
        URL,
        tasks=2,
        threads=1,
        attempts=1,
        transport=transport,
        clock=make_fake_clock(),
    )
    service = LiveService(
        client, response_table(spark, str(tmp_path)), requests_per_wave=20
    )
    responses_df = service.call(create_requests_df(spark, map(str, range(60))))
    assert to_multiset(
        responses_df.select("http_status", F.left("error_text", F.lit(7)))
    ) == {(503, None): 2, (None, "NotSent"): 58}


def test_excessive_rate_converges_to_server_limit(spark):
    clock, accepted_times = make_fake_clock(), [0.0]

    def rate_limited_transport(request, timeout):
        if clock.now() - accepted_times[-1] < 0.199:
            return 429, None
        accepted_times.append(clock.now())
        return 200, "[]"

    rate_limit_options = {"calls_per_second": 20, "backoff_seconds": 0, "clock": clock}
    client = HttpClient(
        URL, tasks=1, threads=1, transport=rate_limited_transport, **rate_limit_options
    )
    calls = collect_call_attempts(
        client, create_requests_df(spark, map(str, range(1_000)))
    )
    assert sum(status == 200 for _, _, status, _ in calls) == 1_000
    assert len(calls) < 1_050 and calls[-1][0] < 1.25 * 1_000 / 5


def test_rate_halves_once_for_concurrent_throttling_then_recovers():
    clock = make_fake_clock()
    limiter = RateLimiter(clock, calls_per_second=10, task=0, tasks=1, longest_pause=60)

    def measure_next_wait() -> float:
        start_time = clock.now()
        limiter.wait_for_turn()
        return round(clock.now() - start_time, 3)

    measure_next_wait()
    for _ in range(8):
        limiter.slow_down(started=clock.now())
    assert measure_next_wait() == 0.2
    for _ in range(1_000):
        limiter.speed_up()
    assert measure_next_wait() == 0.1


def test_threads_share_per_task_rate_limit():
    clock = make_fake_clock()
    limiter = RateLimiter(clock, calls_per_second=10, task=1, tasks=2, longest_pause=60)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: limiter.wait_for_turn(), range(100)))
    assert clock.now() - at(31, 6).timestamp() == pytest.approx(
        0.1 + 99 * 0.2, abs=1e-3
    )


def test_pause_delays_already_waiting_thread():
    sleep_started = threading.Event()
    pause_requested = threading.Event()

    class BlockingClock(Clock):
        def sleep(self, seconds):
            sleep_started.set()
            pause_requested.wait()
            super().sleep(seconds)

    limiter = RateLimiter(BlockingClock(), None, task=0, tasks=1, longest_pause=60)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: (limiter.wait_for_turn(), time.time())[1])
        sleep_started.wait()
        paused_at = time.time()
        limiter.pause(0.2)
        pause_requested.set()
        assert future.result() - paused_at >= 0.199


@pytest.mark.parametrize(("seconds", "waited"), [(0, 0), (60, 60), (61, 0)])
def test_task_completes_short_pause_before_next_batch(seconds, waited):
    clock = make_fake_clock()
    limiter = RateLimiter(clock, None, task=0, tasks=1, longest_pause=60)
    limiter.pause(seconds)
    limiter.pause(0)
    limiter.sit_out_pause()
    assert clock.now() - START == waited


def test_parses_retry_after_as_seconds_or_http_date():
    cases = {
        " 120 ": 120,
        "Sunday, 31-Mar-24 06:00:30 GMT": 30,
        "Sun Mar 31 06:00:05 2024": 5,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "-5",
            "soon",
            "²",
            "Sat, 30 Mar 2024 06:00:00 GMT",
            "99 Mar 2024 06:00",
        ],
        0,
    )
    assert {
        header: parse_retry_after(header, at(31, 6).timestamp()) for header in cases
    } == cases


@pytest.mark.parametrize("rate", [0, -1, float("nan"), float("inf")])
def test_rejects_invalid_rate(rate):
    with pytest.raises(ValueError):
        HttpClient(URL, calls_per_second=rate)


def test_http_get_returns_retry_after_header():
    class ThrottlingHandler(urllib.request.HTTPSHandler):
        def https_open(self, request):
            headers = Message()
            headers["retry-after"] = "7"
            response = addinfourl(BytesIO(b"slow down"), headers, request.full_url, 429)
            response.msg = "made up"
            return response

    urllib.request.install_opener(urllib.request.build_opener(ThrottlingHandler))
    try:
        assert http_get({"request_url": URL}, 1.0) == (429, "slow down", "7")
    finally:
        urllib.request.install_opener(None)
