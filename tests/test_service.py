"""Tests for calls to the service API. All responses are mocked; no network connections are opened."""

import gzip
import io
import json
import time
import urllib.request
from email.message import Message
from urllib.response import addinfourl

import pytest

from meterledger.operators.requests import (
    FetchRun,
    build_distinct_requests,
    with_request_url,
)
from meterledger.operators.responses import (
    extract_response_readings,
    summarize_request_outcomes,
)
from meterledger.sources.http_service import HttpClient, LiveService, http_get
from meterledger.sources.service import RecordedService
from meterledger.sources.tables import response_table
from tests.helpers import (
    to_multiset,
    day,
    create_properties_df,
    make_response,
    create_responses_df,
    collect_rows,
)

URL = "https://meters.example/daily"
HEAT_RUN = FetchRun(day(31), energy_types=["Heat"])


def create_requests_df(spark, codes, run=HEAT_RUN):
    return build_distinct_requests(
        create_properties_df(spark, [(code, "L", None) for code in codes]), run
    )


def test_request_url_includes_code_energy_type_and_date_range(spark):
    requests_df = create_requests_df(
        spark, ["A&B #1", "A&B #1", None], FetchRun(day(1), 2, ["Water"])
    )
    assert collect_rows(with_request_url(requests_df, URL).select("request_url")) == [
        (
            f"{URL}?Record=PropertyCode&SearchString=A%26B%20%231&ReportingGroup=Water"
            "&StartTime=2024-02-28&EndTime=2024-03-01",
        )
    ]
    ((url,),) = collect_rows(
        with_request_url(requests_df, f"{URL}?version=2").select("request_url")
    )
    assert url.startswith(f"{URL}?version=2&Record=")


@pytest.mark.parametrize(
    "wrong", [{"lookback_days": -1}, {"energy_types": "Heat"}, {"energy_types": []}]
)
def test_fetch_run_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        FetchRun(day(1), **wrong)


def test_responses_are_classified_by_outcome(spark):
    body = json.dumps(
        [{"timestamp": "2024-03-20T00:00:00", "value": 2.675}, {"value": None}]
    )
    cases = {
        "ok": [(500, None), (200, body), (200, "[]")],
        "empty": [(200, "[]"), (None, None)],
        "bad_payload": [(200, '{"error": "x"}'), (200, None), (404, body)],
        "http_error": [(206, body), (None, None)],
        "transport_error": [(None, body)],
        "unanswered": [],
    }
    recorded_rows = [
        make_response(0, *response, code=code)
        for code in cases
        for response in cases[code]
    ]
    requests_df = create_requests_df(spark, cases)
    responses_df = RecordedService(create_responses_df(spark, recorded_rows)).call(
        requests_df
    )
    outcomes_df = summarize_request_outcomes(requests_df, responses_df)
    assert to_multiset(
        outcomes_df.select("property_code", "outcome", "responses", "records")
    ) == to_multiset(
        [(code, code, len(cases[code]), 2 if code == "ok" else 0) for code in cases]
    )
    assert to_multiset(extract_response_readings(responses_df)) == to_multiset(
        [("ok", None, day(20), None, 2.68), ("ok", None, None, None, None)]
    )


def test_failed_requests_are_retried_persisted_once_and_resent_on_next_run(
    spark, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_transport(request, timeout):
        code = request["property_code"]
        with call_log.open("a") as log:
            log.write(f"{code}\n")
        if code == "down":
            raise TimeoutError(f"no answer in {timeout} s")
        if code == "flaky" and call_log.read_text().count("flaky") == 1:
            return 429, None
        return (404, None) if code == "unknown" else (200, "[]")

    client = HttpClient(
        URL, 5, tasks=2, attempts=2, backoff_seconds=0.01, transport=fake_transport
    )
    landing_table = response_table(spark, str(tmp_path / "landing"))
    service = LiveService(client, landing_table, requests_per_wave=2)
    requests_df = create_requests_df(spark, ["good", "flaky", "down", "unknown"])

    responses_df = service.call(requests_df)
    timeout_row = ("down", None, "TimeoutError: no answer in 5 s")
    http_responses = [("good", 200), ("flaky", 429), ("flaky", 200), ("unknown", 404)]
    for _ in range(2):
        assert to_multiset(
            responses_df.select("property_code", "http_status", "error_text")
        ) == to_multiset(
            [
                timeout_row,
                timeout_row,
                *((*response, None) for response in http_responses),
            ]
        )
    assert responses_df.select("response_id").distinct().count() == 6
    assert len(call_log.read_text().split()) == 6

    assert service.call(requests_df).count() == 8
    assert call_log.read_text().split()[6:] == ["down", "down"]


def test_requests_run_in_parallel_within_concurrency_limit(spark):
    def slow_transport(request, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, json.dumps([start_time, time.time()])

    client = HttpClient(URL, tasks=2, threads=3, transport=slow_transport)
    responses_df = client.responses(create_requests_df(spark, map(str, range(120))))
    intervals = [
        json.loads(body)
        for (body,) in collect_rows(responses_df.select("response_body"))
    ]
    peak_concurrency = max(
        sum(a <= start < b for a, b in intervals) for start, _ in intervals
    )
    assert len(intervals) == 120 and 3 <= peak_concurrency <= 6


@pytest.mark.parametrize(
    ("status", "zipped"), [(200, False), (200, True), (503, False)]
)
def test_http_get_returns_status_and_decoded_body(status, zipped):
    calls = []

    class FakeHTTPSHandler(urllib.request.HTTPSHandler):
        def https_open(self, request):
            calls.append((request.full_url, request.timeout))
            headers, body = Message(), '["ä"]'.encode()
            if zipped:
                headers["Content-Encoding"], body = "gzip", gzip.compress(body)
            response = addinfourl(io.BytesIO(body), headers, request.full_url, status)
            response.msg = "made up"
            return response

    urllib.request.install_opener(urllib.request.build_opener(FakeHTTPSHandler))
    try:
        assert http_get({"request_url": URL}, 7.0) == (status, '["ä"]')
    finally:
        urllib.request.install_opener(None)
    assert calls == [(URL, 7.0)]
