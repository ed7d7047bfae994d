"""Unit tests for the API client using stubbed responses. The API key is a dummy value."""

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest
from pyspark.sql.functions import col

from tierline.sources import paging
from tierline.sources.api import parse_page_summary
from tierline.sources.paging import (
    ApiResponse,
    EnvironmentKey,
    RequestThrottler,
    Request,
)

RUN_KEY = {"base_url": "https://shop.example/api//", "dt": date(2025, 3, 1)}


def page(item_count: int, next_token: str | None = None) -> ApiResponse:
    body = json.dumps({"items": [{}] * item_count, "next_page_token": next_token})
    return ApiResponse(200, paging.read_page(body), {"body": body})


def walk(
    responses: list[ApiResponse],
    key: paging.ApiKey = "made-up",
    pacer: RequestThrottler | None = None,
):
    requests, response_iter = [], iter(responses)

    def fake_send(request: Request) -> ApiResponse | None:
        requests.append(request)
        return next(response_iter, None)

    *pages, run_summary = paging.paginate_run(
        RUN_KEY, key, fake_send, pacer or RequestThrottler(0, sleep=False)
    )
    return requests, pages, run_summary


def test_requests_include_api_key_date_limit_and_page_token():
    requests, pages, run_summary = walk([page(2, "t"), page(0, "u"), page(1, "")])
    assert requests[0] == Request(
        "https://shop.example/api/events",
        {"Authorization": "Bearer made-up"},
        {"date": "2025-03-01", "limit": 1000},
    )
    assert [request.params.get("page_token") for request in requests] == [
        None,
        "t",
        "u",
    ]
    assert (len(pages), run_summary["items"], run_summary["outcome"]) == (3, 3, "ok")


def test_exponential_backoff_starts_at_one_second_and_resets_per_page(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(paging.time, "sleep", sleep_durations.append)
    responses = [
        ApiResponse(429),
        ApiResponse(paging.CONNECTION_FAILED),
        page(1, "t"),
        *[ApiResponse(500)] * 7,
    ]
    requests, _, run_summary = walk(responses, pacer=RequestThrottler(0, sleep=True))
    assert sleep_durations == [1, 2, 1, 2, 4, 8, 16]
    assert (
        len(requests),
        run_summary["transient_answers"],
        run_summary["outcome"],
    ) == (9, 8, "retries_exhausted")


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([ApiResponse(401), page(1)], "http_error"),
        ([ApiResponse(501), page(1)], "http_error"),
        ([ApiResponse(200), page(1)], "bad_body"),
        ([page(1, "t")], "no_answer"),
        ([page(1, "t"), page(1, "u"), page(1, "t"), page(1)], "token_loop"),
    ],
)
def test_failed_run_reports_expected_outcome(answers, outcome):
    assert walk(answers)[2]["outcome"] == outcome


@pytest.mark.parametrize(
    "body",
    [None, "", "[]", '{"items":null}', '{"items":[1]}', '{"items":[]} x', '{"a":NaN}'],
)
def test_read_page_returns_none_for_malformed_body(body):
    assert paging.read_page(body) is None


def test_retry_backoff_counts_towards_throttle_interval():
    _, _, run_summary = walk(
        [page(1, "t"), ApiResponse(503), page(1, "u"), page(1)],
        pacer=RequestThrottler(0.25, sleep=False),
    )
    assert run_summary["waited_seconds"] == 0.25 + 1 + 0.25


def test_api_key_can_be_read_from_environment(monkeypatch):
    monkeypatch.setenv("EVENTS_API_KEY", " made-up ")
    assert walk([page(0)], EnvironmentKey())[0][0].headers == {
        "Authorization": "Bearer made-up"
    }
    monkeypatch.setenv("EVENTS_API_KEY", " ")
    with pytest.raises(ValueError):
        walk([page(0)], EnvironmentKey())


def test_http_get_builds_request_and_handles_errors(monkeypatch):
    request = Request(
        "https://shop.example/events",
        {"Authorization": "Bearer made-up"},
        {"page_token": "a b&c"},
    )
    calls = []

    def fake_urlopen(http_request, timeout):
        calls.append(
            (
                http_request.full_url,
                http_request.unredirected_hdrs,
                http_request.headers,
                timeout,
            )
        )
        if len(calls) == 2:
            raise urllib.error.HTTPError(
                http_request.full_url, 429, "slow down", None, None
            )
        if len(calls) == 3:
            raise TimeoutError
        response = io.BytesIO(b'{"items":[{}],"next_page_token":"t"}')
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [paging.http_get(request) for _ in range(3)]
    assert calls[0] == (
        "https://shop.example/events?page_token=a+b%26c",
        request.headers,
        {},
        30,
    )
    assert [response[:2] for response in responses] == [
        (200, ("t", 1)),
        (429, None),
        (paging.CONNECTION_FAILED, None),
    ]


def test_spark_and_client_parse_pages_consistently(spark):
    bodies = [
        None,
        "",
        "[]",
        "{}",
        "{} {}",
        '{"items":',
        '{"items":null}',
        '{"items":"[]"}',
        '{"items":{}}',
        '{"items":[{},null]}',
    ]
    bodies += [
        '{"items":["{}"]}',
        '{"items":[NaN]}',
        '{"items":[{"a":1,"a":"\\""},{}],"next_page_token":"s1"}',
    ]
    bodies += [
        '{"next_page_token":""}',
        '{"next_page_token":7}',
        '{"items":1,"items":[],"next_page_token":null}',
    ]
    summaries = (
        spark.createDataFrame([(body,) for body in bodies], "body string")
        .select(parse_page_summary(col("body")))
        .collect()
    )
    spark_pages = [
        tuple(summary) if summary and summary.items is not None else None
        for (summary,) in summaries
    ]
    assert spark_pages == [
        page and (page.next_token, page.items) for page in map(paging.read_page, bodies)
    ]
