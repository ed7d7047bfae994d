"""Tests for extraction into the raw zone and through to gold. The endpoints and API key are dummy values."""

import json
import uuid
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    RESPONSE_SCHEMA,
    make_df,
    make_api_item,
    march_date,
    make_recorded_api,
)
from tests.compare import bag
from tierline.plans import extract
from tierline.sources import paging
from tierline.sources.api import (
    LiveApi,
    RateLimit,
    RecordedApi,
    fetch_and_persist,
    plan_runs,
)

A, B = "https://a.example/", "https://b.example"


def landed(zone) -> list[dict]:
    return sorted(
        (json.loads(row.line) for row in zone.lines().collect()),
        key=lambda record: str(record.get("event_id")),
    )


def get_landed_ids(zone) -> list[str]:
    return [record["event_id"] for record in landed(zone)]


@pytest.mark.parametrize(
    ("url", "key"), [(" ", "made-up"), ([], "made-up"), (A, " "), (A, None)]
)
def test_rejects_blank_url_or_api_key(zone, url, key):
    with pytest.raises(ValueError, match="blank"):
        extract.extract(LiveApi(), zone, url, "2025-03-01", key)


def test_preserves_item_fields_and_adds_lineage(spark, zone):
    source_item = make_api_item(
        "a", _source="mine", note="é\n}", offer={"ids": [1, 2.5], "code": None}
    )
    duplicate_keys_body = '{"items":[{"event_id":"c","n":1,"n":2},{}]}'
    api = make_recorded_api(
        spark, {(A, 1): [source_item, make_api_item("b")], (B, 1): duplicate_keys_body}
    )
    extract.extract(api, zone, [A, B], "2025-03-01", "made-up")

    empty, a, b, c = landed(zone)
    assert {name: a[name] for name in source_item} == {
        **source_item,
        "_source": "https://a.example/events",
    }
    assert (c["n"], empty["_source"]) == (2, "https://b.example/events")
    assert (
        uuid.UUID(a["_request_id"])
        == uuid.UUID(b["_request_id"])
        != uuid.UUID(c["_request_id"])
    )
    assert datetime.fromisoformat(a["_extract_ts"]).utcoffset() == timedelta(0)
    assert all(row.line.count('"_source"') == 1 for row in zone.lines().collect())


def test_rerun_overwrites_previous_output_only_on_success(spark, zone):
    initial_api = make_recorded_api(
        spark,
        {
            (A, 1): [make_api_item("a1")],
            (B, 1): [make_api_item("b1")],
            (A, 2): [make_api_item("a2")],
        },
    )
    extract.extract_runs(initial_api, zone, initial_api.runs(), "made-up")
    rerun_api = make_recorded_api(
        spark,
        {(A, 1): [make_api_item("a1 again")], (B, 1): 403, (A, 2): [], (A, 3): []},
    )
    result = extract.extract_runs(rerun_api, zone, rerun_api.runs(), "made-up")

    assert get_landed_ids(zone) == ["a1 again", "b1"]
    assert zone.dates() == ["2025-03-01", "2025-03-02", "2025-03-03"]
    with pytest.raises(extract.ExtractionError, match=r"http_error \(1\)"):
        result.raise_if_failed()


def test_live_client_runs_on_executors_without_leaking_api_key_into_query_plan(
    spark, zone
):
    def two_page_transport(request):
        assert request.headers["Authorization"] == "Bearer made-up"
        token = request.params.get("page_token")
        items = [{"event_id": f"{request.params['date']} {token}"}]
        body = json.dumps({"items": items, "next_page_token": None if token else "t"})
        return paging.ApiResponse(200, paging.read_page(body), {"body": body})

    api = LiveApi(
        RateLimit(requests_per_second=4, connections=2), two_page_transport, sleep=False
    )
    result = extract.extract(api, zone, A, ["2025-03-01", "2025-03-02"], "made-up")
    assert get_landed_ids(zone) == [
        "2025-03-01 None",
        "2025-03-01 t",
        "2025-03-02 None",
        "2025-03-02 t",
    ]
    assert all(run.waited_seconds >= 0.5 for run in result.outcomes.collect())
    assert (
        "made-up"
        not in api.fetch(plan_runs(spark, A, "2025-03-01"), "made-up")
        ._jdf.queryExecution()
        .toString()
    )


@pytest.mark.parametrize(("pages_per_leg", "asked_again"), [(1, [5]), (3, [3, 4, 5])])
def test_interrupted_run_resumes_from_checkpointed_cursor(
    zone, tmp_path, pages_per_leg, asked_again
):
    request_log = tmp_path / "requests"
    outage_marker = tmp_path / "outage"

    def flaky_transport(request):
        page = int(request.params.get("page_token", 0))
        with request_log.open("a") as log:
            print(page, file=log)
        if page == 5 and not outage_marker.exists():
            outage_marker.touch()
            raise RuntimeError("The task is lost")
        body = json.dumps(
            {
                "items": [{"event_id": str(page)}],
                "next_page_token": page + 1 if page < 7 else None,
            }
        )
        return paging.ApiResponse(200, paging.read_page(body), {"body": body})

    api = LiveApi(transport=flaky_transport, sleep=False, pages_per_leg=pages_per_leg)
    with pytest.raises(Exception, match="The task is lost"):
        extract.extract(api, zone, A, march_date(1), "made-up")
    assert zone.dates() == []
    result = extract.extract(api, zone, A, march_date(1), "made-up")
    assert list(map(int, request_log.read_text().split())) == [
        *range(6),
        *asked_again,
        6,
        7,
    ]
    assert get_landed_ids(zone) == list("01234567")
    assert bag(result.outcomes.select("outcome", "requests", "pages")) == [("ok", 8, 8)]

    request_log.write_text("")
    extract.extract(replace(api, pages_per_leg=8), zone, A, march_date(1), "made-up")
    assert list(map(int, request_log.read_text().split())) == list(range(8))


def test_checkpointing_every_page_preserves_pages_outcomes_and_counters(
    spark, awkward_dir, tmp_path
):
    api = RecordedApi(spark.read.parquet(f"{awkward_dir}/api_responses.parquet"))
    baseline_rows, checkpointed_rows = (
        bag(
            fetch_and_persist(
                replace(api, pages_per_leg=checkpoint_interval),
                api.runs(),
                "made-up",
                f"{tmp_path}/{checkpoint_interval}",
            )
        )
        for checkpoint_interval in (100, 1)
    )
    assert baseline_rows == checkpointed_rows and any(
        "token_loop" in row for row in checkpointed_rows
    )


def make_paginated_responses(url: str, num_pages: int, first_id: int = 0) -> list[dict]:
    """Build the recorded responses for one run, with response IDs in reverse page order."""
    return [
        {
            "response_id": first_id + num_pages - page,
            "base_url": url,
            "dt": march_date(1),
            "page_token": str(page) if page else None,
            "status": 200,
            "body": json.dumps(
                {
                    "items": [{"page": page}],
                    "next_page_token": page + 1 if page < num_pages - 1 else None,
                }
            ),
        }
        for page in range(num_pages)
    ]


def test_long_run_does_not_rescan_recorded_responses_at_every_checkpoint(
    spark, tmp_path
):
    read_counter = spark.sparkContext.accumulator(0)
    responses = make_paginated_responses(A, 11)
    count_reads_udf = udf(lambda body: read_counter.add(1) or body)
    api = RecordedApi(
        make_df(spark, responses, RESPONSE_SCHEMA).withColumn(
            "body", count_reads_udf("body")
        ),
        pages_per_leg=2,
    )
    fetched_df = fetch_and_persist(api, api.runs(), "made-up", str(tmp_path))
    pages = bag(fetched_df.filter("outcome IS NULL").select("page_no", "body"))
    assert sorted(pages) == [
        (page, response["body"]) for page, response in enumerate(responses)
    ]
    assert len(list(tmp_path.glob("leg-*"))) == 6
    assert read_counter.value <= 4 * len(responses)


def test_resumed_run_replays_only_its_own_responses_until_recording_ends(
    spark, tmp_path
):
    truncated_responses = make_paginated_responses(B, 9)[:4]
    retryable_response = {
        "response_id": 20,
        "base_url": f"{B}/",
        "dt": march_date(1),
        "page_token": "2",
    }
    responses = [
        *truncated_responses,
        {**retryable_response, "status": 503},
        *make_paginated_responses(f"{B}/", 4, first_id=20),
        *make_paginated_responses(A, 3, first_id=40),
    ]
    api = RecordedApi(make_df(spark, responses, RESPONSE_SCHEMA), pages_per_leg=2)
    runs_df = api.runs().union(plan_runs(spark, A, march_date(1)))
    fetched_df = fetch_and_persist(api, runs_df, "made-up", str(tmp_path))
    assert sorted(
        bag(
            fetched_df.filter("outcome IS NOT NULL").select(
                "base_url", "outcome", "requests", "pages"
            )
        )
    ) == [
        (A.rstrip("/"), "ok", 3, 3),
        (A, "ok", 3, 3),
        (B, "no_answer", 4, 4),
        (f"{B}/", "ok", 5, 4),
    ]
    assert (
        fetched_df.filter("outcome IS NULL").count()
        == fetched_df.filter("body IS NOT NULL").count()
        == 14
    )


def test_backfill_skips_already_landed_runs(spark, zone, lake):
    runs_df = plan_runs(spark, A, ["2025-03-01", "2025-03-02"])
    extract.backfill(
        make_recorded_api(spark, {(A, 1): [make_api_item("1")], (A, 2): 401}),
        zone,
        runs_df,
        "made-up",
        lake.log,
    )
    recovered_api = make_recorded_api(
        spark, {(A, 1): [make_api_item("not asked for")], (A, 2): [make_api_item("2")]}
    )
    extract.backfill(recovered_api, zone, runs_df, "made-up", lake.log)
    assert get_landed_ids(zone) == ["1", "2"]
    assert extract.backfill(recovered_api, zone, runs_df, "made-up", lake.log) == []
