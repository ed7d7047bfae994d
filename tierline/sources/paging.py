"""Token-based API pagination for extraction runs, executed inside Spark tasks.

Each page holds the next page's token, so a run can't be parallelized, but it can be paused: a task that reaches
its page limit emits a cursor from which another task resumes. A task keeps only hashes of the tokens it has seen,
and yields each page as it arrives. This module imports nothing from the package, because it is shipped to the
executors along with the tasks.
"""

import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from http.client import HTTPException
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa

# API protocol settings: retryable statuses, retry policy and request limits.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 6
INITIAL_BACKOFF_SECONDS = 1.0
PAGE_SIZE = 1000
TIMEOUT_SECONDS = 30

# Sentinel status for connection failures, which are also retried.
CONNECTION_FAILED = 0

OUTPUT_BATCH_CHARACTERS = 4 << 20

RUN_COUNTERS = ("requests", "transient_answers", "pages", "items")

# The outcome of a run that has more pages than one task fetches.
PAUSED = "paused"

# One row per page that a run fetched, followed by one with the run's outcome and, if it is paused, its cursor.
FETCHED = pa.schema(
    [
        ("base_url", pa.string()),
        ("dt", pa.date32()),
        ("page_no", pa.int64()),
        ("body", pa.string()),
        ("response_id", pa.int64()),
        ("outcome", pa.string()),
        *((name, pa.int64()) for name in RUN_COUNTERS),
        ("waited_seconds", pa.float64()),
        ("cursor", pa.string()),
    ]
)

# One row per recorded response that a run requests, without its body. `leg` numbers the chunk of pages it belongs to.
ASKED = pa.schema(
    [
        ("base_url", pa.string()),
        ("dt", pa.date32()),
        ("response_id", pa.int64()),
        ("page_token", pa.string()),
        ("status", pa.int64()),
        ("next_token", pa.string()),
        ("items", pa.int64()),
        ("leg", pa.int64()),
    ]
)

Record = dict[str, Any]


class Request(NamedTuple):
    url: str
    headers: dict[str, str]
    params: dict[str, str | int]


class Page(NamedTuple):
    next_token: str | None
    items: int


class ApiResponse(NamedTuple):
    """An API response. `page` is None unless the body is well-formed. `content` holds the body or a reference to it."""

    status: int
    page: Page | None = None
    content: Record | None = None


class Cursor(NamedTuple):
    """A run's pagination state: the next `token`, hashes of the tokens already `requested`, and its counters."""

    token: str | None = None
    requested: Sequence[str] = ()
    counts: Sequence[int] = (0,) * len(RUN_COUNTERS)
    waited_seconds: float = 0.0


Transport = Callable[[Request], ApiResponse | None]


class EnvironmentKey(NamedTuple):
    """An API key that each executor reads from its environment, so that it is never serialized with a job."""

    variable: str = "EVENTS_API_KEY"


ApiKey = str | EnvironmentKey


def resolve_api_key(key: ApiKey) -> str:
    value = os.environ.get(key.variable, "") if isinstance(key, EnvironmentKey) else key
    if not value or not value.strip():
        raise ValueError("The API key is missing or blank")
    return value.strip()


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_page(body: str | None) -> Page | None:
    """Parse a response body. Return None unless it is a JSON object whose `items`, if present, is an array of objects."""
    try:
        envelope = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    items = envelope.get("items", []) if isinstance(envelope, dict) else None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    token = envelope.get("next_page_token")
    return Page(None if token in (None, "") else str(token), len(items))


def http_get(request: Request) -> ApiResponse:
    """Send a request to the live API. The API key is not forwarded on redirects."""
    http_request = urllib.request.Request(
        f"{request.url}?{urllib.parse.urlencode(request.params)}"
    )
    for name, value in request.headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            body = response.read().decode("utf-8-sig", "replace")
            return ApiResponse(response.status, read_page(body), {"body": body})
    except urllib.error.HTTPError as error:
        return ApiResponse(error.code)
    except (OSError, HTTPException):
        return ApiResponse(CONNECTION_FAILED)


class ReplayTransport:
    """Replays one run's recorded responses, reading ahead only as far as needed."""

    def __init__(self, recorded_responses: Iterator[Record]) -> None:
        self._recorded = recorded_responses
        self._unasked: dict[str | None, deque[ApiResponse]] = defaultdict(deque)

    def __call__(self, request: Request) -> ApiResponse | None:
        token = request.params.get("page_token")
        while not self._unasked[token]:
            row = next(self._recorded, None)
            if row is None:
                return None
            page = (
                None if row["items"] is None else Page(row["next_token"], row["items"])
            )
            response = ApiResponse(
                row["status"], page, {"response_id": row["response_id"]}
            )
            self._unasked[row["page_token"]].append(response)
        return self._unasked[token].popleft()


class RequestThrottler:
    """Limits a task to one request every `interval` seconds. If `sleep` is False, waits are only counted."""

    def __init__(self, interval: float, sleep: bool) -> None:
        self._interval = interval
        self._sleep = sleep
        self._next_turn = float("-inf")
        self.waited = 0.0

    def wait(self, seconds: float) -> None:
        self.waited += seconds
        if self._sleep:
            time.sleep(seconds)

    def take_turn(self) -> None:
        delay = self._next_turn - self._now()
        if delay > 0:
            self.wait(delay)
        self._next_turn = self._now() + self._interval

    def _now(self) -> float:
        return time.monotonic() if self._sleep else self.waited


def _send_with_retries(
    request: Request, send: Transport, pacer: RequestThrottler, counts: dict[str, int]
) -> ApiResponse | str:
    """Send a request, retrying transient errors with exponential backoff. Return a valid response or the failure reason."""
    for attempt in range(MAX_ATTEMPTS):
        if attempt:
            pacer.wait(INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1))
        pacer.take_turn()
        response = send(request)
        if response is None:
            return "no_answer"
        counts["requests"] += 1
        if response.status in (*TRANSIENT_STATUSES, CONNECTION_FAILED):
            counts["transient_answers"] += 1
        elif response.status >= 400:
            return "http_error"
        else:
            return response if response.page else "bad_body"
    return "retries_exhausted"


def paginate_run(
    run: Record,
    key: ApiKey,
    send: Transport,
    pacer: RequestThrottler,
    max_pages: int | None = None,
) -> Iterator[Record]:
    """Yield the pages for a run's `base_url` and `dt`, resuming from its `cursor` if set, and then an outcome record.

    The run pauses after `max_pages` pages. Counters and loop detection state are preserved across pauses.
    """
    run_key = {"base_url": run["base_url"], "dt": run["dt"]}
    url = run["base_url"].rstrip("/") + "/events"
    headers = {"Authorization": f"Bearer {resolve_api_key(key)}"}
    start_cursor = Cursor(*json.loads(run.get("cursor") or "[]"))
    token = start_cursor.token
    seen_hashes = set(start_cursor.requested)
    counts = dict(zip(RUN_COUNTERS, start_cursor.counts))
    first_page = counts["pages"]
    wait_offset = pacer.waited - start_cursor.waited_seconds
    outcome = None
    while outcome is None:
        params = {
            "date": run["dt"].isoformat(),
            "limit": PAGE_SIZE,
            **({"page_token": token} if token else {}),
        }
        response = _send_with_retries(
            Request(url, headers, params), send, pacer, counts
        )
        if isinstance(response, str):
            outcome = response
            break
        yield {**run_key, "page_no": counts["pages"], **response.content}
        counts["pages"] += 1
        counts["items"] += response.page.items
        token = response.page.next_token
        if token is None:
            outcome = "ok"
        elif _hash_token(token) in seen_hashes:
            outcome = "token_loop"
        else:
            seen_hashes.add(_hash_token(token))
            outcome = PAUSED if counts["pages"] - first_page == max_pages else None
    end_cursor = Cursor(
        token, sorted(seen_hashes), list(counts.values()), pacer.waited - wait_offset
    )
    cursor_json = json.dumps(end_cursor) if outcome == PAUSED else None
    yield {
        **run_key,
        "outcome": outcome,
        **counts,
        "waited_seconds": end_cursor.waited_seconds,
        "cursor": cursor_json,
    }


def _hash_token(token: str) -> str:
    return hashlib.blake2b(
        token.encode(errors="surrogatepass"), digest_size=10
    ).hexdigest()


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema = FETCHED
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for record in records:
        buffer.append(record)
        buffered_chars += len(record.get("body", "")) + 200
        if buffered_chars >= OUTPUT_BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def fetch_live(
    runs: Iterable[pa.RecordBatch],
    key: ApiKey,
    send: Transport,
    interval: float,
    sleep: bool,
    max_pages: int | None,
) -> Iterator[pa.RecordBatch]:
    """Paginate a task's runs sequentially."""
    pacer = RequestThrottler(interval, sleep)
    return _to_record_batches(
        row
        for run in _iter_records(runs)
        for row in paginate_run(run, key, send, pacer, max_pages)
    )


def _iter_run_replays(
    recording: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Record, ReplayTransport]]:
    """Pair runs with their recorded responses. The input must be sorted by run and `response_id`.

    A run is replayed only if its first row has a null `response_id`, which marks it as requested.
    """
    for _, rows in groupby(
        _iter_records(recording), lambda row: (row["base_url"], row["dt"])
    ):
        run = next(rows)
        if run["response_id"] is None:
            yield run, ReplayTransport(
                row for row in rows if row["response_id"] is not None
            )


def fetch_recorded(
    recording: Iterable[pa.RecordBatch],
    key: ApiKey,
    interval: float,
    max_pages: int | None,
) -> Iterator[pa.RecordBatch]:
    """Paginate a task's runs by replaying their recorded responses."""
    pacer = RequestThrottler(interval, sleep=False)
    return _to_record_batches(
        row
        for run, replay in _iter_run_replays(recording)
        for row in paginate_run(run, key, replay, pacer, max_pages)
    )


def answers_by_leg(
    recording: Iterable[pa.RecordBatch], key: ApiKey, max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Replay runs from their cursors to completion, assigning each response to the leg that will request it.

    A leg is a chunk of up to `max_pages` pages, numbered from 0.
    """

    def iter_requested_responses(
        run: Record, replay: ReplayTransport
    ) -> Iterator[Record]:
        run_key = {"base_url": run["base_url"], "dt": run["dt"]}
        response_rows = []

        def send(request: Request) -> ApiResponse | None:
            if response := replay(request):
                row = {
                    "page_token": request.params.get("page_token"),
                    "status": response.status,
                    **response.content,
                }
                response_rows.append(
                    row | response.page._asdict() if response.page else row
                )
            return response

        for page_index, _ in enumerate(
            paginate_run(run, key, send, RequestThrottler(0, sleep=False))
        ):
            yield from (
                {**run_key, **row, "leg": page_index // max_pages}
                for row in response_rows
            )
            response_rows.clear()

    return _to_record_batches(
        (
            row
            for run, replay in _iter_run_replays(recording)
            for row in iter_requested_responses(run, replay)
        ),
        ASKED,
    )
