"""Synthetic input tables covering edge cases: ties, boundary values, nulls and malformed text.

The data is skewed so that one user has a third of the events. Timestamps fall on or within one microsecond
of a quarter hour, to exercise session, window and time bucket boundaries.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    RAW_SCHEMA,
    RESPONSE_SCHEMA,
    STORED_SCHEMA,
    TIMESTAMP,
    at,
    make_api_item,
    march_date,
)
from tierline.schema import COUNTRIES, EVENT_TYPES

USERS = ["", " u1", "U1", "ü", "😀", "￿", *(f"u{number}" for number in range(1, 12))]
VALUES = [None, 0.0, -0.0, 0.005, -0.005, 1.005, 19.99, -19.99, 2.675, 100.0, 123456.78]
PAGES = [None, "", "/", "/cart", "/p/1", "/p/2", "/é?" + "q" * 3000]
SEARCHES = [None, "", " \t", "Red  Shoes", "red\tshoes\n", "ÉTÉ", "été", "靴", "a b"]
TAGS = [None, [], [None], ["a", "a"], ["a", None, "b"], [""]]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-02-30",
    "2025",
    "10:00:00",
    "2025-03-01T10:00",
    "2025-03-01T25:00:00Z",
]
INVALID_FIELD_OVERRIDES = [
    {"event_id": None},
    {"user_id": None, "country": "fr"},
    {"event_type": None},
    {"event_type": "purchase "},
    {"country": " us"},
    {"country": None},
    {"platform": None},
    {"event_ts": "2025-03-32T00:00:00Z"},
]

MALFORMED_LINES = [
    "",
    " \t ",
    "null",
    "5",
    '"text"',
    '[{"event_id":"x"}]',
    '{"event_id":"x"} trailing',
    '{"event_id":"x"}{"event_id":"y"}',
    '{"event_id":"x"},{"event_id":"y"}',
    '{"event_id":"x"}]',
    '{"event_id":"x","user_id":"u',
    "{'event_id':'x'}",
    "{}",
    '{"Event_Id":"x","a.b":1,"":null}',
    '{"event_id":"x","event_ts":"1741000000","value":"n/a","device":"none"}',
]


def _random_timestamp(rng: random.Random, day: int) -> datetime:
    quarter_hour = rng.choice([*range(6), *range(14, 18), *range(90, 96)])
    return at(day, minutes=15 * quarter_hour, microseconds=rng.choice([0, 0, 0, 1, -1]))


def _make_event(rng: random.Random, event_id: str, day: int) -> dict:
    event_ts = _random_timestamp(rng, day - rng.choice([0, 0, 0, 0, 0, 1, 2, 3, -1]))
    user = "guest" if rng.random() < 1 / 3 else rng.choice(USERS)
    device_id = rng.choice(
        [None, "", f"own-{user}", f"own-{user}", f"shared-{len(user)}"]
    )
    device = {
        "id": device_id,
        "app_version": rng.choice([None, "1", "2"]),
        "tags": rng.choice(TAGS),
    }
    return {
        "event_id": event_id,
        "user_id": user,
        "event_type": rng.choice([*EVENT_TYPES, "purchase", "page_view"]),
        "event_ts": event_ts,
        "ingest_ts": rng.choice(
            [None, at(day, hours=23), event_ts + timedelta(seconds=2.5)]
        ),
        "country": rng.choice(COUNTRIES),
        "platform": rng.choice(["web", "web", "ios", "", " web", "télé"]),
        "value": rng.choice(VALUES),
        "page": rng.choice(PAGES),
        "product_id": rng.choice([None, 1, 1, 2, 3, -4, 5_000_000_000]),
        "search_text": rng.choice(SEARCHES),
        "device": rng.choice([None, device, device]),
        "_extract_ts": rng.choice([at(day + 1).isoformat(), "unknown"]),
        "_request_id": f"request-{day}-{rng.randrange(2)}",
        "_source": "https://feed.example/events",
        "dt": march_date(day),
    }


def _make_batch(rng: random.Random, day: int, size: int) -> list[dict]:
    """Generate a batch of events, drawing ids from a small pool so that duplicates occur across batches."""
    return [
        _make_event(rng, f"e{number}", day)
        for number in rng.sample(range(4 * size), size)
    ]


def _randomize_case(rng: random.Random, event: dict) -> dict:
    convert_case = rng.choice([str.lower, str.upper, str.title])
    return {
        **event,
        **{
            name: convert_case(event[name])
            for name in ("event_type", "country", "platform")
        },
    }


def _format_timestamp(rng: random.Random, timestamp: datetime | None) -> str | None:
    if timestamp is None:
        return rng.choice(INVALID_TIMESTAMPS)
    offset = timezone(timedelta(minutes=rng.choice([330, -300, 0])))
    naive = timestamp.replace(tzinfo=None)
    return rng.choice(
        [
            timestamp.astimezone(offset).isoformat(),
            f" {naive} ",
            f"{naive.isoformat()}Z",
        ]
    )


def _to_raw_event(rng: random.Random, event: dict) -> dict:
    timestamps = {
        name: _format_timestamp(rng, event[name]) for name in ("event_ts", "ingest_ts")
    }
    return {**_randomize_case(rng, event), **timestamps}


def _filed(event: dict, offset_hours: int = 0) -> dict:
    return {
        **event,
        "event_date": (event["event_ts"] + timedelta(hours=offset_hours)).date(),
    }


def silver_history(rng: random.Random) -> list[dict]:
    days = [-28, -27, -20, -13, -6, -5, 1, 2, 8, 9, 10, 17, 18, 25, 30]
    events = [event for day in days for event in _make_batch(rng, day, 90)]
    for index in range(70):
        event_ts = at(9, seconds=2 * (index // 2) - 40)
        events.append(
            {
                **_make_event(rng, f"burst{index}", 9),
                "user_id": "u3",
                "event_ts": event_ts,
            }
        )
    events[0]["event_ts"] = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    events[1]["event_ts"] = datetime(2035, 1, 1, tzinfo=timezone.utc)
    events[100]["country"] = events[101]["platform"] = events[102]["country"] = None
    events[103]["country"] = "DE"
    for event in events:
        event["value"] = event["value"] if event["event_type"] == "purchase" else None
    return [
        _filed(event, -5 if event["dt"] == march_date(2) else 0) for event in events
    ]


def bronze_backlog(rng: random.Random) -> list[dict]:
    events = [
        _randomize_case(rng, event)
        for day in (25, 26, 27, 28, 30, 33, 41)
        for event in _make_batch(rng, day, 90)
    ]
    events[0]["event_ts"] = datetime(2035, 1, 1, tzinfo=timezone.utc)
    events[1]["country"] = events[2]["platform"] = None
    events[400]["event_type"] = "refund"
    return [_filed(event) for event in events]


def make_raw_batches(
    rng: random.Random, valid_days: list[int], invalid_days: list[int]
) -> list[dict]:
    events = [
        _to_raw_event(rng, event)
        for day in valid_days
        for event in _make_batch(rng, day, 40)
    ]
    for day, overrides in zip(
        invalid_days, rng.sample(INVALID_FIELD_OVERRIDES, len(INVALID_FIELD_OVERRIDES))
    ):
        batch = [_to_raw_event(rng, event) for event in _make_batch(rng, day, 8)]
        events += [{**batch[0], **overrides}, *batch[1:]]
    return events


def raw_events(rng: random.Random) -> list[dict]:
    events = make_raw_batches(rng, [30, 31, 33, 44], list(range(34, 42)))
    return [*events, *[events[0]] * 100, {**events[1], "value": 7.0}]


def _to_api_item(rng: random.Random, event: dict) -> dict:
    fields = _to_raw_event(rng, event)
    return {
        name: value
        for name, value in fields.items()
        if name != "dt" and (value is not None or name == "value")
    }


def raw_lines(rng: random.Random) -> list[dict]:
    schema_drifts = [
        {},
        {"value": "12.50"},
        {"value": "NaN"},
        {"user_id": 42},
        {"campaign": 7},
        {"consent": True},
    ]
    schema_drifts += [
        {"event_ts": 1_741_000_000},
        {"event_ts": 1_741_000_000.25},
        {"experiments": ["a"]},
    ]
    lines = [
        (
            day,
            json.dumps(
                {**_to_api_item(rng, event), **rng.choice(schema_drifts)},
                ensure_ascii=day == 1,
            ),
        )
        for day in (1, 2, 3)
        for event in _make_batch(rng, day, 30)
    ]
    lines += [
        (1, "  "),
        (2, f"  {json.dumps(make_api_item('padded'))}\r"),
        (4, ""),
        *((3, line) for line in MALFORMED_LINES),
    ]
    return [
        {"line_id": line_id, "dt": march_date(day), "line": line}
        for line_id, (day, line) in enumerate(lines)
    ]


def _make_run_responses(
    rng: random.Random, base_url: str, day: int, scenario: str
) -> list[tuple]:
    events = [_to_api_item(rng, event) for event in _make_batch(rng, day, 9)]
    events[0].update(
        rng.choice([{}, {}, {}, *INVALID_FIELD_OVERRIDES]) if scenario == "ok" else {}
    )
    first_page = json.dumps({"items": events[:5], "next_page_token": "a"})
    last_page = json.dumps(
        {
            "items": events[5:],
            **rng.choice([{}, {"next_page_token": ""}, {"next_page_token": None}]),
        }
    )
    last_page_responses = {
        "ok": [(200, last_page)],
        "slow": [(429, None)] * 5 + [(200, last_page)],
        "exhausted": [(503, "busy")] * 6 + [(200, last_page)],
        "unanswered": [(500, None)],
        "refused": [(502, None), (404, last_page)],
        "cut": [(200, last_page[:-9])],
        "null_items": [(200, '{"items":null}')],
        "scalars": [(200, '{"items":[{"event_id":"x"},5,null,"text",[1]]}')],
        "list": [(200, "[]")],
        "loop": [(200, '{"items":[],"next_page_token":"a"}')],
    }
    responses = [("b", *response) for response in last_page_responses[scenario]]
    responses += [
        ("a", 200, '{"next_page_token":"b"}'),
        (None, 200, first_page),
        (None, 200, "{}"),
        ("z", 200, first_page),
    ]
    return [(base_url, march_date(day), *response) for response in responses]


def api_responses(rng: random.Random) -> list[dict]:
    scenarios = [
        "ok",
        "slow",
        "exhausted",
        "unanswered",
        "refused",
        "cut",
        "null_items",
        "scalars",
        "list",
        "loop",
    ]
    runs = [
        _make_run_responses(
            rng, f"https://{scenario}.example/", 1 + index % 2, scenario
        )
        for index, scenario in enumerate(scenarios)
    ]
    runs += [
        _make_run_responses(rng, "https://twin.example" + "/" * n_slashes, 2, "ok")
        for n_slashes in range(4)
    ]
    runs.append([("https://empty.example", march_date(3), None, 200, "{}")])
    runs.append([("https://lost.example", march_date(3), "a", 200, "{}")])
    responses = [response for run in runs for response in run]
    return [
        dict(zip(RESPONSE_SCHEMA.names, (response_id, *response)))
        for response_id, response in enumerate(responses)
    ]


def erasure_requests(rng: random.Random) -> list[dict]:
    users = ["guest", "u1", "u1", "", None, "nobody", "U2"]
    return [
        {
            "erasure_id": erasure_id,
            "user_id": user,
            "requested_at": _random_timestamp(rng, day),
        }
        for erasure_id, (user, day) in enumerate(zip(users, (26, 2, 9, 60, 60, 60, 60)))
    ]


def quality_rules() -> list[dict]:
    rules = [
        ("not_null", ["user_id", "device"], None),
        ("not_null", None, None),
        ("not_null", ["User_Id"], None),
        ("not_null", ["device.id"], None),
        ("not_null", [None], None),
        ("unique", ["event_id"], None),
        ("unique", ["device", "country", "country"], None),
        ("unique", [], None),
        ("allowed_values", ["country"], ["US", None]),
        ("allowed_values", ["page"], None),
        ("allowed_values", ["value"], ["1"]),
        ("allowed_values", ["country", "platform"], ["US"]),
        ("UNIQUE", ["event_id"], None),
    ]
    return [
        {
            "check_name": f"rule `{index}`.",
            "kind": kind,
            "column_names": column_names,
            "allowed": allowed,
        }
        for index, (kind, column_names, allowed) in enumerate(rules)
    ]


def write_all_tables(output_dir: Path, seed: int, empty: bool = False) -> None:
    rng = random.Random(seed)
    string_list = pa.list_(pa.string())
    tables = {
        "silver_history": (silver_history(rng), STORED_SCHEMA),
        "bronze_backlog": (bronze_backlog(rng), STORED_SCHEMA),
        "raw_events": (raw_events(rng), RAW_SCHEMA),
        "redelivered_events": (
            make_raw_batches(rng, [30, 32, 33, 35], [31, 36]),
            RAW_SCHEMA,
        ),
        "raw_lines": (
            raw_lines(rng),
            pa.schema({"line_id": pa.int64(), "dt": pa.date32(), "line": pa.string()}),
        ),
        "api_responses": (api_responses(rng), RESPONSE_SCHEMA),
        "erasure_requests": (
            erasure_requests(rng),
            pa.schema(
                {
                    "erasure_id": pa.int64(),
                    "user_id": pa.string(),
                    "requested_at": TIMESTAMP,
                }
            ),
        ),
        "quality_rules": (
            quality_rules(),
            pa.schema(
                {
                    "check_name": pa.string(),
                    "kind": pa.string(),
                    "column_names": string_list,
                    "allowed": string_list,
                }
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
