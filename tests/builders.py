"""Builders for small test inputs. All events, users and keys in the tests are synthetic."""

import json
import shutil
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierline import cli
from tierline.plans.lake import Lake
from tierline.sources.api import RecordedApi
from tierline.sources.raw import RawZone
from tierline.sources.tables import Table

TIMESTAMP = pa.timestamp("us", tz="UTC")
DEVICE_TYPE = pa.struct(
    [("id", pa.string()), ("app_version", pa.string()), ("tags", pa.list_(pa.string()))]
)


def build_event_schema(timestamp_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        [
            *((name, pa.string()) for name in ("event_id", "user_id", "event_type")),
            *((name, timestamp_type) for name in ("event_ts", "ingest_ts")),
            *((name, pa.string()) for name in ("country", "platform")),
            ("value", pa.float64()),
            ("page", pa.string()),
            ("product_id", pa.int64()),
            ("search_text", pa.string()),
            ("device", DEVICE_TYPE),
            *(
                (name, pa.string())
                for name in ("_extract_ts", "_request_id", "_source")
            ),
            ("dt", pa.date32()),
        ]
    )


RAW_SCHEMA = build_event_schema(pa.string())
STORED_SCHEMA = build_event_schema(TIMESTAMP).append(
    pa.field("event_date", pa.date32())
)
RESPONSE_SCHEMA = pa.schema(
    [
        ("response_id", pa.int64()),
        ("base_url", pa.string()),
        ("dt", pa.date32()),
        ("page_token", pa.string()),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)


def march_date(day: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day - 1)


def at(day: int, **time_of_day: float) -> datetime:
    """Return a UTC timestamp on the given day of March 2025."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, **time_of_day
    )


def make_api_item(event_id: str | None, day: int = 1, **overrides: object) -> dict:
    """Build a valid raw event in the API payload format."""
    defaults = {
        "user_id": "u1",
        "event_type": "login",
        "country": "US",
        "platform": "web",
    }
    return {
        "event_id": event_id,
        **defaults,
        "event_ts": f"{march_date(day)}T12:00:00Z",
        **overrides,
    }


def make_silver_event(event_id: str, event_ts: datetime, **overrides: object) -> dict:
    """Build a silver event whose `event_date` and batch date `dt` default to the UTC date of `event_ts`."""
    day = event_ts.date()
    return {
        **make_api_item(event_id),
        "event_ts": event_ts,
        "dt": day,
        "event_date": day,
        **overrides,
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = STORED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_raw_df(spark: SparkSession, batches: dict[int, list[dict]]) -> DataFrame:
    return make_df(
        spark,
        [
            {**row, "dt": march_date(day)}
            for day, rows in batches.items()
            for row in rows
        ],
        RAW_SCHEMA,
    )


def make_recorded_api(
    spark, runs: dict[tuple[str, int], list[dict] | str | int]
) -> RecordedApi:
    """Build an API stub with one response per run: a page of items (list), a raw body (str) or an error status (int)."""
    rows = [
        {
            "response_id": response_id,
            "base_url": url,
            "dt": march_date(day),
            "status": response if isinstance(response, int) else 200,
            "body": (
                response
                if isinstance(response, str)
                else json.dumps({"items": response})
            ),
        }
        for response_id, ((url, day), response) in enumerate(runs.items())
    ]
    return RecordedApi(make_df(spark, rows, RESPONSE_SCHEMA))


def write_batch(
    zone: RawZone, day: int, lines: list[dict | str], name: str = "events.jsonl"
) -> None:
    """Write a JSONL file directly to the raw zone, simulating an external producer."""
    partition_dir = Path(zone.path, f"dt={march_date(day)}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    (partition_dir / name).write_text(text, encoding="utf-8")


def list_data_files(path: str) -> set[str]:
    """Return a table's data files. Every write generates new file names, so an unchanged set means no write occurred."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*")}


def command(lake: Lake, zone: RawZone, *args: str) -> int:
    paths = (
        zone.path,
        lake.bronze_path,
        lake.silver_path,
        lake.gold_path,
        lake.state_path,
    )
    return cli.main(
        [*args, *(f"--{name}={path}" for name, path in zip(cli.PATH_OPTIONS, paths))]
    )


def delete_date_partition(day: int, *paths: str) -> None:
    """Delete a date partition from the given test tables, simulating accidental deletion or a storage lifecycle rule."""
    for path in paths:
        shutil.rmtree(f"{path}/event_date={march_date(day)}")


def count_events_by_day(lake: Lake) -> dict[int, int]:
    return {
        day.day: event_count
        for day, event_count in lake.gold.read()
        .groupBy("event_date")
        .sum("events")
        .collect()
    }


def ids(table: Table) -> list[str]:
    return sorted(row.event_id for row in table.read({"event_id": "string"}).collect())
