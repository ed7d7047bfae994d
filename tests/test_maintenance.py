import pyarrow as pa
import pytest

from tests.builders import (
    at,
    list_data_files,
    make_df,
    make_api_item,
    march_date,
    make_raw_df,
    make_silver_event,
)
from tests.compare import assert_same_rows, bag
from tierline.plans import maintenance
from tierline.plans.releases import VersionedLake
from tierline.schema import STORED_FIELDS
from tierline.sources import files
from tierline.sources.raw import DataFrameRawSource
from tierline.sources.tables import Table


def make_events_table(spark, tmp_path, events) -> Table:
    table = Table(spark, str(tmp_path), STORED_FIELDS)
    table.overwrite(make_df(spark, events))
    return table


def get_unchanged_days(files_before: set[str], table: Table) -> set[int]:
    return {int(path[19:21]) for path in files_before & list_data_files(table.path)}


def test_repair_rewrites_only_partitions_that_lose_or_gain_rows(spark, tmp_path):
    events = [
        make_silver_event("a", at(2), event_date=march_date(1)),
        make_silver_event("b", at(2)),
        make_silver_event("c", at(3)),
    ]
    table = make_events_table(spark, tmp_path, events)
    files_before = list_data_files(table.path)
    maintenance.repair_event_dates(table)
    assert bag(table.read().select("event_id", "event_date")) == [
        ("a", march_date(2)),
        ("b", march_date(2)),
        ("c", march_date(3)),
    ]
    assert get_unchanged_days(files_before, table) == {3}

    files_before = list_data_files(table.path)
    assert maintenance.repair_event_dates(table).filter("rewritten").count() == 0
    assert list_data_files(table.path) == files_before


def test_upsert_applies_corrections_and_ignores_stale_records(spark, tmp_path):
    events = [
        make_silver_event("moves", at(1), ingest_ts=at(1)),
        make_silver_event("stays", at(2), ingest_ts=at(9), page="/stored"),
        make_silver_event("twice", at(3), ingest_ts=at(3)),
        make_silver_event("twice", at(4), ingest_ts=at(4)),
    ]
    table = make_events_table(spark, tmp_path, events)
    files_before = list_data_files(table.path)
    incoming = [
        make_api_item("moves", 5, ingest_ts="2025-03-06", page="/corrected"),
        make_api_item("stays", 5, ingest_ts="2025-03-06"),
        *[make_api_item("new", 5)] * 3,
        make_api_item("invalid", user_id=None),
    ]
    actions_df = maintenance.upsert_events(table, make_raw_df(spark, {6: incoming}))
    assert dict(bag(actions_df)) == {
        "moves": "updated",
        "stays": "kept",
        "twice": "kept",
        "new": "inserted",
    }
    assert_same_rows(
        table.read().select("event_id", "event_date", "page"),
        [
            ("moves", march_date(5), "/corrected"),
            ("new", march_date(5), None),
            ("stays", march_date(2), "/stored"),
            ("twice", march_date(4), None),
        ],
    )
    assert get_unchanged_days(files_before, table) == {2, 4}

    files_before = list_data_files(table.path)
    maintenance.upsert_events(table, make_raw_df(spark, {6: incoming}))
    assert list_data_files(table.path) == files_before


def test_release_publishes_all_layers_atomically(spark, tmp_path, monkeypatch):
    lake = VersionedLake(spark, str(tmp_path))

    def count_events_by_layer(release) -> list[int]:
        gold_event_count = lake.read("gold", release).groupBy().sum("events").first()[0]
        return [
            lake.read("bronze", release).count(),
            lake.read("silver", release).count(),
            gold_event_count,
        ]

    first_release, _ = lake.publish(
        DataFrameRawSource(
            make_raw_df(spark, {1: [make_api_item("a")], 2: [make_api_item("b")]})
        ),
        [march_date(1), march_date(2)],
    )
    updated_source = DataFrameRawSource(
        make_raw_df(
            spark,
            {
                2: [make_api_item("b"), make_api_item("c")],
                3: [make_api_item("d", platform=None)],
            },
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        lake.publish(updated_source, updated_source.dates())
    assert lake.release() == first_release

    second_release, check_result = lake.publish(updated_source, updated_source.dates())
    assert check_result.failures
    assert (
        count_events_by_layer(first_release),
        count_events_by_layer(second_release),
    ) == ([2, 2, 2], [3, 3, 3])
    assert (
        lake.roll_back(first_release.number).loads
        == lake.release().loads
        == first_release.loads
    )
