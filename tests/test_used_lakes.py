"""Tests for jobs on existing lakes: different partition layouts, lost state, withdrawn batches and crashes."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    count_events_by_day,
    make_df,
    ids,
    make_api_item,
    march_date,
    make_silver_event,
    write_batch,
)
from tests.compare import assert_same_rows, bag
from tierline import cli
from tierline.plans import compaction, layers, maintenance
from tierline.plans.lake import BY_BATCH, BY_DAY, Lake
from tierline.queries.loads import carry_nested_fields
from tierline.schema import STORED_FIELDS
from tierline.sources.tables import Table

A = "https://a.example"


@pytest.mark.parametrize("layout", [BY_DAY, BY_BATCH])
def test_gold_run_for_process_date_counts_events_in_wrong_partition(
    spark, lake, layout
):
    events = [
        make_silver_event("a", at(5)),
        make_silver_event("b", at(5, hours=23), event_date=march_date(35)),
        make_silver_event("c", at(6)),
    ]
    replace(lake, event_layout=layout).silver.overwrite(make_df(spark, events))
    assert (
        cli.main(
            [
                "gold",
                "--process-date",
                "2025-03-05",
                "--silver",
                lake.silver_path,
                "--gold",
                lake.gold_path,
            ]
        )
        == 0
    )
    assert count_events_by_day(lake) == {5: 2}
    assert Path(f"{lake.gold_path}_state").is_dir()
    plan = (
        lake.silver.on_days(["2025-03-05"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(event_ts" in plan


def test_mixed_partition_layouts_raise_error(spark, lake):
    for day, layout in ((1, BY_DAY), (2, BY_BATCH)):
        Table(spark, lake.silver_path, STORED_FIELDS, layout).overwrite(
            make_df(spark, [make_silver_event("a", at(day))])
        )
    with pytest.raises(ValueError, match="both with and without"):
        layers.gold_job(lake, march_date(1))


@pytest.mark.parametrize("dying_step", ["write_as_is", "write_empty"])
def test_interrupted_repair_completes_on_next_run(
    spark, tmp_path, monkeypatch, dying_step
):
    table = Table(spark, str(tmp_path), STORED_FIELDS)
    table.overwrite(
        make_df(
            spark,
            [
                make_silver_event("a", at(2), event_date=march_date(1)),
                make_silver_event("b", at(2)),
            ],
        )
    )
    original_write = Table.write_as_is

    def simulate_crash(self, *args):
        if dying_step == "write_as_is":
            original_write(self, args[0].limit(1), "overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, dying_step, simulate_crash)
        maintenance.repair_event_dates(table)
    maintenance.repair_event_dates(table)
    assert bag(table.read().select("event_id", "event_date")) == [
        ("a", march_date(2)),
        ("b", march_date(2)),
    ]

    table.overwrite(make_df(spark, [make_silver_event("newer", at(2))]))
    table.recover()
    assert ids(table) == ["newer"] and table.dates() == ["2025-03-02"]


def test_compaction_raises_when_target_size_is_unreachable(spark, tmp_path):
    table = Table(spark, str(tmp_path), STORED_FIELDS)
    table.overwrite(make_df(spark, [make_silver_event("a", at(1))]))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(table, target_file_mb=0.001)
    assert ids(table) == ["a"]


def test_bronze_preserves_values_that_do_not_match_schema(zone, lake):
    items = [
        make_api_item("nested", device={"id": "d", "os": "ios 17"}),
        make_api_item("mistyped", product_id="p-1", device="phone", value="free"),
        make_api_item("fits", product_id=7, device={"id": "d"}, value="1.5"),
    ]
    write_batch(zone, 1, items)
    layers.bronze_job(zone, lake)
    assert {
        row.event_id: row._extra and row._extra.toPython()
        for row in lake.bronze.read().collect()
    } == {
        "nested": {"device": {"id": "d", "os": "ios 17"}},
        "mistyped": {"product_id": "p-1", "device": "phone", "value": "free"},
        "fits": None,
    }


def test_status_lists_every_unpublished_batch(spark, lake: Lake, capsys):
    lake.log.record(
        "raw", spark.range(150).selectExpr("date_add(DATE'2025-01-01', int(id)) AS dt")
    )
    assert cli.main(["status", "--state", lake.state_path]) == 0
    output = capsys.readouterr().out
    assert output.count("pending at raw") == 150 and "pending: 150" in output


def test_nested_and_mistyped_values_round_trip_through_bronze(spark, tmp_path):
    nested_item = make_api_item(
        "a",
        _source="s",
        page=5,
        device={"os": {"v/~": [1.5, None, [True], {}]}, "id": "[7"},
        none=None,
    )
    duplicate_keys_line = (
        json.dumps(make_api_item("b"))[:-1] + ', "o": {"x": 1, "x": "2"}, "O": false}'
    )
    lineage_item = make_api_item(
        "d",
        _source=5,
        _request_id={"x": 1, "y": [True]},
        _endpoint="e",
        product_id="7",
        search_text="7",
    )
    typical_line = json.dumps(
        make_api_item("e", product_id=8, device={"id": "1", "tags": ["t"]}),
        separators=(",", ":"),
    )
    escaped_key_line = json.dumps(make_api_item("f"))[:-1] + r', "p\u0061ge": true}'
    lines = [
        json.dumps(nested_item),
        duplicate_keys_line,
        json.dumps(make_api_item("c")),
        json.dumps(lineage_item),
        typical_line,
        escaped_key_line,
    ]
    table = pa.table(
        {
            "line_id": range(len(lines)),
            "dt": [march_date(1)] * len(lines),
            "line": lines,
        }
    )
    pq.write_table(table, tmp_path / "raw_lines.parquet")
    expected = [
        ("a", "/_source", "string", "s", None),
        ("a", "/page", "number", None, 5.0),
        ("a", "/device/id", "string", "[7", None),
        ("a", "/device/os/v~1~0/0", "number", None, 1.5),
        ("a", "/device/os/v~1~0/2/0", "boolean", "true", None),
        ("b", "/o/x", "string", "2", None),
        ("b", "/O", "boolean", "false", None),
        ("d", "/_source", "number", None, 5.0),
        ("d", "/_request_id/x", "number", None, 1.0),
        ("d", "/_request_id/y/0", "boolean", "true", None),
        ("d", "/_endpoint", "string", "e", None),
        ("d", "/product_id", "string", "7", None),
        ("d", "/search_text", "string", "7", None),
        ("e", "/product_id", "number", None, 8.0),
        ("e", "/device/id", "string", "1", None),
        ("e", "/device/tags/0", "string", "t", None),
        ("f", "/page", "boolean", "true", None),
    ]
    assert_same_rows(carry_nested_fields(spark, str(tmp_path)).drop("dt"), expected)
