"""A date partition with missing files is detected as incomplete, not treated as having fewer rows."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    command,
    count_events_by_day,
    make_df,
    ids,
    make_api_item,
    delete_date_partition,
    march_date,
    make_raw_df,
    make_silver_event,
)
from tierline.plans import layers
from tierline.sources.raw import DataFrameRawSource

FIRST_BATCH_DATES = ["2025-03-01"]


def event(name: str, day: int = 1, **changes: object) -> dict:
    return make_silver_event(name, at(day), **{"_request_id": "first run", **changes})


def write_event_files(layer, events: list[dict], mode: str = "append") -> None:
    """Simulate an external writer by writing one Parquet file per event directly to the layer's path."""
    writer = (
        make_df(layer.spark, events)
        .coalesce(1)
        .write.mode(mode)
        .partitionBy(*layer.partition_by)
    )
    writer.options(maxRecordsPerFile=1, partitionOverwriteMode="dynamic").parquet(
        layer.path
    )


def delete_event_file(layer, event_id: str) -> None:
    """Delete the single Parquet file in the test layer that contains the given event."""
    data_files = Path(layer.path).glob("event_date=*/**/*.parquet")
    (file,) = (
        file
        for file in data_files
        if event_id in pq.ParquetFile(file).read(["event_id"])[0].to_pylist()
    )
    file.unlink()


def test_gold_keeps_counts_after_file_loss_unless_input_is_trusted(any_lake):
    lake = any_lake
    write_event_files(lake.silver, [event("a"), event("b"), event("c"), event("d", 2)])
    layers.gold_job(lake)
    delete_event_file(lake.silver, "b")
    for dates in (march_date(1), None):
        layers.gold_job(lake, dates)
        assert count_events_by_day(lake) == {1: 3, 2: 1}
    layers.gold_job(lake, trust_input=True)
    assert count_events_by_day(lake) == {1: 2, 2: 1}
    assert lake.silver.note_losses() == lake.silver.incomplete_days() == set()


def test_gold_keeps_counts_when_lost_file_was_in_wrong_partition(any_lake):
    write_event_files(
        any_lake.silver,
        [event("a"), event("misfiled", event_date=march_date(2)), event("b", 2)],
    )
    layers.gold_job(any_lake)
    delete_event_file(any_lake.silver, "misfiled")
    layers.gold_job(any_lake, march_date(1))
    assert count_events_by_day(any_lake) == {1: 2, 2: 1}


def test_silver_keeps_rows_lost_from_bronze_but_applies_redelivered_batch(
    spark, any_lake
):
    lake = any_lake
    write_event_files(
        lake.bronze,
        [
            event("a"),
            event("b"),
            event("late", dt=march_date(5)),
            event("dropped", dt=march_date(5)),
        ],
    )
    layers.silver_job(lake)
    delete_event_file(lake.bronze, "b")
    layers.silver_job(lake, march_date(1))
    assert ids(lake.silver) == ["a", "b", "dropped", "late"]

    layers.bronze_job(
        DataFrameRawSource(
            make_raw_df(spark, {5: [make_api_item("late", _request_id="second run")]})
        ),
        lake,
        march_date(5),
    )
    layers.silver_job(lake, march_date(1))
    assert ids(lake.silver) == ["a", "b", "late"]
    layers.silver_job(lake, march_date(1), trust_input=True)
    assert ids(lake.silver) == ["a", "late"]


def test_verify_reports_incomplete_and_missing_partitions_without_reading_data_files(
    any_lake, zone, caplog
):
    lake = any_lake
    for layer in (lake.bronze, lake.silver):
        write_event_files(layer, [event("a"), event("b"), event("c", 2), event("d", 3)])
    assert command(lake, zone, "verify") == 0
    delete_event_file(lake.silver, "b")
    delete_date_partition(2, lake.bronze_path)
    # Corrupt every Parquet file so that reading any of them fails the run.
    for file in Path(lake.state_path).parent.rglob("*.parquet"):
        file.write_text("not Parquet")
    assert command(lake, zone, "verify", "--process-date=2025-03-03") == 0
    assert (
        command(lake, zone, "verify")
        == command(lake, zone, "verify", "--process-date=2025-03-01")
        == 1
    )
    assert (
        "bronze has lost files of 2025-03-02; silver has lost files of 2025-03-01"
        in caplog.text
    )


def test_external_appends_and_overwrites_are_not_reported_as_data_loss(any_lake):
    silver = any_lake.silver
    for event_ids, mode in (("ab", "append"), ("c", "append"), ("a", "overwrite")):
        write_event_files(silver, list(map(event, event_ids)), mode)
        assert silver.note_losses() == set()


def test_deleting_emptied_partition_is_not_reported_as_data_loss(lake):
    silver = lake.silver
    empty_partition = "event_date=2025-03-01/dt=2025-03-05"
    write_event_files(silver, [event("a"), event("late", dt=march_date(5))])
    silver.note_losses()
    silver.write_empty(empty_partition)
    assert silver.note_losses() == set()
    shutil.rmtree(f"{silver.path}/{empty_partition}")
    assert silver.note_losses() == set()


def test_manifest_stays_compact_and_is_rebuilt_when_corrupt(lake):
    silver = lake.silver
    write_event_files(silver, [event(str(i)) for i in range(20)])
    silver.note_losses()
    assert Path(silver.manifest.path).stat().st_size < 200
    Path(silver.manifest.path).write_text('{"cut off on purpose')
    assert silver.note_losses() == set()
    delete_event_file(silver, "7")
    assert silver.note_losses(FIRST_BATCH_DATES) == set(FIRST_BATCH_DATES)
