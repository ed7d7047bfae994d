"""Tests that the cost of a single-date run is independent of history size and that files meet the target size."""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.builders import at, make_df, march_date, make_silver_event
from tierline.functions.times import is_on_utc_days
from tierline.plans import compaction, layers
from tierline.sources import files
from tierline.sources.tables import MEGABYTE, Table


@pytest.mark.parametrize("schemes", [("file",), ()], ids=["folder times", "file names"])
def test_partition_index_detects_external_writes_and_recovers_from_corruption(
    spark, any_lake, monkeypatch, schemes
):
    monkeypatch.setattr(files, "TIMED_FOLDER_SCHEMES", schemes)
    silver = any_lake.silver
    silver.overwrite(
        make_df(spark, [make_silver_event("a", at(1)), make_silver_event("b", at(2))])
    )
    assert silver.folders_on(["2025-03-01"]) == ["2025-03-01"]
    wrong_partition_df = make_df(
        spark,
        [make_silver_event("c", at(1), event_date=march_date(2), dt=march_date(7))],
    )
    wrong_partition_df.write.mode("append").partitionBy(*silver.partition_by).parquet(
        silver.path
    )
    assert silver.folders_on(["2025-03-01"]) == ["2025-03-01", "2025-03-02"]
    Path(silver.index_path).write_text('{"cut off on purpose')
    assert silver.folders_of(["2025-03-07"]) == ["2025-03-02"]


def test_filter_on_many_non_contiguous_days_is_fast(spark):
    timestamps_df = spark.range(-6_000, 6_000).select(
        timestamp_micros(col("id") * 43_200_000_000 - 1).alias("ts")
    )
    days = [str(march_date(day - 20_147)) for day in range(-1_500, 1_500, 2)]
    start_time = time.monotonic()
    assert timestamps_df.filter(is_on_utc_days("ts", days)).count() == 2 * len(days)
    assert time.monotonic() - start_time < 15


@pytest.mark.parametrize(
    "page",
    ["sha2(string(id), 512)", "repeat('the same ', 200)"],
    ids=["noise", "compressible"],
)
def test_files_meet_size_and_count_limits_and_are_clustered_by_time(
    spark, tmp_path, page
):
    day_offset_sql = "CASE WHEN id % 10 < 6 THEN 0 WHEN id > 99 THEN 1 ELSE 2 END"
    events_df = spark.range(200_000, numPartitions=16).selectExpr(
        "string(xxhash64(id)) AS event_id",
        f"{page} AS page",
        f"timestamp_seconds(if({day_offset_sql} = 1, 0, pmod(hash(id), 86400))) AS event_ts",
        f"date_add(DATE'2025-03-01', {day_offset_sql}) AS event_date",
    )
    target_bytes = MEGABYTE / 2
    table = Table(
        spark,
        str(tmp_path),
        dict(events_df.dtypes),
        target_file_mb=0.5,
        cluster_by="event_ts",
    )
    assert table.overwrite(events_df) == table.read().count() == 200_000

    file_stats_df = compaction.compute_file_statistics(table)
    assert (
        file_stats_df.filter(
            compaction.has_large_file(target_bytes)
            | compaction.has_too_many_files(target_bytes)
        ).collect()
        == []
    )
    varied_ts_files, constant_ts_files, small_partition_files = (
        row.file_count for row in file_stats_df.orderBy("event_date").collect()
    )
    assert varied_ts_files > 2 and constant_ts_files > 2 and small_partition_files == 1
    timestamps_per_file = (
        pq.read_table(file)["event_ts"].to_pylist()
        for file in tmp_path.glob("event_date=2025-03-01/*.parquet")
    )
    timestamps = [
        ts for file_timestamps in sorted(timestamps_per_file) for ts in file_timestamps
    ]
    assert timestamps == sorted(timestamps)
