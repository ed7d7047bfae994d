from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2, timestamp_seconds

from tests.builders import at, list_data_files, make_df, march_date, make_silver_event
from tests.compare import assert_same_rows, bag
from tierline import runtime
from tierline.plans import compaction
from tierline.schema import STORED_FIELDS
from tierline.sources import files
from tierline.sources.tables import MEGABYTE, Table

RANDOM_DATA_FIELDS = {
    "event_id": "string",
    "event_ts": "timestamp",
    "event_date": "date",
}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table whose path contains glob metacharacters."""
    table = Table(spark, str(tmp_path / "events [a] {b}"), STORED_FIELDS)
    table.overwrite(
        make_df(spark, [make_silver_event(f"e{day}", at(day)) for day in (1, 2, 3)])
    )
    return table


def ids(df) -> list[str]:
    return [event_id for (event_id,) in bag(df.select("event_id"))]


def make_incompressible_df(spark, num_rows: int, day: int):
    """Build a DataFrame of poorly compressible rows spread across many partitions."""
    return spark.range(num_rows, numPartitions=32).select(
        sha2(col("id").cast("string"), 256).alias("event_id"),
        timestamp_seconds("id").alias("event_ts"),
        lit(march_date(day)).alias("event_date"),
    )


def test_overwrite_ignores_and_preserves_session_config(spark, table):
    files_before = list_data_files(table.path)
    session_conf = {
        "spark.sql.sources.partitionOverwriteMode": "STATIC",
        "spark.sql.adaptive.enabled": "false",
    }
    with runtime.settings(spark, session_conf):
        table.overwrite(make_df(spark, [make_silver_event("new", at(2))]))
        table.overwrite(make_df(spark, []))
        assert {key: spark.conf.get(key) for key in session_conf} == session_conf
    assert ids(table.read()) == ["e1", "e3", "new"]
    assert {name[:21] for name in files_before - list_data_files(table.path)} == {
        "event_date=2025-03-02"
    }


def test_replace_clears_selected_partitions_without_new_rows(spark, table):
    table.replace(
        make_df(spark, [make_silver_event("new", at(1))]),
        event_date=["2025-03-01", "2025-03-02", "2025-03-09"],
    )
    assert ids(table.read()) == ["e3", "new"]
    assert ids(spark.read.parquet(files.escape_glob(table.path))) == ["e3", "new"]


def test_read_prunes_partitions_by_date(table):
    df = table.read(event_date=["2025-03-02", "2025-03-09"])
    assert bag(df.select("event_id", "event_date")) == [("e2", march_date(2))]
    assert len(df.inputFiles()) == 1
    assert table.read(event_date=[]).columns == list(STORED_FIELDS)
    with pytest.raises(ValueError, match="not partitioned by dt"):
        table.read(dt=["2025-03-01"])


def test_upsert_updates_inserts_and_deletes_by_key(spark, table):
    changes = [
        make_silver_event("e1", at(1), value=5.0),
        make_silver_event("e9", at(1)),
        make_silver_event("e2", at(2), page="drop"),
    ]
    for _ in range(2):
        table.upsert(
            make_df(spark, changes), ["event_id"], drop=col("page").eqNullSafe("drop")
        )
        assert_same_rows(
            table.read().select("event_id", "value"),
            [("e1", 5.0), ("e3", None), ("e9", None)],
        )


def test_overwrite_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), RANDOM_DATA_FIELDS, target_file_mb=0.5)
    table.overwrite(
        make_incompressible_df(spark, 80_000, 1).union(
            make_incompressible_df(spark, 50, 2)
        )
    )
    large_stats, small_stats = sorted(
        compaction.compute_file_statistics(table).collect()
    )
    assert small_stats.file_count == 1
    assert large_stats.file_count > 3 and large_stats.largest_bytes < 1.5 * MEGABYTE


def test_compaction_merges_small_files_and_splits_large_ones(spark, tmp_path):
    table = Table(spark, str(tmp_path), RANDOM_DATA_FIELDS)
    duplicates_df = (
        make_incompressible_df(spark, 1, 3)
        .coalesce(1)
        .withColumn("copy", explode(sequence(lit(1), lit(9))))
        .drop("copy")
    )
    df = (
        make_incompressible_df(spark, 60_000, 1)
        .coalesce(1)
        .union(make_incompressible_df(spark, 20_000, 2))
        .union(duplicates_df)
    )
    table.write_as_is(df, "append")
    already_compact_files = {
        name for name in list_data_files(table.path) if "03-03" in name
    }

    assert compaction.compact(table, target_file_mb=0.5) == 2
    for stats in compaction.compute_file_statistics(table).collect():
        assert stats.largest_bytes <= MEGABYTE
        assert stats.file_count <= -(-stats.total_bytes // (MEGABYTE // 4))
    assert already_compact_files <= list_data_files(table.path)
    assert bag(table.read()) == bag(df)
    assert compaction.compact(table, target_file_mb=0.5) == 0


def test_marker_file_is_never_overwritten(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/marker", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/marker", "second")
    assert files.read_text(spark, f"{tmp_path}/marker") == "first"


def test_only_one_concurrent_writer_creates_marker_file(spark, tmp_path, monkeypatch):
    barrier = Barrier(8, timeout=60)
    original_claim = files._claim

    def claim_after_barrier(*args) -> bool:
        barrier.wait()
        return original_claim(*args)

    monkeypatch.setattr(files, "_claim", claim_after_barrier)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(files.publish_text, spark, f"{tmp_path}/marker", str(writer_id))
            for writer_id in range(8)
        ]
    (winner_id,) = (
        writer_id for writer_id, future in enumerate(futures) if not future.exception()
    )
    assert files.read_text(spark, f"{tmp_path}/marker") == str(winner_id)
    assert [path.name for path in tmp_path.iterdir()] == ["marker"]


def test_staging_uses_shared_dir_and_cleans_up(spark):
    with runtime.staging_folder(spark, "test") as staging_dir:
        assert staging_dir.startswith(runtime.get_shared_dir(spark))
        assert (
            runtime.staged(
                make_df(spark, [make_silver_event("a", at(1))]), f"{staging_dir}/a"
            ).count()
            == 1
        )
    assert not files.exists(spark, staging_dir)
    assert files.exists(spark, runtime.get_shared_dir(spark))
