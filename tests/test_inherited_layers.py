"""Tests for externally written layers that have per-batch inferred schemas or no batch date column."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofmonth, isnotnull
from pyspark.sql.types import DataType

from tests.builders import at, ids, make_api_item, march_date, make_raw_df
from tests.compare import bag
from tierline.operators.widening import common_type
from tierline.plans import layers
from tierline.runtime import settings
from tierline.sources import positions
from tierline.sources.raw import DataFrameRawSource


def write_inferred_schema_file(
    path: str, day: int, *events: dict, name: str = "part-0"
) -> None:
    """Write one Parquet file with a schema inferred from its events and no `dt` column."""
    partition_dir = Path(path, f"event_date={march_date(day)}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    defaults = {
        **make_api_item(None),
        "event_type": "purchase",
        "event_ts": at(day, hours=23),
    }
    pq.write_table(
        pa.Table.from_pylist([defaults | event for event in events]),
        partition_dir / f"{name}.parquet",
    )


@pytest.mark.parametrize(
    ("left", "right", "common"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(38,0)", "decimal(5,2)", "double"),
        ("double", "string", "string"),
        ("boolean", "bigint", "string"),
        ("date", "timestamp_ntz", "timestamp"),
        ("void", "array<int>", "array<int>"),
        ("string", "variant", "variant"),
        ("struct<a:int>", "array<int>", "string"),
        ("map<string,int>", "map<string,float>", "map<string,double>"),
        (
            "array<struct<a:int,b:int>>",
            "array<struct<c:date,A:double>>",
            "array<struct<a:double,b:int,c:date>>",
        ),
    ],
)
def test_widens_to_common_type(spark, left, right, common):
    assert (
        common_type(DataType.fromDDL(left), DataType.fromDDL(right)).simpleString()
        == common
    )


def test_corrupt_file_raises_instead_of_being_treated_as_schema_mismatch(lake):
    write_inferred_schema_file(lake.silver_path, 1, {"event_id": "a", "value": 1})
    write_inferred_schema_file(lake.silver_path, 2, {"event_id": "b", "value": 0.5})
    Path(lake.silver_path, "event_date=2025-03-02", "part-1.parquet").write_text(
        "made up, and not Parquet"
    )
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        layers.gold_job(lake)


@pytest.mark.parametrize("broadcast_blocks", [100, 0], ids=["broadcast", "shuffled"])
def test_removes_only_superseded_rows_from_large_files_with_mixed_schemas(
    spark, lake, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(positions, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    value_by_file = {(1, "a"): 1, (1, "b"): 0.5, (2, "a"): "1"}
    for (day, name), value in value_by_file.items():
        write_inferred_schema_file(
            lake.bronze_path,
            day,
            *(
                {"event_id": f"{name}{row_index}", "value": value}
                for row_index in range(2_100)
            ),
            name=name,
        )
    redelivered_keys = [
        (1, f"a{row_index}") for row_index in (0, 63, 64, 1_023, 1_024, 2_099)
    ] + [(1, "b1"), (2, "a65")]
    batch_df = make_raw_df(
        spark, {3: [make_api_item(event_id, day) for day, event_id in redelivered_keys]}
    )
    layers.bronze_job(DataFrameRawSource(batch_df), lake)

    event_keys = [
        (day, f"{name}{row_index}")
        for day, name in value_by_file
        for row_index in range(2_100)
    ]
    result_df = lake.bronze.read().select(
        dayofmonth("event_date"), "event_id", isnotnull("dt")
    )
    assert sorted(result_df.collect()) == sorted(
        (*key, key in redelivered_keys) for key in event_keys
    )
    assert not set(positions.POSITION_FIELDS).intersection(lake.bronze.read().columns)
