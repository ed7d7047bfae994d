"""Tests for the layer jobs and the pipeline runs that chain them."""

from pathlib import Path

import pytest

from tests.builders import (
    at,
    count_events_by_day,
    list_data_files,
    make_df,
    make_api_item,
    march_date,
    make_silver_event,
    write_batch,
)
from tests.compare import bag
from tierline.operators.quality import DataQualityError
from tierline.plans import layers
from tierline.sources.tables import Table

FIRST_BATCH = [
    make_api_item(
        "e1", event_type="Page_View", country="us", platform="Web", value=9.99
    ),
    make_api_item("e2", event_type="PURCHASE", ingest_ts="garbage", value=20.25),
    make_api_item("e3", event_type="purchase", country="Us", platform="WEB", value=5),
    make_api_item(
        "e4",
        event_type="search",
        event_ts="2025-03-01 10:00:00",
        country="ca",
        platform="iOS",
        value=None,
    ),
    make_api_item(
        "e5",
        event_type="purchase",
        event_ts="2025-03-02T02:00:00+05:30",
        country="in",
        platform="Android",
    ),
    make_api_item(
        "e6", event_ts="2025-03-01T23:30:00-05:00", device={"tags": ["a", "b"]}
    ),
]
SECOND_BATCH = [
    make_api_item(
        "e7", event_type="add_to_cart", event_ts="2025-03-02T00:00:00Z", value=3.5
    ),
    make_api_item(
        "e8", 2, event_type="purchase", country="gb", platform="ios", value=-4.5
    ),
    make_api_item(
        "e9", event_type="purchase", event_ts="2025-03-01T23:59:59Z", value=10
    ),
]
EXPECTED_GOLD_ROWS = [
    (march_date(1), "CA", "ios", 1, 1, 0, None),
    (march_date(1), "IN", "android", 1, 1, 1, None),
    (march_date(1), "US", "web", 4, 4, 3, 35.25),
    (march_date(2), "GB", "ios", 1, 1, 1, -4.5),
    (march_date(2), "US", "web", 2, 2, 0, None),
]


@pytest.fixture
def two_batches(zone):
    write_batch(zone, 1, FIRST_BATCH)
    write_batch(zone, 2, SECOND_BATCH)
    return zone


def list_files_by_layer(lake) -> list[set[str]]:
    return [
        list_data_files(table.path) for table in (lake.bronze, lake.silver, lake.gold)
    ]


def test_silver_reads_and_overwrites_only_requested_partitions(spark, lake):
    events = [
        make_silver_event("a", at(1), country="us"),
        make_silver_event("b", at(2), country="xx"),
    ]
    lake.bronze.overwrite(make_df(spark, events))
    with pytest.raises(DataQualityError):
        layers.silver_job(lake)
    corrupt_file = Path(
        lake.bronze_path, "event_date=2025-03-03", "dt=2025-03-03", "part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made up, and not Parquet")

    result = layers.silver_job(lake, [march_date(1), march_date(2)])
    assert bag(lake.silver.read().select("event_id", "country")) == [("a", "US")]
    assert bag(result.verdicts.select("event_date", "passed")) == [
        (march_date(1), True),
        (march_date(2), False),
    ]


def test_gold_counts_events_in_wrong_partition_and_keeps_output_when_checks_fail(
    spark, lake
):
    events = [
        make_silver_event("a", at(2), event_date=march_date(1)),
        make_silver_event("b", at(2)),
        make_silver_event("c", at(3)),
    ]
    lake.silver.overwrite(make_df(spark, events))
    assert layers.gold_job(lake, [march_date(2), march_date(3)]).rows == 2
    assert count_events_by_day(lake) == {2: 2, 3: 1}

    lake.silver.overwrite(
        make_df(
            spark,
            [make_silver_event(event_id, at(3), platform=None) for event_id in "def"],
        )
    )
    with pytest.raises(DataQualityError, match="gold_not_null: failed_rows=1 "):
        layers.gold_job(lake, march_date(3)).raise_if_failed()
    assert count_events_by_day(lake) == {2: 2, 3: 1}
