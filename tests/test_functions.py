import math
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, bag
from tierline.functions.money import round_to_cents, sum_money
from tierline.functions.times import (
    normalize_iso_dates,
    parse_iso_timestamp,
    shift_date,
    utc_date_string,
    utc_week,
)
from tierline.operators.layers import parse_times

VALID_TIMESTAMPS = {
    "2025-03-01T08:00:00Z": datetime(2025, 3, 1, 8),
    "2025-03-01 08:00:00": datetime(2025, 3, 1, 8),
    "  2025-03-01  ": datetime(2025, 3, 1),
    "2025-03-02T02:00:00+05:30": datetime(2025, 3, 1, 20, 30),
    "2025-03-01T23:30:00-05:00": datetime(2025, 3, 2, 4, 30),
    "2025-03-01T08:00:00.123456789Z": datetime(2025, 3, 1, 8, 0, 0, 123456),
    "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
}
INVALID_TIMESTAMPS = [
    "",
    "2025",
    "2025-03",
    "2025-3-1",
    "10:00:00",
    "2025-02-29",
    "0000-00-00 00:00:00",
    "2025-03-01T08:00",
    "2025-03-01T24:00:00",
    "2025-03-01Z",
    "2025-03-01T08:00:00 UTC",
    "2025-03-01T08:00:00Z\n",
    "1741000000",
    "epoch",
    None,
]


def test_parses_only_iso_timestamps(spark):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}
    input_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert_same_rows(
        input_df.select("text", parse_iso_timestamp("text")), list(expected.items())
    )


def test_parses_numbers_as_epoch_seconds_and_fills_missing_column_with_null(spark):
    events_df = spark.createDataFrame(
        pa.table({"event_ts": [86_400.25, -1.0, 1.7e12, math.nan]})
    )
    expected_timestamps = [
        datetime(1970, 1, 2, 0, 0, 0, 250000),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
        None,
    ]
    assert_same_rows(parse_times(events_df), [(ts, None) for ts in expected_timestamps])


def test_days_and_weeks_use_utc_before_and_after_epoch(spark):
    iso_strings = [
        "1969-12-31T23:59:59.999999Z",
        "2025-03-02T23:59:59.999999Z",
        "2025-03-03T00:00:00Z",
    ]
    timestamps_df = spark.createDataFrame(pa.table({"text": iso_strings})).select(
        parse_iso_timestamp("text").alias("ts")
    )
    expected = [
        ("1969-12-31", "1969-12-29"),
        ("2025-03-02", "2025-02-24"),
        ("2025-03-03", "2025-03-03"),
    ]
    assert_same_rows(
        timestamps_df.select(utc_date_string("ts"), utc_week("ts").cast("string")),
        expected,
    )


def test_normalizes_and_validates_process_dates():
    assert normalize_iso_dates(
        ["2025-03-02", datetime(2025, 3, 1).date(), "2025-03-02"]
    ) == ["2025-03-01", "2025-03-02"]
    assert shift_date("0001-01-01", -1) == "0001-01-01"
    with pytest.raises(ValueError):
        normalize_iso_dates("2025-03-01/../..")


def test_money_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    cents = [rng.randrange(-(10**7), 10**7) for _ in range(5_000)]
    amounts_df = spark.createDataFrame(
        pa.table({"value": [amount / 100 for amount in cents]})
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(sum_money("value")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {float(Decimal(sum(cents)) / 100)}


def test_sum_money_handles_large_null_and_infinite_amounts(spark):
    amounts_df = spark.createDataFrame(
        pa.table({"group": [1, 1, 2, 3], "value": [1e30, 1e30, None, math.inf]})
    )
    assert_same_rows(
        amounts_df.groupBy("group").agg(sum_money("value")),
        [(1, 2e30), (2, None), (3, math.inf)],
    )


def test_rounds_half_cents_away_from_zero(spark):
    amounts_df = spark.createDataFrame(
        pa.table({"value": [1.005, -1.005, 2.675, 0.004999]})
    )
    assert bag(amounts_df.select(round_to_cents(col("value")))) == [
        (-1.01,),
        (0.0,),
        (1.01,),
        (2.68,),
    ]


def test_amounts_near_max_double_do_not_overflow(spark):
    amounts_df = spark.createDataFrame(pa.table({"value": [1e303, 1e308]}))
    assert_same_rows(
        amounts_df.agg(sum_money("value"), F.max(round_to_cents("value"))),
        [(1.00001e308, 1e308)],
    )
