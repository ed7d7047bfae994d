"""Medallion layer transformations: raw to bronze, bronze to silver, and silver to gold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, upper, when

from tierline.functions.events import purchase_flag
from tierline.functions.money import sum_money
from tierline.functions.times import parse_timestamp, utc_date
from tierline.schema import GOLD_KEYS, TIME_FIELDS

COUNT_COLUMNS = ("events", "rows_with_user_id", "purchases")


def parse_times(events: DataFrame) -> DataFrame:
    """Parse `event_ts` and `ingest_ts` as timestamps. Invalid values and missing columns become null."""
    dtypes = dict(events.dtypes)
    null_timestamp = lit(None).cast("timestamp")
    return events.withColumns(
        {
            name: (
                parse_timestamp(col(name), dtypes[name])
                if name in dtypes
                else null_timestamp
            )
            for name in TIME_FIELDS
        }
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Set `event_date` to the UTC date of `event_ts`, overwriting any existing value."""
    return events.withColumn("event_date", utc_date("event_ts"))


def to_bronze(raw: DataFrame) -> DataFrame:
    """Parse timestamps and derive `event_date`. No rows are dropped, and all other columns pass through."""
    return with_event_date(parse_times(raw))


def normalized_dimensions() -> dict[str, Column]:
    """Return case-normalised dimension columns. Whitespace is not trimmed, so padded values remain detectable."""
    return {
        "event_type": lower("event_type"),
        "country": upper("country"),
        "platform": lower("platform"),
    }


def mask_non_purchase_value(events: DataFrame) -> DataFrame:
    """Set `value` to null for non-purchase events, matching the event type case-insensitively."""
    return events.withColumn(
        "value", when(normalized_dimensions()["event_type"] == "purchase", col("value"))
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Standardise events. The transformation is idempotent and drops no rows."""
    return mask_non_purchase_value(bronze).withColumns(normalized_dimensions())


def compute_daily_metrics(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate metrics by UTC date, country, platform and any additional columns in `by`.

    `rows_with_user_id` counts rows, not distinct users. `revenue` is null, not 0, for a group
    whose values are all null.
    """
    return (
        with_event_date(silver)
        .groupBy(*GOLD_KEYS, *by)
        .agg(
            count("*").alias("events"),
            count("user_id").alias("rows_with_user_id"),
            F.sum(purchase_flag()).alias("purchases"),
            sum_money("value").alias("revenue"),
        )
    )


def merge_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge daily metrics from separate batches, as if their events had been aggregated together."""
    counts = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    keys = dict.fromkeys([*GOLD_KEYS, *by])
    return metrics.groupBy(*keys).agg(*counts, sum_money("revenue").alias("revenue"))
