"""Partial aggregates of the daily metrics, computed per batch. Gold metrics are their sum across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from tierline.operators.layers import (
    COUNT_COLUMNS,
    merge_metrics,
    compute_daily_metrics,
)
from tierline.schema import ENDPOINT_COLUMN, GOLD_FIELDS

BATCH_KEYS = ("dt", ENDPOINT_COLUMN)
PARTIAL_METRIC_KEYS = ("event_date", *BATCH_KEYS)
PARTIAL_METRIC_FIELDS = {**GOLD_FIELDS, "dt": "date", ENDPOINT_COLUMN: "string"}


def compute_partial_metrics(silver_df: DataFrame) -> DataFrame:
    """Aggregate standardised events into daily metrics per batch. The endpoint column is optional."""
    events_df = (
        silver_df
        if ENDPOINT_COLUMN in silver_df.columns
        else silver_df.withColumn(ENDPOINT_COLUMN, lit(None).cast("string"))
    )
    return compute_daily_metrics(events_df, by=BATCH_KEYS).select(
        *PARTIAL_METRIC_FIELDS
    )


def to_unattributed_partials(metrics_df: DataFrame) -> DataFrame:
    """Convert metrics to partial aggregates with null batch keys, like those for rows without a `dt`."""
    null_batch_keys = {
        key: lit(None).cast(PARTIAL_METRIC_FIELDS[key]) for key in BATCH_KEYS
    }
    return metrics_df.withColumns(null_batch_keys).select(*PARTIAL_METRIC_FIELDS)


def compute_excess_metrics(partials_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Subtract `baseline_df` from `partials_df` per group and batch, keeping rows with a positive event count."""
    negated_df = baseline_df.withColumns(
        {name: -col(name) for name in (*COUNT_COLUMNS, "revenue")}
    )
    excess_df = merge_metrics(
        partials_df.unionByName(negated_df), by=BATCH_KEYS
    ).filter(col("events") > 0)
    clamped_counts = {
        name: least(greatest(name, lit(0)), "events") for name in COUNT_COLUMNS
    }
    revenue = when(col("purchases") > 0, col("revenue"))
    return excess_df.withColumns({**clamped_counts, "revenue": revenue}).select(
        *PARTIAL_METRIC_FIELDS
    )


def find_gold_mismatches(
    partials_df: DataFrame,
    gold_df: DataFrame,
    columns: Sequence[str] = tuple(GOLD_FIELDS),
) -> DataFrame:
    """Reconcile the summed partial aggregates with gold and return mismatched groups from either side."""
    match_counts_df = (
        merge_metrics(partials_df).unionByName(gold_df).groupBy(*columns).count()
    )
    return match_counts_df.filter(col("count") != 2).drop("count")
