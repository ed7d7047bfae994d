"""Data profiling and drift detection for raw batches, to catch issues that row-level checks miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ln,
    struct,
    trim,
    when,
)

from tierline.functions import json_text
from tierline.functions.reuse import evaluate_once
from tierline.operators.frames import join_null_safe
from tierline.operators.layers import normalized_dimensions
from tierline.runtime import checkpoint_to_shared_dir

TEXT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "event_ts",
    "ingest_ts",
    "country",
    "platform",
    "page",
    "search_text",
)

# Population stability index (PSI) settings: the floor on a value's share and the conventional alert threshold.
MIN_SHARE = 0.0001
DRIFT_THRESHOLD = 0.1


def column_profile(raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Profile text columns per batch: null, blank and distinct counts, max length and most frequent value."""
    text, value_count = col("text"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, value_count).otherwise(0))

    most_frequent = F.min(
        when(text.isNotNull(), struct((-value_count).alias("rank"), text))
    )
    return (
        raw.unpivot("dt", list(columns), "column_name", "text")
        .groupBy("dt", "column_name", "text")
        .count()
        .groupBy("dt", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            count_rows_where(text.isNull()).alias("null_count"),
            count_rows_where(trim(text) == "").alias("blank_count"),
            count(text).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def dimension_drift(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Measure drift in each batch's event type, country and platform distributions against `history`.

    The population stability index (PSI) sums over values present on either side. Start from the PSI
    of a batch containing none of the historical values, then correct for the values the batch does
    contain. This avoids cross joining batches with all historical values.
    """
    min_share = lit(MIN_SHARE)
    baseline_shares = _compute_shares(history, []).withColumnRenamed(
        "share", "known_share"
    )
    unmatched_psi = baseline_shares.groupBy("dimension").agg(
        F.sum(_psi_term(min_share, col("known_share"))).alias("unmatched")
    )
    expected_share = coalesce("known_share", min_share)
    correction = _psi_term(col("share"), expected_share) - _psi_term(
        min_share, expected_share
    )
    psi = greatest(col("unmatched") + col("correction"), lit(0.0))
    return (
        join_null_safe(
            _compute_shares(raw, ["dt"]),
            baseline_shares,
            ["dimension", "label"],
            "left",
        )
        .groupBy("dt", "dimension")
        .agg(
            F.sum(correction).alias("correction"),
            count_if(isnull("known_share")).alias("new_values"),
        )
        .join(unmatched_psi, "dimension")
        .select(
            "dt",
            "dimension",
            psi.alias("psi"),
            "new_values",
            (psi > DRIFT_THRESHOLD).alias("drifted"),
        )
    )


def _compute_shares(events: DataFrame, group_keys: list[str]) -> DataFrame:
    dimensions = normalized_dimensions()
    unpivoted = events.withColumns(dimensions).unpivot(
        group_keys, list(dimensions), "dimension", "label"
    )
    counts = unpivoted.groupBy(*group_keys, "dimension", "label").count()
    totals = counts.groupBy(*group_keys, "dimension").agg(F.sum("count").alias("total"))
    share = greatest(col("count") / col("total"), lit(MIN_SHARE))
    return counts.join(totals, [*group_keys, "dimension"]).select(
        *group_keys, "dimension", "label", share.alias("share")
    )


def _psi_term(actual_share: Column, expected_share: Column) -> Column:
    return (actual_share - expected_share) * ln(actual_share / expected_share)


def schema_drift(lines: DataFrame) -> DataFrame:
    """List each batch's top-level fields and their JSON types, flagging new field-type pairs and mixed types."""
    # There are few distinct JSON shapes, so count lines by shape and parse only one sample of each.
    line = col("line")
    shapes = checkpoint_to_shared_dir(
        lines.groupBy("dt", json_text.shape(line))
        .agg(count("*").alias("count"), F.min(line).alias("line"))
        .select(
            "dt",
            "count",
            evaluate_once(json_text.infer_field_types(line)).alias("fields"),
        )
        .filter(isnotnull("fields"))
    )
    totals = shapes.groupBy("dt").agg(F.sum("count").alias("object_lines"))
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("dt", "field")
    )
    first_seen_date = F.min("dt").over(Window.partitionBy("field", "json_type"))
    return (
        shapes.select("dt", "count", inline("fields"))
        .groupBy("dt", "field", "json_type")
        .agg(F.sum("count").alias("line_count"))
        .join(totals, "dt")
        .select(
            "dt",
            "field",
            "json_type",
            "line_count",
            (col("line_count") / col("object_lines")).alias("share"),
            (col("dt") == first_seen_date).alias("is_new"),
            (non_null_type_count > 1).alias("is_mixed"),
        )
    )
