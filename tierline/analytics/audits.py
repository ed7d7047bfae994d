"""Audits of raw events: data quality check results and the data that quality gates block from gold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    median,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
)

from tierline.functions.events import any_of, outside, purchase_revenue
from tierline.functions.money import sum_money
from tierline.functions.times import parse_iso_timestamp
from tierline.operators import quality
from tierline.operators.frames import (
    get_date_bounds,
    collect_distinct_dates,
    explode_date_range,
    date_filter,
    create_single_row_df,
)
from tierline.operators.layers import normalized_dimensions, to_bronze, to_silver
from tierline.schema import COUNTRIES, EVENT_TYPES

# Columns that must match for two deliveries of an event to count as exact duplicates.
CONTENT_COLUMNS = ("user_id", "event_type", "event_ts", "country", "platform", "value")

BASELINE_DAYS = 7


def check_report(raw: DataFrame) -> DataFrame:
    """Evaluate every layer's checks over all rows in a single scan, without enforcing quality gates."""
    return quality.build_check_report(
        to_silver(to_bronze(raw)), quality.ALL_CHECKS
    ).drop("row_count")


def check_history(raw: DataFrame) -> DataFrame:
    """Evaluate all checks per batch, including each check's latest failure date as of that batch."""
    report = quality.build_check_report(
        to_silver(to_bronze(raw)), quality.ALL_CHECKS, by=["dt"]
    )
    check_window = Window.partitionBy("check_name").orderBy("dt")
    return report.select(
        "dt",
        "check_name",
        "passed",
        "failed_rows",
        col("row_count").alias("batch_rows"),
        F.max(when(~col("passed"), col("dt")))
        .over(check_window)
        .alias("last_failed_dt"),
    )


def layer_reconciliation(raw: DataFrame) -> DataFrame:
    """Count the rows that reach each layer per event date, and sum the revenue blocked from gold."""
    events = to_silver(to_bronze(raw))
    failed_check_names = transform(
        quality.filter_failed_checks("results"), lambda result: result["check_name"]
    )
    reaches_layer, required_check_names = {}, []
    for layer, checks in quality.CHECKS_BY_LAYER.items():
        required_check_names.extend(check.name for check in checks)
        reaches_layer[layer] = ~arrays_overlap(
            failed_check_names, lit(required_check_names)
        )
    batches = quality.evaluate_checks(
        events, quality.ALL_CHECKS, by=["dt"]
    ).withColumns(reaches_layer)

    def count_layer_rows(layer: str) -> Column:
        return F.sum(when(col(layer), col("rows")).otherwise(0))

    is_blocked = ~col("gold")
    return (
        events.groupBy("event_date", "dt")
        .agg(count("*").alias("rows"), purchase_revenue())
        .join(batches, "dt")
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("raw_rows"),
            count_layer_rows("bronze").alias("bronze_rows"),
            count_layer_rows("silver").alias("silver_rows"),
            count_layer_rows("gold").alias("gold_events"),
            count_if(is_blocked).alias("held_batches"),
            sum_money(when(is_blocked, col("revenue"))).alias("held_revenue"),
        )
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """List duplicated event IDs. A `variants` count above 1 means the duplicates have conflicting content."""
    batch_dates = col("dates")
    return (
        raw.filter(isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            collect_set("dt").alias("dates"),
            count_distinct(struct(*CONTENT_COLUMNS)).alias("variants"),
        )
        .filter(col("copies") > 1)
        .select(
            "event_id",
            "copies",
            size(batch_dates).cast("long").alias("batches"),
            array_min(batch_dates).alias("first_dt"),
            array_max(batch_dates).alias("last_dt"),
            "variants",
            (col("copies") > size(batch_dates)).alias("fails_daily_gate"),
        )
    )


def unexpected_values(raw: DataFrame) -> DataFrame:
    """List event types and countries that fail silver validation, with the trimmed value where it is valid."""
    allowed_by_column = {"event_type": EVENT_TYPES, "country": COUNTRIES}
    normalized = raw.select(
        "dt",
        "user_id",
        *(normalized_dimensions()[name].alias(name) for name in allowed_by_column)
    )
    unpivoted = normalized.unpivot(
        ["dt", "user_id"], list(allowed_by_column), "column_name", "bad_value"
    )

    def is_invalid(value: Column) -> Column:
        return any_of(
            (col("column_name") == name) & outside(value, allowed)
            for name, allowed in allowed_by_column.items()
        )

    trimmed = trim("bad_value")
    return (
        unpivoted.filter(is_invalid(col("bad_value")))
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("trimmed_value", when(~is_invalid(trimmed), trimmed))
    )


def batch_completeness(raw: DataFrame) -> DataFrame:
    """Compare each date's row count with the previous week's median, and flag dates with no batch."""
    date_spine = create_single_row_df(
        raw.sparkSession, dt=explode_date_range(*get_date_bounds(raw, "dt"))
    )
    day_offset = col("ahead")
    counts = (
        raw.groupBy("dt")
        .count()
        .withColumn("ahead", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy(date_add("dt", day_offset).alias("dt"))
        .agg(
            F.max(when(day_offset == 0, col("count"))).alias("row_count"),
            median(when(day_offset > 0, col("count"))).alias("baseline"),
        )
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "missing")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(counts, "dt", "left")
        .fillna({"row_count": 0})
        .withColumn("status", status)
    )


def lineage_audit(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Summarize each extraction run's output and flag runs superseded by a redelivery."""
    deliveries = original.withColumn("origin", lit("first")).unionByName(
        redelivered.withColumn("origin", lit("redelivery")), allowMissingColumns=True
    )
    is_superseded = (col("origin") == "first") & date_filter(
        "dt", collect_distinct_dates(redelivered, "dt")
    )
    return (
        to_bronze(deliveries)
        .withColumn("extracted", parse_iso_timestamp("_extract_ts"))
        .groupBy("origin", "dt", "_request_id", "_source")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
            F.min("extracted").alias("first_extract"),
            F.max("extracted").alias("last_extract"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
            size(collect_set("event_date")).cast("long").alias("event_dates"),
        )
        .withColumn("superseded", is_superseded)
    )


def redelivery_changes(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """List events that a redelivery added, removed or changed, or whose duplicate count differs."""
    superseded = original.filter(
        date_filter("dt", collect_distinct_dates(redelivered, "dt"))
    )
    columns = ("dt", "event_id", *CONTENT_COLUMNS)
    deliveries = superseded.select(*columns, lit(False).alias("again")).unionByName(
        redelivered.select(*columns, lit(True).alias("again"))
    )
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    change_type = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .when(col("content_differs"), "changed")
        .when(rows_before != rows_after, "recounted")
    )
    return (
        deliveries.filter(isnotnull("event_id"))
        .groupBy(*columns)
        .agg(
            count_if(~col("again")).alias("rows_before"),
            count_if("again").alias("rows_after"),
        )
        .groupBy("dt", "event_id")
        .agg(
            bool_or((rows_before == 0) | (rows_after == 0)).alias("content_differs"),
            F.sum(rows_before).alias("rows_before"),
            F.sum(rows_after).alias("rows_after"),
        )
        .select(
            "dt", "event_id", change_type.alias("change"), "rows_before", "rows_after"
        )
        .filter(isnotnull("change"))
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Compute the distribution of arrival lag in days per platform. Lag is negative if a clock runs ahead."""
    events = to_silver(to_bronze(raw)).filter(isnotnull("event_ts"))
    platform_window = Window.partitionBy("platform")
    cumulative_share = F.sum("events").over(
        platform_window.orderBy("days_late")
    ) / F.sum("events").over(platform_window)
    return (
        events.groupBy("platform", datediff("dt", "event_date").alias("days_late"))
        .agg(
            count("*").alias("events"),
            size(collect_set("dt")).cast("long").alias("batches"),
            purchase_revenue(),
        )
        .withColumn("cumulative_share", cumulative_share)
    )
