"""Approximate aggregations using bounded-size sketches, for metrics that are expensive to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    trunc,
    when,
    xxhash64,
)

from tierline.functions.times import seconds_between, utc_date, utc_month
from tierline.operators.layers import normalized_dimensions, parse_times
from tierline.runtime import checkpoint_to_shared_dir

# A HyperLogLog sketch with 2^15 buckets takes at most 32 KB and has a relative error of about 0.6%.
SKETCH_BUCKET_BITS = 15

PLATFORMS_PER_GROUP = 128

# Quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 2_000


def _build_user_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_BUCKET_BITS)


def daily_user_summaries(silver_df: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of users for each date and country."""
    grouped = silver_df.groupBy(utc_date("event_ts").alias("event_date"), "country")
    return grouped.agg(count("*").alias("events"), _build_user_sketch().alias("users"))


def estimate_active_users(summaries_df: DataFrame) -> DataFrame:
    """Roll up daily summaries into daily, weekly and monthly active users, per country and in total."""
    event_date = col("event_date")
    period_starts = {
        "day": event_date,
        "week": trunc(event_date, "week"),
        "month": trunc(event_date, "month"),
    }
    period_cols = ["grain", "period_start"]
    level = when(grouping("country") == 0, "country").otherwise("total")
    return (
        summaries_df.withColumns(period_starts)
        .unpivot(["country", "events", "users"], list(period_starts), *period_cols)
        .groupingSets([[*period_cols, "country"], period_cols], *period_cols, "country")
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        )
        .select(*period_cols, "level", "country", "events", "users")
    )


def audience_overlap(silver_df: DataFrame) -> DataFrame:
    """Estimate the monthly user overlap for each pair of platforms.

    The self-join runs on one sketch per month and platform rather than on users, and each joined
    row is an output row. Platform is free text with unbounded cardinality, so each month's platforms
    are hashed into buckets, and each pair of buckets gets its own join key to spread the work.
    """
    audiences_df = checkpoint_to_shared_dir(
        silver_df.filter(isnotnull("platform"))
        .groupBy(utc_month("event_ts").alias("month_start"), "platform")
        .agg(_build_user_sketch().alias("sketch"))
        .withColumn("users", hll_sketch_estimate("sketch"))
    )
    num_buckets_df = audiences_df.groupBy("month_start").agg(
        ceil(count("*") / PLATFORMS_PER_GROUP).alias("groups")
    )
    bucketed_df = audiences_df.join(num_buckets_df, "month_start").select(
        *audiences_df.columns,
        pmod(xxhash64("platform"), "groups"),
        explode(sequence(lit(0), col("groups") - 1)),
    )
    left_df, right_df = (
        bucketed_df.toDF(
            "month_start",
            f"platform_{x}",
            f"sketch_{x}",
            f"users_{x}",
            f"group_{x}",
            f"group_{y}",
        )
        for x, y in ("ab", "ba")
    )
    total = col("users_a") + col("users_b")
    union_estimate = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    clamped_union = least(greatest(union_estimate, "users_a", "users_b"), total)
    return (
        left_df.join(right_df, ["month_start", "group_a", "group_b"])
        .filter(col("platform_a") < col("platform_b"))
        .select(
            "month_start",
            "platform_a",
            "platform_b",
            "users_a",
            "users_b",
            clamped_union.alias("users_either"),
        )
        .withColumn("users_both", total - col("users_either"))
    )


def ingest_lag(raw_df: DataFrame) -> DataFrame:
    """Estimate percentiles of ingestion lag, in seconds, for each batch and platform."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    lag_quantiles = percentile_approx(
        "lag", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        parse_times(raw_df)
        .withColumn("lag", seconds_between("event_ts", "ingest_ts"))
        .groupBy("dt", normalized_dimensions()["platform"].alias("platform"))
        .agg(
            count("lag").alias("events"),
            F.max("lag").alias("max_lag"),
            *(
                lag_quantiles[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
        .filter(col("events") > 0)
    )


def heavy_hitters(
    raw_df: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the users, devices, pages and products that account for at least `share` of the rows.

    The count error is less than `error` times the total, and items just below the threshold may be included.
    Each task keeps a fixed-size frequent-items sketch, and only these sketches are shuffled.
    """
    dimensions = {
        "user_id": col("user_id"),
        "device_id": col("device.id"),
        "page": col("page"),
        "product_id": col("product_id").cast("string"),
    }
    min_share = share - error / 2
    top_k = lit(int(1 / (share - error)) + 1)
    max_tracked = lit(int(8 / error))
    return (
        raw_df.select(*(value.alias(name) for name, value in dimensions.items()))
        .unpivot([], list(dimensions), "dimension", "item")
        .dropna()
        .groupBy("dimension")
        .agg(
            call_function("approx_top_k", "item", top_k, max_tracked).alias("top"),
            count("*").alias("total"),
        )
        .select("dimension", inline("top").alias("item", "estimate"), "total")
        .filter(col("estimate") >= col("total") * min_share)
    )
