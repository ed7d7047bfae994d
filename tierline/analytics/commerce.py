"""Purchase analytics: funnels, attribution, revenue, RFM scoring and market basket analysis."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tierline.functions.events import is_event_type
from tierline.functions.money import round_to_cents, sum_money
from tierline.functions.times import seconds_between, utc_date, utc_month, utc_week
from tierline.operators.frames import get_date_bounds
from tierline.operators.pairs import count_recurring_pairs
from tierline.operators.ranks import (
    compute_distribution,
    exact_quantiles,
    quantile,
    top_k_per_group,
)
from tierline.operators.timeline import asof_join
from tierline.runtime import checkpoint_to_shared_dir

DAY = timedelta(hours=24)
SCORE_LEVELS = 5


def _filter_product_events(silver: DataFrame, event_type: str) -> DataFrame:
    return silver.filter(is_event_type(event_type) & isnotnull("product_id"))


def _sum_spend_cents() -> Column:
    """Sum `value` and round to cents, so that floating-point error doesn't affect rankings."""
    return round_to_cents(coalesce(sum_money("value"), lit(0.0)))


def value_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles and summary statistics of finite purchase values per month and country."""
    value, frequency = col("value"), col("copies")
    purchases = silver.filter(is_event_type("purchase") & (F.abs(value) < math.inf))
    group_keys = ["month_start", "country"]
    return (
        compute_distribution(
            purchases.withColumn("month_start", utc_month("event_ts")),
            group_keys,
            "value",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("purchases"),
            F.sum(when(value < 0, frequency).otherwise(0)).alias("refunds"),
            F.min(value).alias("min_value"),
            *(
                quantile("value", percent / 100).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max(value).alias("max_value"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
        )
    )


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products per week and country by revenue, net of refunds."""
    group_keys = ["week_start", "country"]
    products = (
        _filter_product_events(silver, "purchase")
        .groupBy(utc_week("event_ts").alias("week_start"), "country", "product_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            _sum_spend_cents().alias("revenue"),
        )
    )
    ranked = top_k_per_group(
        products, group_keys, [desc("revenue"), asc("product_id")], k
    )
    return ranked.select(
        *group_keys, "place", "product_id", "purchases", "buyers", "revenue"
    )


def purchase_funnel(silver: DataFrame) -> DataFrame:
    """Compute the view-to-cart-to-purchase funnel within 24 hours of each user's first page view of the day."""
    first_views = checkpoint_to_shared_dir(
        silver.filter(is_event_type("page_view"))
        .groupBy("user_id", utc_date("event_ts").alias("event_date"))
        .agg(F.min("event_ts").alias("started"))
        .withColumn("reached", col("started"))
    )
    carts = _advance_funnels(first_views, silver.filter(is_event_type("add_to_cart")))
    purchases = _advance_funnels(carts, silver.filter(is_event_type("purchase")))
    durations = purchases.withColumn("seconds", seconds_between("started", "reached"))
    report, *later_stage_counts = (
        funnels.groupBy("event_date").agg(count("*").alias(name))
        for name, funnels in (
            ("viewers", first_views),
            ("carted", carts),
            ("purchased", purchases),
        )
    )
    for counts in later_stage_counts:
        report = report.join(counts, "event_date", "left").fillna(0)
    medians = exact_quantiles(
        durations, ["event_date"], "seconds", {"median_seconds": 0.5}
    )
    conversion_rate = col("purchased") / col("viewers")
    return report.withColumn("conversion", conversion_rate).join(
        medians, "event_date", "left"
    )


def _advance_funnels(funnels: DataFrame, events: DataFrame) -> DataFrame:
    """Return the funnels that advance to the next stage, setting `reached` to the first qualifying event's time.

    An event can only match funnels started on the same or the previous day, so it joins at most two.
    """
    candidate_dates = array(utc_date("event_ts"), date_sub(utc_date("event_ts"), 1))
    in_conversion_window = (col("event_ts") > col("reached")) & (
        seconds_between("started", "event_ts") <= DAY.total_seconds()
    )
    # Group by a struct instead of the join keys so that Spark can still split skewed join partitions.
    funnel_key = struct("user_id", "event_date", "started").alias("funnel")
    return checkpoint_to_shared_dir(
        events.select(
            "user_id", "event_ts", explode(candidate_dates).alias("event_date")
        )
        .join(funnels, ["user_id", "event_date"])
        .filter(in_conversion_window)
        .groupBy(funnel_key)
        .agg(F.min("event_ts").alias("reached"))
        .select("funnel.*", "reached")
    )


def cart_abandonment(
    silver: DataFrame, conversion_window: timedelta = DAY
) -> DataFrame:
    """Count add-to-cart events per product, and those the user didn't purchase within `conversion_window`."""
    join_keys = ["user_id", "product_id"]
    carts = _filter_product_events(silver, "add_to_cart").select(
        *join_keys, "event_ts", "event_id"
    )
    purchases = _filter_product_events(silver, "purchase").select(
        *join_keys, "event_ts", "event_id"
    )
    is_abandoned = isnull("match")
    return (
        asof_join(carts, purchases, join_keys, conversion_window, forward=True)
        .groupBy("product_id")
        .agg(
            count("*").alias("carts"),
            count_if(is_abandoned).alias("abandoned"),
            (count_if(is_abandoned) / count("*")).alias("abandon_rate"),
            count_distinct(when(is_abandoned, col("user_id"))).alias(
                "abandoning_users"
            ),
        )
    )


def search_attribution(
    silver: DataFrame, lookback_window: timedelta = 7 * DAY
) -> DataFrame:
    """Attribute each purchase to the user's latest preceding search within `lookback_window`, if any."""
    columns = ["event_id", "dt", "user_id", "event_ts", "value"]
    purchases = silver.filter(is_event_type("purchase")).select(columns)
    searches = silver.filter(is_event_type("search")).select(
        "user_id", "event_ts", "event_id", "dt", "search_text"
    )
    return asof_join(purchases, searches, ["user_id"], lookback_window).select(
        *columns,
        col("match.event_id").alias("search_event_id"),
        "match.search_text",
        seconds_between("match.event_ts", "event_ts").alias("seconds_since"),
    )


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower."""
    _, last_batch_date = get_date_bounds(silver, "dt")
    buyers = checkpoint_to_shared_dir(
        silver.filter(is_event_type("purchase"))
        .groupBy("user_id")
        .agg(
            datediff(last_batch_date, utc_date(F.max("event_ts"))).alias(
                "recency_days"
            ),
            count("*").alias("frequency"),
            _sum_spend_cents().alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    buyer_metrics = buyers.withColumns(metrics).unpivot(
        buyers.columns, list(metrics), "measure", "merit"
    )
    score = (1 + expr(f"{SCORE_LEVELS} * below DIV total")).cast("int")
    score_lookup = compute_distribution(buyer_metrics, ["measure"], "merit").select(
        "measure", "merit", score.alias("level")
    )
    return (
        buyer_metrics.join(score_lookup, ["measure", "merit"])
        .groupBy(buyers.columns)
        .agg(
            *(
                F.max(when(col("measure") == name, col("level"))).alias(name)
                for name in metrics
            )
        )
    )


def frequently_bought_together(silver: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with confidence and lift.

    A basket is the set of products one user bought on one device in one UTC day.
    """
    basket_key = struct(
        "user_id",
        col("device.id").alias("device_id"),
        utc_date("event_ts").alias("day"),
    )
    basket_items = checkpoint_to_shared_dir(
        _filter_product_events(silver, "purchase")
        .select(basket_key.alias("basket"), col("product_id").alias("item"))
        .distinct()
    )
    item_counts = checkpoint_to_shared_dir(
        basket_items.groupBy("item").agg(count("*").alias("baskets"))
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    pairs = count_recurring_pairs(basket_items, item_counts).select(
        least("item", "other").alias("product_a"),
        greatest("item", "other").alias("product_b"),
        "baskets",
    )
    confidence = col("baskets") / col("baskets_a")
    return (
        pairs.join(item_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(item_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            *pairs.columns,
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("baskets_b")).alias("lift"),
        )
    )
