"""User behaviour analytics: sessions, event paths, searches, bursts and page transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    when,
)

from tierline.functions.events import is_event_type
from tierline.functions.times import utc_date
from tierline.operators import timeline
from tierline.operators.frames import join_totals
from tierline.operators.graphs import solve_fixed_point
from tierline.operators.ranks import top_k_per_group
from tierline.operators.timeline import SESSION_GAP
from tierline.runtime import checkpoint_to_shared_dir
from tierline.schema import EVENT_ORDER


def sessions(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after inactivity longer than `gap`."""
    ordered_page = struct(*EVENT_ORDER, "page")
    partial_sessions = timeline.build_partial_sessions(
        silver,
        gap,
        F.min(ordered_page).alias("entry"),
        F.max(ordered_page).alias("exit"),
    )
    page_aggs = (
        F.min("entry")["page"].alias("entry_page"),
        F.max("exit")["page"].alias("exit_page"),
    )
    return timeline.merge_partial_sessions(partial_sessions, gap, *page_aggs).select(
        "user_id",
        "session_no",
        "session_start",
        "session_end",
        "entry_page",
        "exit_page",
        "events",
        "purchases",
        "revenue",
    )


def event_paths(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count sequences of three consecutive event types within sessions. A null `step_3` means the session ended."""
    sequences = timeline.with_next_events(silver, ["event_type"], steps=2, gap=gap)
    prefix_window = Window.partitionBy("step_1", "step_2")
    return (
        sequences.filter(isnotnull("next_1"))
        .groupBy(
            col("event_type").alias("step_1"),
            col("next_1.event_type").alias("step_2"),
            col("next_2.event_type").alias("step_3"),
        )
        .agg(count("*").alias("occurrences"), count_distinct("user_id").alias("users"))
        .withColumn(
            "next_share", col("occurrences") / F.sum("occurrences").over(prefix_window)
        )
    )


def detect_bursts(
    silver: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    threshold: int = 30,
) -> DataFrame:
    """Find the days on which a user sent at least `threshold` events in a sliding window of `window_duration`."""
    trailing_count = col("load")
    peak = F.min(struct((-trailing_count).alias("rank"), "event_ts"))
    return (
        timeline.with_trailing_count(silver, window_duration)
        .groupBy("user_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.max(trailing_count).alias("peak_load"),
            peak["event_ts"].alias("peak_ts"),
            F.sum(when(trailing_count >= threshold, col("copies"))).alias("burst_rows"),
            F.sum("copies").alias("day_rows"),
        )
        .filter(col("peak_load") >= threshold)
    )


def top_search_terms(silver: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` search terms per country by distinct users, normalizing case and whitespace."""
    normalized_term = trim(regexp_replace(lower("search_text"), r"[ \t\n\r]+", " "))
    term_counts = (
        silver.filter(is_event_type("search"))
        .groupBy("country", normalized_term.alias("term"))
        .agg(count_distinct("user_id").alias("users"), count("*").alias("searches"))
        .filter(col("term") != "")
    )
    order_by = [desc("users"), desc("searches"), asc("term")]
    return top_k_per_group(term_counts, ["country"], order_by, k).select(
        "country", "place", "term", "users", "searches"
    )


def page_importance(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over user transitions between pages, excluding self-loops.

    Teleportation is uniform, so scores are proportional to the expected visits of random walks that
    start once from each page and stop at their first teleport. This avoids a global sum per iteration.
    """
    views = timeline.with_next_events(silver.filter(isnotnull("page")), ["page"])
    target = nullif(col("next_1.page"), col("page")).alias("target")
    transition_counts = checkpoint_to_shared_dir(views.groupBy("page", target).count())
    transitions = transition_counts.filter(isnotnull("target"))
    outbound_count = F.sum(when(isnotnull("target"), col("count")).otherwise(0))
    pages = transition_counts.groupBy("page").agg(outbound_count.alias("moves_out"))
    inbound_counts = transitions.groupBy(col("target").alias("page")).agg(
        F.sum("count").alias("moves_in")
    )
    edges = join_totals(transitions, pages, "page").select(
        col("page").alias("source"),
        "target",
        (damping * col("count") / col("moves_out")).alias("weight"),
    )
    nodes = pages.select(col("page").alias("node"), lit(1.0).alias("b"))
    expected_visits = solve_fixed_point(nodes, edges).withColumnRenamed("node", "page")
    score = col("x") / expected_visits.agg(F.sum("x")).scalar()
    return (
        pages.join(inbound_counts, "page", "left")
        .join(expected_visits, "page")
        .select(
            "page",
            coalesce("moves_in", lit(0)).alias("moves_in"),
            "moves_out",
            score.alias("score"),
        )
    )


def page_conversion(silver: DataFrame) -> DataFrame:
    """Estimate the probability that a visit to each page leads to a purchase, using a Markov chain model."""
    relevant_events = silver.withColumn("buys", is_event_type("purchase")).filter(
        col("buys") | isnotnull("page")
    )
    visits = timeline.with_next_events(relevant_events, ["buys", "page"]).filter(
        ~col("buys")
    )
    next_page = when(~col("next_1.buys"), col("next_1.page")).alias("next_page")
    transition_counts = checkpoint_to_shared_dir(
        visits.groupBy("page", next_page).agg(
            count("*").alias("moves"), count_if("next_1.buys").alias("buys")
        )
    )
    # Page reloads (self-loops) don't affect the outcome, so exclude them from the transition weights.
    is_reload = col("next_page").eqNullSafe(col("page"))
    pages = transition_counts.groupBy("page").agg(
        F.sum("moves").alias("visits"),
        F.sum("buys").alias("direct_buys"),
        F.sum(when(~is_reload, col("moves"))).alias("onward"),
    )
    transitions = join_totals(
        transition_counts.filter(col("next_page") != col("page")), pages, "page"
    )
    edges = transitions.selectExpr(
        "next_page AS source", "page AS target", "moves / onward AS weight"
    )
    direct_purchase_rates = pages.select(
        col("page").alias("node"), (col("direct_buys") / col("onward")).alias("b")
    )
    page_probabilities = solve_fixed_point(
        direct_purchase_rates, edges
    ).withColumnRenamed("node", "page")
    probability = least(greatest("x", lit(0.0)), lit(1.0)).alias("probability")
    return pages.join(page_probabilities, "page").select(
        "page", "visits", "direct_buys", probability
    )
