"""Transformations over each user's time-ordered events.

Events can be heavily skewed towards one user, such as the guest account, so no window here covers
all of a user's events. Each runs over bounded-size chunks or pre-aggregated time buckets. State is
carried across chunk boundaries by replicating boundary rows or by using per-chunk aggregates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tierline.functions.events import purchase_count, purchase_revenue
from tierline.functions.money import sum_money
from tierline.functions.times import to_micros, shift_timestamp, time_bucket
from tierline.operators.chunks import with_chunks
from tierline.schema import EVENT_ORDER

SESSION_GAP = timedelta(minutes=30)

# Time block size for trailing counts, in lookback spans. Each block's last span is replicated into the next block.
SPANS_PER_BLOCK = 8


def with_next_events(
    events_df: DataFrame,
    columns: Sequence[str],
    steps: int = 1,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Add structs `next_1` to `next_<steps>` containing `columns` from the user's subsequent events.

    The structs are null past the end of the session. Of the input columns, only `user_id`, the
    ordering columns and `columns` are kept.
    """
    events_df = events_df.select(*dict.fromkeys(("user_id", *EVENT_ORDER, *columns)))
    window = Window.partitionBy("user_id", "chunk").orderBy(*EVENT_ORDER)
    event_micros = unix_micros("event_ts")
    timestamps = [
        event_micros,
        *(lead(event_micros, step).over(window) for step in range(1, steps + 1)),
    ]
    lead_columns, in_same_session = {}, lit(True)
    for step in range(1, steps + 1):
        in_same_session = in_same_session & (
            timestamps[step] - timestamps[step - 1] <= to_micros(gap)
        )
        lead_columns[f"next_{step}"] = when(
            in_same_session, lead(struct(*columns), step).over(window)
        )
    chunked_df = with_chunks(events_df, ["user_id"], EVENT_ORDER, overlap=steps)
    return (
        chunked_df.withColumns(lead_columns)
        .filter("own")
        .select(*events_df.columns, *lead_columns)
    )


def with_trailing_count(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the event count (`copies`) and rolling count over `lookback` (`load`) per user and timestamp.

    Events are first aggregated by timestamp, which bounds the rows per time block. The rolling
    count is the difference of two running totals, so its cost doesn't grow with the count.
    """
    counts_df = events_df.groupBy("user_id", "event_ts").agg(count("*").alias("copies"))
    window = Window.partitionBy("user_id", "block").orderBy(unix_micros("event_ts"))
    running_total = F.sum("copies").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum("copies").over(
        window.rangeBetween(Window.unboundedPreceding, -to_micros(lookback))
    )
    event_block = time_bucket("event_ts", lookback * SPANS_PER_BLOCK)
    last_block = time_bucket(
        shift_timestamp("event_ts", lookback), lookback * SPANS_PER_BLOCK
    )
    return (
        counts_df.withColumn("block", explode(sequence(event_block, last_block)))
        .withColumn("load", running_total - coalesce(expired_total, lit(0)))
        .filter(col("block") == event_block)
        .drop("block")
    )


def build_partial_sessions(
    events_df: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of length `gap`, which can't span two sessions."""
    return (
        events_df.groupBy("user_id", time_bucket("event_ts", gap).alias("slot"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("events"),
            purchase_count(),
            purchase_revenue(),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions_df: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` apart into numbered sessions."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = unix_micros("session_start") - unix_micros(
        F.max("session_end").over(preceding_window)
    )
    is_new_session = coalesce(idle_micros > to_micros(gap), lit(True))
    return (
        partial_sessions_df.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(user_window).cast("int"))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            sum_money("revenue").alias("revenue"),
            *extra_aggs,
        )
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Add a `match` struct to each left row, holding the nearest right row in time with the same join keys.

    The match is the latest row at or before `event_ts`, or with `forward` the earliest at or after
    it, and is null if none is within `tolerance`. The remaining right columns break ties, in order.
    Both sides are unioned and sorted, so no candidate pairs are materialised. Identical rows land
    in the same chunk, so pre-aggregate any side that may have many duplicates.
    """
    nearest_agg, direction = (F.min, -1) if forward else (F.max, 1)
    position = (unix_micros("event_ts") * direction).alias("_position")
    left_struct = struct(*(name for name in left_df.columns if name not in join_keys))
    right_struct = struct(
        "event_ts",
        *(name for name in right_df.columns if name not in (*join_keys, "event_ts")),
    )
    union_df = left_df.select(
        *join_keys, position, left_struct.alias("_probe")
    ).unionByName(
        right_df.select(*join_keys, position, right_struct.alias("match")),
        allowMissingColumns=True,
    )
    # Right rows sort first on equal timestamps. The hash lets rows with the same timestamp be split across chunks.
    tiebreakers = {
        "_is_probe": isnotnull("_probe"),
        "_tie": xxhash64("_probe", "match"),
    }
    chunked_df = with_chunks(
        union_df.withColumns(tiebreakers), join_keys, ["_position", *tiebreakers]
    )

    # When a key spans multiple chunks, seed each chunk with the nearest right row from the preceding chunks.
    preceding_window = (
        Window.partitionBy(*join_keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        chunked_df.filter("split")
        .groupBy(*join_keys, "chunk")
        .agg(nearest_agg("match").alias("match"))
        .withColumn("match", nearest_agg("match").over(preceding_window))
    )
    running_window = Window.partitionBy(*join_keys, "chunk").orderBy(
        asc_nulls_first("_position")
    )
    within_tolerance = col("_position") - unix_micros(
        "match.event_ts"
    ) * direction <= to_micros(tolerance)
    return (
        chunked_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn("match", nearest_agg("match").over(running_window))
        .filter(isnotnull("_probe"))
        .select(
            *join_keys, "_probe.*", when(within_tolerance, col("match")).alias("match")
        )
    )


def build_validity_periods(events_df: DataFrame, column: str) -> DataFrame:
    """Build a per-user SCD Type 2 history of `column`, with one `version` per run of consecutive equal values.

    Each version has `valid_from`, an `events` count, and the next version's start as `valid_to`.
    """
    value = col(column)
    chunk_window = Window.partitionBy("user_id", "chunk").orderBy(*EVENT_ORDER)
    partial_periods_df = (
        with_chunks(
            events_df.select("user_id", *EVENT_ORDER, column), ["user_id"], EVENT_ORDER
        )
        .withColumn("changed", value != lag(value).over(chunk_window))
        .withColumn("changes", count_if("changed").over(chunk_window))
        .groupBy("user_id", "chunk", "changes", column)
        .agg(F.min("event_ts").alias("valid_from"), count("*").alias("events"))
    )

    # Derive each chunk's starting version from the preceding chunks.
    user_window = Window.partitionBy("user_id").orderBy("chunk")
    is_new_version = ~col("first").eqNullSafe(lag("last").over(user_window))
    start_versions_df = (
        partial_periods_df.groupBy("user_id", "chunk")
        .agg(
            min_by(value, "changes").alias("first"),
            max_by(value, "changes").alias("last"),
            F.max("changes").alias("inner"),
        )
        .withColumn("opened", is_new_version.cast("long") + col("inner"))
        .select(
            "user_id",
            "chunk",
            (F.sum("opened").over(user_window) - col("inner")).alias("start"),
        )
    )

    # Also emit each partial period under the previous version, to supply that version's `valid_to`.
    is_original = col("back") == 0
    return (
        partial_periods_df.join(start_versions_df, ["user_id", "chunk"])
        .withColumn("back", explode(array(lit(0), lit(1))))
        .withColumn(
            "version", (col("start") + col("changes") - col("back")).cast("int")
        )
        .filter(col("version") > 0)
        .groupBy("user_id", "version")
        .agg(
            F.max(when(is_original, value)).alias(column),
            F.min(when(is_original, col("valid_from"))).alias("valid_from"),
            F.min(when(~is_original, col("valid_from"))).alias("valid_to"),
            F.sum(when(is_original, col("events"))).alias("events"),
        )
    )
