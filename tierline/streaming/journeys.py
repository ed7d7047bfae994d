"""Streaming sessionization and cart abandonment tracking across micro-batches.

Both jobs persist their state in tables and update it with joins. A per-user state handler would
suffer from skew, sending all events for the most active account to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.events import any_of, is_event_type
from tierline.functions.times import (
    date_literal,
    group_consecutive_days,
    shift_date,
    shift_timestamp,
    utc_date,
    utc_midnight,
)
from tierline.operators import timeline
from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.operators.layers import to_silver
from tierline.operators.timeline import SESSION_GAP
from tierline.runtime import checkpoint_to_shared_dir
from tierline.sources.snapshots import Snapshots
from tierline.sources.tables import LOAD_ID_COLUMN, Table
from tierline.streaming.runner import start_query
from tierline.streaming.state import DatePartitionedState

SESSION_FIELDS = {
    "user_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
    "purchases": "bigint",
    "revenue": "double",
    "event_date": "date",
}

CART_EVENT_FIELDS = {
    "event_id": "string",
    "dt": "date",
    "user_id": "string",
    "product_id": "bigint",
    "event_type": "string",
    "event_ts": "timestamp",
}

CART_FIELDS = {
    "event_id": "string",
    "dt": "date",
    "user_id": "string",
    "product_id": "bigint",
    "cart_ts": "timestamp",
    "purchase_ts": "timestamp",
    "purchase_event_id": "string",
    "abandoned": "boolean",
}


@dataclass(frozen=True)
class SessionStream:
    """Maintains a sessions table in which arbitrarily late events can extend or merge sessions.

    The output table also serves as the state. Reapplying events would double-count them, so each micro-batch
    first saves its change set, and a retry applies the saved changes. Only date partitions near the
    batch's events are read, with a lookback equal to the longest session span seen so far, in days.
    """

    spark: SparkSession
    path: str
    gap: timedelta = SESSION_GAP

    @property
    def sessions(self) -> Table:
        """The sessions table, partitioned by session start date."""
        return Table(
            self.spark, f"{self.path}/sessions", SESSION_FIELDS, fixed_schema=True
        )

    @property
    def changes(self) -> Snapshots:
        return Snapshots(
            self.spark,
            f"{self.path}/changes",
            {**SESSION_FIELDS, "superseded": "boolean"},
        )

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_query(
                bronze_df, self.update, f"{self.path}/progress", trigger_interval
            )
        ]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.changes.has(batch_id):
            max_span_days = self.changes.note(batch_id - 1) or 0
            changes_df = checkpoint_to_shared_dir(
                self._changes(batch_df, max_span_days)
            )
            batch_max_span_days = changes_df.agg(
                F.max(datediff(utc_date("session_end"), "event_date"))
            ).first()[0]
            self.changes.save(
                batch_id, changes_df, max(max_span_days, batch_max_span_days or 0)
            )
        keys = ["user_id", "session_start"]
        self.sessions.upsert(self.changes.read(batch_id), keys, drop=col("superseded"))

    def _changes(self, batch_df: DataFrame, max_span_days: int) -> DataFrame:
        partial_sessions_df = checkpoint_to_shared_dir(
            timeline.build_partial_sessions(to_silver(batch_df), self.gap)
        )
        dates = collect_distinct_dates(
            partial_sessions_df,
            explode(array(utc_date("session_start"), utc_date("session_end"))),
        )
        margin_days = self.gap.days + 1
        start_dates = {
            shift_date(day, offset)
            for day in dates
            for offset in range(-max_span_days - margin_days, margin_days + 1)
        }
        existing_df = (
            self.sessions.read(event_date=start_dates)
            .filter(self._reaches(dates))
            .join(partial_sessions_df.select("user_id"), "user_id", "left_semi")
            .select(partial_sessions_df.columns)
        )
        merged_df = timeline.merge_partial_sessions(
            existing_df.unionByName(partial_sessions_df), self.gap
        ).select(partial_sessions_df.columns)
        # The signs of unchanged sessions sum to zero, so they don't trigger a partition rewrite.
        return (
            merged_df.withColumn("sign", lit(1))
            .unionByName(existing_df.withColumn("sign", lit(-1)))
            .groupBy(partial_sessions_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter(col("sign") != 0)
            .withColumns(
                {"superseded": col("sign") < 0, "event_date": utc_date("session_start")}
            )
        )

    def _reaches(self, dates: Sequence[str]) -> Column:
        """Build a filter for sessions within `gap` of `dates`, in a form that supports Parquet predicate pushdown."""
        return any_of(
            (
                col("session_end")
                >= shift_timestamp(utc_midnight(date_literal(start_date)), -self.gap)
            )
            & (
                col("session_start")
                <= shift_timestamp(
                    utc_midnight(date_literal(end_date)), timedelta(days=1) + self.gap
                )
            )
            for start_date, end_date in group_consecutive_days(dates)
        )


@dataclass(frozen=True)
class CartStream:
    """Classifies each cart as purchased if its user buys the product in the `within` window, otherwise as abandoned.

    The purchase may arrive in a batch up to `batch_days` before or after the cart's. Batches must
    arrive in `dt` order. A cart is finalized and written once no such batch can still arrive, and a
    batch's carts and purchases are evicted from state once none of them can match. A micro-batch with
    no new `dt` only adds its own rows.
    """

    spark: SparkSession
    path: str
    within: timedelta = timedelta(hours=1)
    batch_days: int = 2

    @property
    def carts(self) -> Table:
        return Table(
            self.spark, f"{self.path}/carts", CART_FIELDS, ("dt",), fixed_schema=True
        )

    @property
    def state(self) -> DatePartitionedState:
        return DatePartitionedState(
            self.spark, f"{self.path}/state", CART_EVENT_FIELDS, "dt"
        )

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_query(
                bronze_df, self.update, f"{self.path}/progress", trigger_interval
            )
        ]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, using the high-water mark from before the batch so that retries are idempotent."""
        previous_high_water_mark = self.state.clock(batch_id)
        if previous_high_water_mark:
            self.state.forget_before(
                shift_date(previous_high_water_mark, -2 * self.batch_days)
            )
        is_relevant = (
            is_event_type("add_to_cart") | is_event_type("purchase")
        ) & isnotnull("product_id")
        self.state.add(to_silver(batch_df).filter(is_relevant), batch_id)
        high_water_mark = self.state.advance_clock(batch_df, batch_id)

        # The latest batch may be incomplete, so carts that could match a purchase in it remain pending.
        ready_dates = set(self.state.dates()) - self._waiting(high_water_mark)
        newly_ready_dates = ready_dates & self._waiting(previous_high_water_mark)
        late_dates = ready_dates.intersection(collect_distinct_dates(batch_df, "dt"))
        self._settle(
            newly_ready_dates | late_dates,
            date_filter("dt", newly_ready_dates) | (col(LOAD_ID_COLUMN) == batch_id),
        )

    def settle_waiting(self) -> None:
        """Finalize pending carts after the stream has ended. A restart may revise the results."""
        self._settle(self._waiting(self.state.clock()), lit(True))

    def _waiting(self, high_water_mark: str | None) -> set[str]:
        return {
            day
            for day in self.state.dates()
            if high_water_mark is None
            or day >= shift_date(high_water_mark, -self.batch_days)
        }

    def _settle(self, dates: set[str], cart_filter: Column) -> None:
        if not dates:
            return
        carts_df = (
            self.state.read(dates)
            .filter(is_event_type("add_to_cart") & cart_filter)
            .drop(LOAD_ID_COLUMN)
        )
        purchase_dates = {
            shift_date(day, offset)
            for day in dates
            for offset in range(-self.batch_days, self.batch_days + 1)
        }
        purchases_df = self.state.read(purchase_dates).filter(is_event_type("purchase"))
        join_keys = ["user_id", "product_id", "dt"]
        candidate_dates = sequence(
            date_sub("dt", self.batch_days), date_add("dt", self.batch_days)
        )
        candidates_df = purchases_df.select(
            "user_id",
            "product_id",
            explode(candidate_dates).alias("dt"),
            "event_ts",
            "event_id",
        )
        finalized_df = timeline.asof_join(
            carts_df, candidates_df, join_keys, self.within, forward=True
        ).select(
            "event_id",
            *join_keys,
            col("event_ts").alias("cart_ts"),
            col("match.event_ts").alias("purchase_ts"),
            col("match.event_id").alias("purchase_event_id"),
            isnull("match").alias("abandoned"),
        )
        self.carts.upsert(checkpoint_to_shared_dir(finalized_df), ["dt", "event_id"])
