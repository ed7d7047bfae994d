"""Streaming ingestion of raw lines into bronze, and deduplication of resent events."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    datediff,
    isnotnull,
    isnull,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.events import any_null
from tierline.functions.times import SECONDS_PER_DAY, utc_midnight
from tierline.operators.dedupe import orderable_row, variants_of
from tierline.operators.layers import to_bronze
from tierline.runtime import cached
from tierline.schema import CORE_FIELDS, OPTIONAL_FIELDS, STORED_FIELDS, Fields
from tierline.sources.raw import parse_lines
from tierline.sources.tables import LOAD_ID_COLUMN, Table
from tierline.streaming.runner import append_once, start_query

STREAMED_FIELDS = {**STORED_FIELDS, LOAD_ID_COLUMN: "bigint"}


@dataclass(frozen=True)
class BronzeStream:
    """Routes each raw line to the bronze table or the dead-letter table, exactly once.

    A dead-letter record holds the raw text and a `reason`: corrupt if the line is not exactly one JSON
    object, or incomplete if it lacks a core field.
    """

    spark: SparkSession
    path: str
    optional_fields: Fields = field(default_factory=OPTIONAL_FIELDS.copy)

    @property
    def bronze(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}/bronze",
            STREAMED_FIELDS,
            ("event_date", LOAD_ID_COLUMN),
        )

    @property
    def dead_letters(self) -> Table:
        fields = {**STREAMED_FIELDS, "text": "string", "reason": "string"}
        return Table(
            self.spark, f"{self.path}/dead_letters", fields, ("dt", LOAD_ID_COLUMN)
        )

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start ingesting from a file stream over the raw zone."""
        lines_df = raw_df.select(
            "dt", col("value").alias("line"), col("value").alias("text")
        )
        reject_reason = when(isnotnull("corrupt_line"), "corrupt").when(
            any_null(CORE_FIELDS), "incomplete"
        )
        events_df = to_bronze(parse_lines(lines_df, self.optional_fields)).withColumn(
            "reason", reject_reason
        )
        return [
            start_query(
                events_df.drop("corrupt_line"),
                self._store,
                f"{self.path}/progress",
                trigger_interval,
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_once(
                self.bronze,
                batch_df.filter(isnull("reason")).drop("text", "reason"),
                batch_id,
            )
            append_once(
                self.dead_letters, batch_df.filter(isnotnull("reason")), batch_id
            )


def drop_resent_events(events_df: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Drop events whose ID appeared in a batch 1 to `lookback_days` days earlier, even as a dropped duplicate.

    Batches must arrive in `dt` order, and the result must be written in update mode. Spark's
    built-in deduplication doesn't extend an ID's expiry when it drops a duplicate, so it would emit a
    continually resent event once a week.

    Dates are bucketed into blocks of `lookback_days + 1` days. Only an ID's first event in a block is emitted,
    and only if the ID's last date in the previous block is outside the lookback period. State is therefore
    one event and one date per ID and block, and the watermark evicts it when the block ends.
    """
    block_seconds = (lookback_days + 1) * SECONDS_PER_DAY
    in_current_block = (
        unix_seconds("blocks.end") - unix_seconds(utc_midnight("dt")) <= block_seconds
    )
    arrival = struct("dt", "_trigger", orderable_row(events_df).alias("event"))
    return (
        events_df.withColumns(
            {"_arrived": utc_midnight("dt"), "_trigger": current_timestamp()}
        )
        .withWatermark("_arrived", "0 seconds")
        .withColumn(
            "blocks",
            window(
                "_arrived", f"{2 * block_seconds} seconds", f"{block_seconds} seconds"
            ),
        )
        .groupBy("blocks", "event_id")
        .agg(
            F.min(when(in_current_block, arrival)).alias("first"),
            F.max(when(~in_current_block, col("dt"))).alias("before"),
        )
        # A later duplicate makes Spark re-emit the group, but its first event has already been written.
        .filter(col("first._trigger") == current_timestamp())
        .filter(isnull("before") | (datediff("first.dt", "before") > lookback_days))
        .select("first.event.*")
        .withColumns(variants_of(events_df))
    )


@dataclass(frozen=True)
class DedupeStream:
    """Deduplicates events over a lookback period and appends them to a table, exactly once.

    `state_partitions` is fixed when the query first starts, and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    path: str
    days: int = 7
    state_partitions: int | None = None

    @property
    def events(self) -> Table:
        return Table(
            self.spark, f"{self.path}/events", STREAMED_FIELDS, ("dt", LOAD_ID_COLUMN)
        )

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        deduplicated_df = drop_resent_events(bronze_df, self.days)
        return [
            start_query(
                deduplicated_df,
                self._store,
                f"{self.path}/progress",
                trigger_interval,
                "update",
                self.state_partitions,
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.events, batch_df, batch_id)
