"""Streaming state that is appended and evicted by date partition, so triggers never have to rewrite it."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.schema import Fields
from tierline.sources import files
from tierline.sources.tables import LOAD_ID_COLUMN, Table
from tierline.streaming.runner import append_once


@dataclass(frozen=True)
class DatePartitionedState:
    """Stores rows partitioned by `date_column` and micro-batch ID, and a high-water mark: the latest `dt` seen.

    Progress is not tracked by event time, because one device with a clock years ahead would close every window.
    All operations are idempotent for a given micro-batch.
    """

    spark: SparkSession
    path: str
    fields: Fields
    date_column: str

    @property
    def _table(self) -> Table:
        fields = {**self.fields, LOAD_ID_COLUMN: "bigint"}
        return Table(
            self.spark,
            f"{self.path}/rows",
            fields,
            (self.date_column, LOAD_ID_COLUMN),
            fixed_schema=True,
        )

    def dates(self) -> list[str]:
        return self._table.dates()

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        return self._table.read(
            **{self.date_column: self.dates() if dates is None else list(dates)}
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        append_once(self._table, df.select(*self.fields), batch_id)

    def forget_before(self, cutoff_date: str) -> None:
        for day in self.dates():
            if day < cutoff_date:
                self._table.write_empty(f"{self.date_column}={day}")

    def clock(self, before_batch_id: int | None = None) -> str | None:
        """Return the current high-water mark, or its value before `before_batch_id` if given."""
        markers = (
            name.split("_")
            for name in files.list_matching_paths(
                self.spark, f"{self.path}/clock", "*-*_*"
            )
        )
        return max(
            (
                day
                for day, batch_id in markers
                if before_batch_id is None or int(batch_id) < before_batch_id
            ),
            default=None,
        )

    def advance_clock(self, batch_df: DataFrame, batch_id: int) -> str | None:
        """Advance the high-water mark to the micro-batch's latest `dt`, writing one marker file per date."""
        batch_max_date = batch_df.agg(F.max("dt").cast("string")).first()[0]
        high_water_mark = self.clock()
        if batch_max_date and (
            high_water_mark is None or batch_max_date > high_water_mark
        ):
            files.publish_text(
                self.spark, f"{self.path}/clock/{batch_max_date}_{batch_id}", ""
            )
        return self.clock()
