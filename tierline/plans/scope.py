"""The units of work that a job processes. Each unit is validated and replaced as a whole."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit

from tierline.operators.frames import create_dates_df, date_filter
from tierline.schema import ENDPOINT_COLUMN
from tierline.sources.raw import resolve_endpoint

# A unit is a date plus an optional URL, so a broadcast of this size is only a few megabytes.
MAX_BROADCAST_UNITS = 100_000


@dataclass(frozen=True)
class Scope:
    """A set of batches (`dt`), per-endpoint batches (`dt`, `_endpoint`), or days (`event_date`).

    `units` has one row per unit, with the date as its first column. Only the unit count per date
    is held on the driver; the dates are used for partition pruning.
    """

    units: DataFrame
    units_by_date: Mapping[str, int]

    @classmethod
    def of_dates(
        cls, spark: SparkSession, column: str, dates: Iterable[str]
    ) -> "Scope":
        units_by_date = dict.fromkeys(dates, 1)
        return cls(create_dates_df(spark, column, units_by_date), units_by_date)

    @classmethod
    def of_units(cls, units: DataFrame) -> "Scope":
        """Create a scope with one unit per row of a stored or checkpointed DataFrame."""
        return cls(
            units,
            dict(units.groupBy(col(units.columns[0]).cast("string")).count().collect()),
        )

    @property
    def dates(self) -> list[str]:
        return sorted(day for day, count in self.units_by_date.items() if count)

    @property
    def size(self) -> int:
        return sum(self.units_by_date.values())

    @property
    def keys(self) -> list[str]:
        return self.units.columns

    @property
    def folders(self) -> dict[str, list[str]]:
        """The partition filter for these units, as keyword arguments for table methods."""
        return {self.keys[0]: self.dates}

    @property
    def whole_dates(self) -> bool:
        """Whether each unit covers an entire date."""
        return len(self.keys) == 1

    def inside(self, df: DataFrame) -> DataFrame:
        date_filtered = df.filter(date_filter(self.keys[0], self.dates))
        return (
            date_filtered
            if self.whole_dates
            else self._join(date_filtered, "left_semi")
        )

    def outside(self, df: DataFrame) -> DataFrame:
        if not self.whole_dates:
            return self._join(df, "left_anti")
        return df.filter(~date_filter(self.keys[0], self.dates) | isnull(self.keys[0]))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Join to the units on date and endpoint. A missing endpoint falls back to `_source`, or else never matches."""
        null_string = lit(None).cast("string")
        df = (
            df
            if ENDPOINT_COLUMN in df.columns
            else df.withColumn(ENDPOINT_COLUMN, null_string)
        )
        endpoint = resolve_endpoint(
            col(ENDPOINT_COLUMN),
            col("_source") if "_source" in df.columns else null_string,
        )
        units = self.units.toDF("_unit_dt", "_unit_endpoint")
        join_condition = (col("dt") == col("_unit_dt")) & (
            endpoint == col("_unit_endpoint")
        )
        return df.join(
            broadcast(units) if self.size <= MAX_BROADCAST_UNITS else units,
            join_condition,
            how,
        )
