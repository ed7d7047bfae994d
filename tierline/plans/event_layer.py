"""Bronze and silver event tables, with tracking of expired and lost rows."""

import json
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, trunc

from tierline.functions.times import is_on_utc_days, utc_date
from tierline.operators.frames import collect_distinct_dates, date_filter
from tierline.operators.layers import COUNT_COLUMNS
from tierline.operators.shares import PARTIAL_METRIC_FIELDS, PARTIAL_METRIC_KEYS
from tierline.operators.widening import union_widened
from tierline.plans.scope import Scope
from tierline.schema import ENDPOINT_COLUMN, Fields
from tierline.sources import files
from tierline.sources.indexed import NULL_DATE, IndexedTable, PartitionRowCount
from tierline.sources.manifest import ManifestEntry, Manifest, has_lost_files
from tierline.sources.positions import Marks
from tierline.sources.tables import (
    MissingTableError,
    MixedLayoutError,
    get_top_level_partition_values,
)

logger = logging.getLogger(__name__)

# Metadata directories. They are stored inside the layer so that they move with it, and readers ignore them.
EXPIRED_DIR = "_expired"
INCOMPLETE_DIR = "_incomplete"


@dataclass(frozen=True)
class ShareTable(IndexedTable):
    """A table of partial metrics, partitioned by month because the data is small."""

    @classmethod
    def at(cls, spark: SparkSession, path: str, index_path: str) -> "ShareTable":
        fields = {**PARTIAL_METRIC_FIELDS, "event_month": "date"}
        return cls(
            spark,
            path,
            fields,
            ("event_month",),
            fixed_schema=True,
            index_path=index_path,
        )

    def on_days(self, days: Collection[str]) -> DataFrame:
        return self._of_months(_month_starts(days)).filter(
            date_filter("event_date", days)
        )

    def of_batches(self, batches: Scope) -> DataFrame:
        return batches.inside(self._of_months(self.folders_of(batches.dates))).select(
            *PARTIAL_METRIC_FIELDS
        )

    def replace_days(
        self, days: Collection[str], partials_df: DataFrame, journaled: bool = False
    ) -> None:
        """Overwrite the partial metrics for the given days. `partials_df` may be derived from this table."""
        months = _month_starts(days)
        is_replaced = date_filter("event_date", days)
        merged_df = (
            self._of_months(months)
            .filter(~is_replaced)
            .unionByName(partials_df.filter(is_replaced))
        )
        write = self.rewrite if journaled else self.replace
        write(
            merged_df.withColumn("event_month", trunc("event_date", "month")),
            event_month=months,
        )

    def _of_months(self, months: Collection[str]) -> DataFrame:
        return self.read(event_month=months).drop("event_month")


@dataclass(frozen=True)
class EventLayer(IndexedTable):
    """An event table partitioned by `event_date` and optionally subpartitioned by batch.

    Missing rows are tracked so that the downstream layer doesn't treat a partial day as complete.
    `expired` holds the partial metrics of rows deleted by retention, and `incomplete_days` lists the days that
    lost rows for any other reason. The `manifest` detects dates that have lost only some of their files.
    """

    name: str = field(kw_only=True)

    @property
    def expired(self) -> ShareTable:
        return ShareTable.at(
            self.spark, f"{self.path}/{EXPIRED_DIR}", f"{self.index_path}{EXPIRED_DIR}"
        )

    @property
    def manifest(self) -> Manifest:
        return Manifest(self, f"{self.index_path}_files")

    def stored_dates(self, dates: Collection[str] | None = None) -> list[str]:
        """Return the dates that have a data file, even an empty one. A date with no files is missing, not empty."""
        self.require()
        return get_top_level_partition_values(
            self.data_files(**({} if dates is None else {"event_date": dates}))
        )

    def require_dates(
        self, dates: Collection[str], wherever_filed: bool = False
    ) -> None:
        """Raise `MissingTableError` if any date is missing.

        With `wherever_filed`, a date also counts as present if it has expired rows or rows in another partition.
        """
        missing = set(dates).difference(self.stored_dates(dates))
        if missing and wherever_filed:
            missing -= self.days() | self.expired.days()
        if missing:
            raise MissingTableError(
                f"No {self.name} data for {', '.join(sorted(missing))} in {self.path}"
            )

    def on_days(
        self, days: Collection[str] | None, fields: Fields | None = None
    ) -> DataFrame:
        """Read events on the given UTC days from whichever partitions hold them, or all events if `days` is None."""
        if days is None:
            return self.read(fields)
        return self.read(fields, event_date=self.folders_on(days)).filter(
            is_on_utc_days("event_ts", days)
        )

    def of_batches(self, batches: Scope, fields: Fields | None = None) -> DataFrame:
        return batches.inside(self.read(fields, **self._places_of(batches)))

    def without_expired(self, df: DataFrame) -> DataFrame:
        """Filter out events or partial metrics whose day and batch were deleted by retention."""
        return (
            self._matching_expired(df, "left_anti")
            if self.expired.has_folders()
            else df
        )

    def only_expired(self, df: DataFrame) -> DataFrame:
        return self._matching_expired(df, "left_semi")

    def restate_expired(self, batches: Scope, partials_df: DataFrame) -> None:
        """Update the expired partial metrics of redelivered batches. Keys no longer present are kept with zero counts.

        Partial metrics with no recorded endpoint can only be restated along with their whole date.
        """
        existing_df = self.expired.of_batches(batches)
        days = collect_distinct_dates(existing_df, "event_date")
        restated_df = partials_df.join(
            existing_df, ["event_date", *batches.keys], "left_semi"
        )
        zeroed_df = (
            existing_df.select(*PARTIAL_METRIC_KEYS)
            .distinct()
            .withColumns(dict.fromkeys(COUNT_COLUMNS, lit(0)))
        )
        retained_df = batches.outside(self.expired.on_days(days)).unionByName(
            zeroed_df, allowMissingColumns=True
        )
        self.expired.replace_days(
            days, retained_df.unionByName(restated_df), journaled=True
        )

    def incomplete_days(self) -> set[str]:
        snapshots = files.list_matching_paths(
            self.spark, f"{self.path}/{INCOMPLETE_DIR}", "*.json"
        )
        if snapshots:
            return set(
                json.loads(
                    files.read_text(
                        self.spark, f"{self.path}/{INCOMPLETE_DIR}/{snapshots[-1]}"
                    )
                )
            )
        # Legacy format: retention wrote only an empty marker file per day, with no partial metrics.
        return set(
            files.list_matching_paths(
                self.spark, f"{self.path}/{EXPIRED_DIR}", "[0-9]*"
            )
        )

    def mark_incomplete(
        self, days: Iterable[str] = (), complete: Iterable[str] = ()
    ) -> None:
        """Add `days` to `incomplete_days` and remove those in `complete`.

        Each change writes a new snapshot, and only the latest is read.
        """
        current_days = self.incomplete_days()
        updated_days = current_days.union(days).difference(complete)
        if updated_days != current_days:
            version = len(
                files.list_matching_paths(
                    self.spark, f"{self.path}/{INCOMPLETE_DIR}", "*.json"
                )
            )
            files.publish_text(
                self.spark,
                f"{self.path}/{INCOMPLETE_DIR}/{version:08d}.json",
                json.dumps(sorted(updated_days)),
            )

    def note_losses(
        self, days: Collection[str] | None = None, any_layout: bool = False
    ) -> set[str]:
        """Check the partitions for the given days (default: all) against the manifest, then update it.

        If a partition has lost files, every day it has held is marked incomplete and returned. Unless `any_layout`
        is set, a partition whose layout differs from the table's raises `MixedLayoutError`, since reads would skip it.
        """
        recorded = self.manifest.read()
        indexed = self.last_holdings()
        days = set(self.versions() if days is None else days)
        partitions = {
            partition
            for meta in (recorded, indexed)
            for partition in meta
            if days.intersection(meta[partition].days)
        }
        entries, affected_days = dict(recorded), set()
        for partition, writes in self.manifest.present(days | partitions).items():
            if not any_layout and any(
                write.count("/") != len(self.partition_by) for write in writes
            ):
                raise MixedLayoutError(
                    f"{partition} is not laid out like the other dates of {self.path}"
                )
            partition_days = {partition}.union(
                *(
                    meta[partition].days
                    for meta in (recorded, indexed)
                    if partition in meta
                )
            )
            if partition in recorded and has_lost_files(
                recorded[partition].writes, writes
            ):
                logger.warning(
                    "%s has lost some of the files of %s", self.name, partition
                )
                affected_days |= partition_days
            entries[partition] = ManifestEntry(writes, sorted(partition_days))
        # Mark the days first: once the manifest is saved, the loss can no longer be detected.
        if affected_days:
            self.mark_incomplete(affected_days)
        if entries != recorded:
            self.manifest.save(entries)
        return affected_days

    @contextmanager
    def adding(
        self,
        partition_counts: Sequence[PartitionRowCount],
        replacing: Collection[str] = (),
    ) -> Iterator[None]:
        """Extend `IndexedTable.adding` to detect lost files before a write can mask them and record new files after."""
        dates = {*replacing, *(part.folder for part in partition_counts)}
        self.note_losses(dates)
        with super().adding(partition_counts, replacing):
            yield
        self.note_losses(dates)

    @contextmanager
    def journaled(self, df: DataFrame, **where: Collection[str]) -> Iterator[DataFrame]:
        """Run the same manifest checks as `adding` around a rewrite, which may change the partition layout."""
        self.note_losses(where.get("event_date"), any_layout=True)
        with super().journaled(df, **where) as journaled_df:
            yield journaled_df
        self.note_losses(where.get("event_date"), any_layout=True)

    def put_batches(
        self,
        df: DataFrame,
        batches: Scope,
        partition_counts: Sequence[PartitionRowCount],
    ) -> int:
        """Replace the batches' existing rows with `df` and return the number of new rows written.

        `partition_counts` describes `df`. An existing row with no batch date is replaced by an incoming row with the
        same `event_id` and UTC day. Dates with no rows to remove are appended to rather than rewritten.
        """
        self.create()
        partition_filters = self._places_of(batches)
        null_batch_dates = set(self.folders_of([NULL_DATE])).intersection(
            self.folders_on({part.day for part in partition_counts})
        )
        with self.adding(partition_counts):
            if "dt" in partition_filters and (
                batches.whole_dates or not self.partitions(**partition_filters)
            ):
                return self.expecting(partition_counts).replace(df, **partition_filters)
            if "dt" in partition_filters:
                partition_filters["event_date"] = {
                    *partition_filters["event_date"],
                    *(part.folder for part in partition_counts),
                }
                return self.rewrite_beside(
                    df,
                    batches.outside(self.read(**partition_filters)),
                    **partition_filters,
                )

            superseded = (
                self._displaced(df, null_batch_dates) if null_batch_dates else None
            )
            rewrite_dates = self._dates_losing_rows(
                batches, partition_filters["event_date"], superseded
            )
            append_counts = [
                part for part in partition_counts if part.folder not in rewrite_dates
            ]
            written = 0
            if rewrite_dates:
                if superseded:
                    retained_df = batches.outside(
                        superseded.removed_from(
                            self.read_with_positions(event_date=rewrite_dates)
                        )
                    )
                else:
                    retained_df = batches.outside(self.read(event_date=rewrite_dates))
                written += self.rewrite_beside(
                    df.filter(date_filter("event_date", rewrite_dates)),
                    retained_df,
                    event_date=rewrite_dates,
                )
            if append_counts:
                written += self.expecting(append_counts).append(
                    df.filter(~date_filter("event_date", rewrite_dates))
                )
            return written

    def put_dates(self, df: DataFrame, dates: Collection[str]) -> int:
        """Overwrite the given date partitions with `df` and return the number of rows written."""
        partition_counts = self.parts_of(df)
        with self.adding(partition_counts, replacing=set(dates)):
            return self.expecting(partition_counts).replace(df, event_date=dates)

    def rewrite_beside(
        self, new_df: DataFrame, retained_df: DataFrame, **where: Collection[str]
    ) -> int:
        """Rewrite partitions with the union of new and retained rows, and return the number of new rows written."""
        retained_count = retained_df.count()
        return (
            replace(self, expected_rows=None, by_folder=True).rewrite(
                union_widened([new_df, retained_df]), **where
            )
            - retained_count
        )

    def expecting(self, partition_counts: Iterable[PartitionRowCount]) -> "EventLayer":
        """Return a copy with the next write's row count per partition, which avoids an extra pass over the data."""
        counts = Counter()
        for part in partition_counts:
            partition_spec = zip(self.partition_by, (part.folder, part.batch))
            counts[
                "/".join(f"{name}={value}" for name, value in partition_spec)
            ] += part.rows
        return replace(self, expected_rows=counts)

    def _places_of(self, batches: Scope) -> dict[str, Collection[str]]:
        partition_filters = {"event_date": self.folders_of(batches.dates)}
        return (
            {**partition_filters, **batches.folders}
            if "dt" in self.partition_by
            else partition_filters
        )

    def _displaced(self, incoming_df: DataFrame, dates: Collection[str]) -> Marks:
        """Return the positions of rows in `dates` that have a null `dt` and match an incoming event's ID and UTC day."""
        existing_df = self.read_with_positions(
            self._typed("event_id", "event_ts", "dt", "event_date"), event_date=dates
        )
        new_keys_df = incoming_df.select(
            col("event_id").alias("_new_id"), utc_date("event_ts").alias("_new_day")
        )
        join_condition = (col("event_id") == col("_new_id")) & (
            utc_date("event_ts") == col("_new_day")
        )
        return Marks.of(
            existing_df.filter(isnull("dt")).join(
                new_keys_df, join_condition, "left_semi"
            ),
            self.partition_by,
        )

    def _dates_losing_rows(
        self, batches: Scope, candidate_dates: Collection[str], superseded: Marks | None
    ) -> list[str]:
        rewrite_dates = set(
            collect_distinct_dates(superseded.blocks, "event_date")
            if superseded
            else ()
        )
        if candidate_dates:
            existing_df = batches.inside(
                self.read(
                    self._typed("_source", *PARTIAL_METRIC_KEYS),
                    event_date=candidate_dates,
                )
            )
            rewrite_dates.update(collect_distinct_dates(existing_df, "event_date"))
        return sorted(rewrite_dates)

    def _typed(self, *column_names: str) -> Fields:
        return {name: self.fields.get(name, "string") for name in column_names}

    def _matching_expired(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the expired keys. A null or missing endpoint on either side matches any endpoint."""
        expired_df = self.expired.read(event_month=self.expired.dates()).select(
            *PARTIAL_METRIC_KEYS
        )
        expired_df = expired_df.distinct().toDF(
            "_gone_day", "_gone_dt", "_gone_endpoint"
        )
        day = utc_date("event_ts") if "event_ts" in df.columns else col("event_date")
        join_condition = (day == col("_gone_day")) & col("dt").eqNullSafe(
            col("_gone_dt")
        )
        if ENDPOINT_COLUMN in df.columns:
            join_condition &= _true_if_null(
                col(ENDPOINT_COLUMN) == col("_gone_endpoint")
            )
        return df.join(expired_df.hint("rebalance"), join_condition, how)


def _true_if_null(condition: Column) -> Column:
    return coalesce(condition, lit(True))


def _month_starts(days: Iterable[str]) -> set[str]:
    return {f"{day[:-2]}01" for day in days}
