"""Tables with an index of the UTC days and batches in each partition, used for partition pruning.

Late events spread a batch across many partitions, and an event may be stored in the wrong day's partition. With
this index, a job lists the table root and reads only the relevant partitions, however long the history is.
"""

import json
import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tierline.functions.times import utc_date
from tierline.sources import files
from tierline.sources.tables import Table

logger = logging.getLogger(__name__)

# Sentinel batch value for rows with a null `dt`.
NULL_DATE = ""


class PartitionRowCount(NamedTuple):
    """The row count for one UTC day and batch within a partition."""

    folder: str
    day: str
    batch: str
    rows: int


class IndexEntry(NamedTuple):
    """The days and batches that a partition may contain, valid until its version changes."""

    version: str
    days: list[str]
    batches: list[str]


@dataclass(frozen=True)
class IndexedTable(Table):
    """A table with `dt` and either `event_ts` or `event_date`, whose index is a small file at `index_path`.

    The index is only a cache. Partitions whose entries are missing or stale after an external write are
    rescanned, so losing the file costs one scan of two columns.
    """

    index_path: str = field(kw_only=True)

    def folders_on(self, days: Collection[str]) -> list[str]:
        """Return the dates of the top-level partitions that may contain rows for the given UTC days."""
        requested = set(days)
        return sorted(
            partition
            for partition, entry in self.holdings().items()
            if requested.intersection(entry.days)
        )

    def folders_of(self, batches: Collection[str]) -> list[str]:
        """Return the dates of the top-level partitions that may contain rows from the given batches."""
        requested = set(batches)
        return sorted(
            partition
            for partition, entry in self.holdings().items()
            if requested.intersection(entry.batches)
        )

    def days(self) -> set[str]:
        return {day for entry in self.holdings().values() for day in entry.days}

    def batches(self) -> set[str]:
        return {batch for entry in self.holdings().values() for batch in entry.batches}

    def holdings(self) -> dict[str, IndexEntry]:
        """Refresh any stale entries and return the index."""
        versions = self.versions()
        index = self._known(versions)
        if stale := versions.keys() - index.keys():
            scan_columns = ("event_ts", "event_date", "dt", self.partition_by[0])
            fields = {
                name: self.fields[name] for name in scan_columns if name in self.fields
            }
            row_counts = self.parts_of(
                self.read(fields, **{self.partition_by[0]: stale})
            )
            index |= {
                partition: IndexEntry(versions[partition], [], [])
                for partition in stale
            }
            index = self._save(index, row_counts)
        return index

    def parts_of(self, df: DataFrame) -> list[PartitionRowCount]:
        """Count rows by partition, day and batch. All three are dates, so the result is small enough to collect."""
        day = utc_date("event_ts") if "event_ts" in df.columns else col("event_date")
        counts_df = df.groupBy(
            col(self.partition_by[0]).alias("folder"), day.alias("day"), "dt"
        ).count()
        date_strings = [
            coalesce(col(name).cast("string"), lit(NULL_DATE))
            for name in ("folder", "day", "dt")
        ]
        return [
            PartitionRowCount(*row)
            for row in counts_df.select(*date_strings, "count").collect()
        ]

    @contextmanager
    def adding(
        self, row_counts: Iterable[PartitionRowCount], replacing: Collection[str] = ()
    ) -> Iterator[None]:
        """Update the index without a scan after a block that adds the rows in `row_counts` and may delete any rows.

        Partitions in `replacing` are overwritten, so they end up with only the added rows.
        """
        previous_versions = self.versions()
        previous_index = self._known(previous_versions)
        yield
        updated_index = {}
        for partition, version in self.versions().items():
            if partition in replacing or partition not in previous_versions:
                updated_index[partition] = IndexEntry(version, [], [])
            elif partition in previous_index:
                updated_index[partition] = previous_index[partition]._replace(
                    version=version
                )
        self._save(updated_index, row_counts)

    def last_holdings(self) -> dict[str, IndexEntry]:
        """Return the last saved index, which may be stale."""
        if not files.exists(self.spark, self.index_path):
            return {}
        try:
            payload = json.loads(files.read_text(self.spark, self.index_path))
        except (OSError, ValueError):
            logger.warning("%s is damaged, and will be built again", self.index_path)
            return {}
        return {partition: IndexEntry(**entry) for partition, entry in payload.items()}

    def _known(self, versions: dict[str, str]) -> dict[str, IndexEntry]:
        saved_index = self.last_holdings() if versions else {}
        return {
            partition: entry
            for partition, entry in saved_index.items()
            if entry.version == versions.get(partition)
        }

    def _save(
        self, index: dict[str, IndexEntry], row_counts: Iterable[PartitionRowCount]
    ) -> dict[str, IndexEntry]:
        for row_count in row_counts:
            if entry := index.get(row_count.folder):
                days = sorted({*entry.days, row_count.day} - {NULL_DATE})
                batches = sorted({*entry.batches, row_count.batch})
                index[row_count.folder] = entry._replace(days=days, batches=batches)
        payload = {
            partition: entry._asdict() for partition, entry in sorted(index.items())
        }
        files.write_text(self.spark, self.index_path, json.dumps(payload))
        return index
