"""A manifest of the files expected in each date partition, used to detect partial data loss from a listing.

A partition with missing files still reads without an error, but returns fewer rows. Writers never leave it in
that state: an append deletes no files, and an overwrite replaces all of a partition's files.
Any other missing file indicates data loss, regardless of which program wrote it.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from posixpath import dirname
from typing import NamedTuple

from tierline.sources import files
from tierline.sources.tables import (
    EMPTIED_MARKER,
    Table,
    get_top_level_partition_values,
)

logger = logging.getLogger(__name__)

# Matches the task and file numbers in a file name. Without them, all files from one write to a partition share a name.
FILE_NUMBER_PATTERN = re.compile(r"(?<=/part-)\d+-|[.-]c\d{3,}(?=\.)")

# File count per write for one date, keyed by partition path and normalized file name.
FileCountsByWrite = dict[str, int]


class ManifestEntry(NamedTuple):
    """The writes last seen in a date partition, and the UTC days that it has contained."""

    writes: FileCountsByWrite
    days: list[str]


def has_lost_files(expected: FileCountsByWrite, actual: FileCountsByWrite) -> bool:
    """Check for missing files that aren't explained by an overwrite of their partition or their whole date."""
    retained_partitions = {
        dirname(write_key) for write_key in expected.keys() & actual.keys()
    }
    overwritten_partitions = set(map(dirname, actual)) - retained_partitions
    incomplete_partitions = {
        dirname(write_key)
        for write_key, count in expected.items()
        if actual.get(write_key, 0) < count
    }
    return bool(retained_partitions and incomplete_partitions - overwritten_partitions)


@dataclass(frozen=True)
class Manifest:
    """A table's per-date entries, stored in a small file at `path`. It grows with write count, not data volume."""

    table: Table
    path: str

    def read(self) -> dict[str, ManifestEntry]:
        if not files.exists(self.table.spark, self.path):
            return {}
        try:
            payload = json.loads(files.read_text(self.table.spark, self.path))
        except (OSError, ValueError):
            logger.warning(
                "%s is damaged, so files that were lost until now go unnoticed",
                self.path,
            )
            return {}
        return {
            partition: ManifestEntry(**entry) for partition, entry in payload.items()
        }

    def dates(self) -> set[str]:
        """Return the dates that had files and were not marked as emptied when last recorded."""
        return {
            partition
            for partition, entry in self.read().items()
            if any(entry.writes.values())
        }

    def save(self, entries: Mapping[str, ManifestEntry]) -> None:
        payload = {
            partition: entry._asdict() for partition, entry in sorted(entries.items())
        }
        files.write_text(self.table.spark, self.path, json.dumps(payload))

    def present(self, dates: Collection[str]) -> dict[str, FileCountsByWrite]:
        """Count files per write for the given dates, in any partition layout, without opening them.

        Emptied partitions count as zero, since they have no data to lose.
        """
        partition_glob, paths = (
            f"{self.table.partition_by[0]}={{{','.join(sorted(dates))}}}",
            [],
        )
        has_next_level = bool(dates)
        while has_next_level:
            matches = files.list_matching_paths(
                self.table.spark,
                self.table.path,
                f"{partition_glob}/{{[^._]*,{EMPTIED_MARKER}}}",
            )
            leaf_files = [
                path for path in matches if "=" not in path.rpartition("/")[2]
            ]
            partition_glob, paths, has_next_level = (
                f"{partition_glob}/*=*",
                paths + leaf_files,
                len(leaf_files) < len(matches),
            )

        markers = {path for path in paths if path.endswith(f"/{EMPTIED_MARKER}")}
        emptied_partitions = set(map(dirname, markers))
        counts_by_date = defaultdict(dict)
        for path in set(paths) - markers:
            file_counts = counts_by_date[get_top_level_partition_values([path])[0]]
            write_key = FILE_NUMBER_PATTERN.sub("", path)
            file_counts[write_key] = (
                0
                if dirname(path) in emptied_partitions
                else file_counts.get(write_key, 0) + 1
            )
        return dict(counts_by_date)
