"""Compact a table's files to a target size."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, pmod, xxhash64

from tierline.plans.lake import BY_DAY, Lake
from tierline.sources.tables import (
    DEFAULT_FILE_MB,
    MEGABYTE,
    Table,
    get_top_level_partition_values,
)

logger = logging.getLogger(__name__)

# Small-file overhead inflates size estimates, so a rewrite can miss the target. Each retry has a better estimate.
MAX_REWRITES = 5


class CompactionError(RuntimeError):
    """Raised when some partitions cannot be compacted to within the file size bounds. No rows are lost."""


def compute_file_statistics(table: Table) -> DataFrame:
    """Return the data file count, total size and largest file size for each partition."""
    return (
        table.file_sizes()
        .groupBy(*table.partition_by)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def has_large_file(target_bytes: float) -> Column:
    """Check `compute_file_statistics` output for a file larger than twice the target size."""
    return col("largest_bytes") > 2 * target_bytes


def has_too_many_files(target_bytes: float) -> Column:
    """Check `compute_file_statistics` output for more files than would be needed at half the target size."""
    return col("file_count") > ceil(col("total_bytes") / (target_bytes / 2))


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    task_counts: Mapping[tuple, int],
    row_hash: Column,
) -> DataFrame:
    """Spread each key over the number of dedicated tasks given in `task_counts`, salting by `row_hash`.

    The keys are dates, so there are few enough to broadcast. Rows with other keys are dropped.
    """
    offsets = [0, *accumulate(task_counts.values())]
    key_columns = {key: list(values) for key, values in zip(keys, zip(*task_counts))}
    assignments = pa.table(
        {
            **key_columns,
            "_first_task": offsets[:-1],
            "_tasks": list(task_counts.values()),
        }
    )
    partition_id = (col("_first_task") + pmod("_row_hash", "_tasks")).cast("int")
    return (
        df.withColumn("_row_hash", row_hash)
        .join(broadcast(df.sparkSession.createDataFrame(assignments)), list(keys))
        .repartitionById(offsets[-1], partition_id)
        .select(df.columns)
    )


def compact(
    table: Table, target_file_mb: float = DEFAULT_FILE_MB, sort_by: str = "event_ts"
) -> int:
    """Merge small files and split large ones, and return the number of partitions rewritten.

    A partition is skipped if it has a single file or its files average at least half the target size,
    and no file exceeds twice the target. Large partitions are written with one task per output file.
    The result is validated, and `CompactionError` is raised if repeated rewrites don't meet those bounds.
    """
    table.recover()
    target_bytes = target_file_mb * MEGABYTE
    keys = table.partition_by
    rewritten = set()
    for attempt in count():
        to_compact = (
            compute_file_statistics(table)
            .filter(has_too_many_files(target_bytes) | has_large_file(target_bytes))
            .collect()
        )
        if not to_compact:
            break
        if attempt == MAX_REWRITES:
            raise CompactionError(
                f"{table.path}: {len(to_compact)} partitions miss a target of {target_file_mb} MB"
            )
        task_counts = {
            row[: len(keys)]: math.ceil(row.total_bytes / target_bytes)
            for row in to_compact
        }
        partition_filter = {keys[0]: {str(partition[0]) for partition in task_counts}}
        with table.journaled(table.read(**partition_filter), **partition_filter) as df:
            # File path and row index distinguish even duplicate rows, and are deterministic across retries.
            row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
            table.write_as_is(
                repartition_with_salt(
                    df, keys, task_counts, row_hash
                ).sortWithinPartitions(*keys, sort_by),
                "overwrite",
            )
        rewritten.update(task_counts)
    logger.info("%s: %d partitions compacted", table.path, len(rewritten))
    return len(rewritten)


def compact_lake(lake: Lake) -> None:
    """Compact the bronze and silver tables to the lake's target file size.

    Partitioning by batch forces at least one file per batch, so such tables are first repartitioned by
    event date only, keeping `dt` as a regular column. Loads and redeliveries work on either layout.
    """
    lake.recover()
    if lake.bronze.partition_by != BY_DAY:
        lake.mark_merged_batches()
    for table in (lake.bronze, lake.silver):
        daily_table = replace(table, partition_by=BY_DAY)
        if table.partition_by != BY_DAY and table.has_folders():
            daily_table.rewrite(
                table.read(), event_date=get_top_level_partition_values(table.folders())
            )
        compact(daily_table, lake.target_file_mb)
