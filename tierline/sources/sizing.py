"""Distribute rows across write tasks so that each Parquet file is near a target size and covers one time range."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, xxhash64

from tierline.runtime import staging_folder
from tierline.sources import files

SAMPLE_ROWS = 20_000

# Conservative row size. Sampling is skipped if every partition would fit in one file even with rows this large.
LARGE_ROW_BYTES = 4_096

# Files are capped at this multiple of the target row count. Partitions within the cap are not split.
SIZE_TOLERANCE_FACTOR = 1.5

# Row limit for a task shared by several partitions, so that it can sort in memory.
SHARED_TASK_ROWS = 250_000


class WritePlan(NamedTuple):
    """A DataFrame partitioned into write tasks, and the maximum rows per file (0 for no limit)."""

    rows: DataFrame
    max_file_rows: int = 0


def build_partition_path(partition_cols: Sequence[str]) -> Column:
    """Build a row's partition path, such as `event_date=2025-03-01/dt=2025-03-02`."""
    return concat_ws(
        "/",
        *(concat(lit(f"{name}="), col(name).cast("string")) for name in partition_cols),
    )


def count_rows_by_partition(
    df: DataFrame, partition_cols: Sequence[str]
) -> dict[str, int]:
    """Count the rows in each partition. Partitions are dates, so the result is small enough to collect."""
    return dict(
        df.groupBy(*partition_cols)
        .count()
        .select(build_partition_path(partition_cols), "count")
        .collect()
    )


def plan_write(
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_col: str,
    target_file_bytes: float,
    row_counts: Mapping[str, int],
    already_partitioned: bool = False,
) -> WritePlan:
    """Assign each small partition to a single task, and range-partition the large ones by `sort_col`.

    `row_counts` maps partition paths to row counts. Ties in `sort_col` are spread by a hash of the primitive
    columns, and the per-file row limit handles exact duplicates. If the input is `already_partitioned` this way
    on disk, only large partitions are shuffled.
    """
    if max(row_counts.values(), default=0) * LARGE_ROW_BYTES <= target_file_bytes:
        return WritePlan(
            _read_colocated_partitions(df, partition_cols, row_counts)
            if already_partitioned
            else df.hint("rebalance", *partition_cols)
        )
    partition_path = build_partition_path(partition_cols)
    rows_per_file = estimate_rows_per_file(
        df.filter(partition_path == max(row_counts, key=row_counts.get)).drop(
            *partition_cols
        ),
        sort_col,
        target_file_bytes,
    )
    large_partitions = {
        path: count
        for path, count in row_counts.items()
        if count > SIZE_TOLERANCE_FACTOR * rows_per_file
    }
    small_partitions = {
        path: count
        for path, count in row_counts.items()
        if path not in large_partitions
    }
    output_df = (
        _read_colocated_partitions(df, partition_cols, small_partitions)
        if already_partitioned
        else df.filter(~partition_path.isin(list(large_partitions))).repartition(
            *partition_cols
        )
    )
    if large_partitions:
        primitive_cols = (
            df[index]
            for index, (_, data_type) in enumerate(df.dtypes)
            if "<" not in data_type and data_type != "variant"
        )
        num_ranges = math.ceil(sum(large_partitions.values()) / rows_per_file)
        range_partitioned_df = df.filter(
            partition_path.isin(list(large_partitions))
        ).repartitionByRange(
            num_ranges, *partition_cols, sort_col, xxhash64(*primitive_cols)
        )
        output_df = output_df.union(range_partitioned_df)
    return WritePlan(output_df, math.ceil(SIZE_TOLERANCE_FACTOR * rows_per_file))


def _read_colocated_partitions(
    df: DataFrame, partition_cols: Sequence[str], row_counts: Mapping[str, int]
) -> DataFrame:
    """Read each given partition in a single task, bin-packing small partitions into shared tasks."""
    max_task_rows = min(
        SHARED_TASK_ROWS,
        sum(row_counts.values()) / df.sparkSession.sparkContext.defaultParallelism,
    )
    groups, group_row_count = [[]], 0
    for path in sorted(row_counts, key=row_counts.get):
        if group_row_count and group_row_count + row_counts[path] > max_task_rows:
            groups.append([])
            group_row_count = 0
        groups[-1].append(path)
        group_row_count += row_counts[path]
    partition_path = build_partition_path(partition_cols)
    return reduce(
        DataFrame.union,
        (
            df.filter(partition_path.isin(group)).coalesce(1)
            for group in reversed(groups)
        ),
    )


def estimate_rows_per_file(
    df: DataFrame, sort_col: str, target_file_bytes: float
) -> int:
    """Estimate how many rows fill a file of the target size, by writing a sample with the same format and sort order.

    Small files have relatively more footer and dictionary overhead, so a small target is resampled near its own size.
    """
    with staging_folder(df.sparkSession, "sizing") as staging_dir:
        estimated_rows = SAMPLE_ROWS
        for attempt in ("first", "second"):
            sample_path = f"{staging_dir}/{attempt}"
            df.limit(estimated_rows).coalesce(1).sortWithinPartitions(
                sort_col
            ).write.parquet(sample_path)
            df = df.sparkSession.read.schema(df.schema).parquet(
                files.escape_glob(sample_path)
            )
            rows_written = df.count()
            estimated_rows = max(
                int(
                    rows_written
                    * target_file_bytes
                    / files.get_data_size_bytes(df.sparkSession, sample_path)
                ),
                1,
            )
            if estimated_rows >= rows_written:
                break
    return estimated_rows
