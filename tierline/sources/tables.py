"""File-based tables partitioned by date."""

import hashlib
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tierline.operators.frames import (
    collect_distinct_dates,
    create_empty_df,
    join_null_safe,
)
from tierline.operators.widening import common_schema, conform_to_schema
from tierline.runtime import settings, staged
from tierline.schema import Fields, to_ddl, quoted
from tierline.sources import files, footers, sizing
from tierline.sources.positions import POSITION_FIELDS, with_positions

logger = logging.getLogger(__name__)

MEGABYTE = 1 << 20
DEFAULT_FILE_MB = 256

# When row sizes aren't measured, Spark sizes write tasks by their shuffle bytes.
SHUFFLE_BYTES_PER_FILE_BYTE = {"parquet": 2.0, "text": 0.4}

# Settings for partitioned writes without a shuffle. A task with few output partitions keeps a writer open for
# each. A task with more falls back to sorting, so its input is kept small enough to sort in memory.
NO_SHUFFLE_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 16,
    "spark.sql.files.maxPartitionBytes": 16 * MEGABYTE,
}

# Partition column that holds the micro-batch ID in tables written by a stream.
LOAD_ID_COLUMN = "load_id"

# Spark skips names that start with an underscore, so both are hidden from table readers.
EMPTIED_MARKER = "_EMPTIED"
JOURNAL_DIR = "_rewrites"

# Staging directories that hold Spark's output files until the write commits.
UNCOMMITTED_GLOB = "{.spark-staging-*,_temporary}"


class MissingTableError(FileNotFoundError):
    """Raised when a required table or date partition does not exist."""


class MixedLayoutError(ValueError):
    """Raised when only some of a table's date partitions are subpartitioned by batch."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_top_level_partition_values(partition_dirs: Collection[str]) -> list[str]:
    """Return the sorted, distinct values of the first partition column in the given paths."""
    return sorted(
        {directory.partition("/")[0].partition("=")[2] for directory in partition_dirs}
    )


@dataclass(frozen=True)
class Table:
    """A Hive-style partitioned table, with one `column=value` directory level per `partition_by` column.

    Methods that take `**where` accept a list of values for any partition column, such as
    `event_date=["2025-03-01"]`, and access only those partitions. No method depends on the session's
    overwrite mode or deletes a partition directory: all changes go through Spark's writer. A
    truncated partition keeps an empty data file and a marker file, and is no longer listed.

    `fields` is the table's schema while it has no files. If `fixed_schema` is set, it is always the read
    schema. Otherwise differing file schemas are merged on read, and the columns named in `always` are
    guaranteed to be present with the types in `fields`. If `required` is set, reading a table whose directory
    does not exist raises `MissingTableError` instead of returning an empty DataFrame.

    Writes return the number of rows written. `target_file_mb=None` produces a single file per partition.
    With `cluster_by`, files are sized from measured row sizes, and each holds one sorted range of that column.
    This takes an extra pass to count rows per partition, unless `expected_rows` supplies the counts. With
    `by_folder`, a rewrite partitions its staged copy, so each write task reads its own directories without a shuffle.
    """

    spark: SparkSession
    path: str
    fields: Fields
    partition_by: tuple[str, ...] = ("event_date",)
    target_file_mb: float | None = DEFAULT_FILE_MB
    fixed_schema: bool = False
    format: str = "parquet"
    always: tuple[str, ...] = ()
    required: bool = False
    cluster_by: str | None = None
    expected_rows: Mapping[str, int] | None = field(default=None, repr=False)
    by_folder: bool = False

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_dir(self.spark, self.path)

    def require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"There is no table at {self.path}")

    def partitions(self, **where: Collection[str]) -> list[str]:
        """List partition directories relative to the table root, excluding truncated partitions."""
        partition_dirs = self.folders(**where)
        truncated_dirs = self.emptied(**where) if partition_dirs else set()
        return [
            directory for directory in partition_dirs if directory not in truncated_dirs
        ]

    def folders(self, **where: Collection[str]) -> list[str]:
        """List partition directories, including truncated partitions."""
        return self._matching(where)

    def emptied(self, **where: Collection[str]) -> set[str]:
        """Return the directories of truncated partitions."""
        return {
            marker_path.rpartition("/")[0]
            for marker_path in self._matching(where, EMPTIED_MARKER)
        }

    def dates(self) -> list[str]:
        """List the values of the first partition column, excluding truncated partitions."""
        return get_top_level_partition_values(self.partitions())

    def has_folders(self) -> bool:
        return bool(
            files.list_matching_paths(
                self.spark, self.path, f"{self.partition_by[0]}=*"
            )
        )

    def data_files(self, **where: Collection[str]) -> list[str]:
        """List the data files visible to readers, which excludes uncommitted writes."""
        return self._matching(where, "[^._]*")

    def versions(self) -> dict[str, str]:
        """Map each top-level partition value to a version token that changes whenever its directory is written."""
        mtimes = files.get_dir_modification_times(
            self.spark, self.path, f"{self.partition_by[0]}=*"
        )
        if mtimes is not None:
            return {
                name.partition("=")[2]: str(mtime) for name, mtime in mtimes.items()
            }
        digests = defaultdict(hashlib.sha1)
        for name in self.data_files():
            digests[get_top_level_partition_values([name])[0]].update(name.encode())
        return {value: digest.hexdigest() for value, digest in digests.items()}

    def uncommitted(self) -> list[str]:
        """List staging directories left behind by killed writers. These are hidden from readers."""
        return [
            f"{self.path}/{name}"
            for name in files.list_matching_paths(
                self.spark, self.path, UNCOMMITTED_GLOB
            )
        ]

    def read(self, fields: Fields | None = None, **where: Collection[str]) -> DataFrame:
        """Read the table. If `fields` is given, return only those columns and types, regardless of the file schemas."""
        return self._read(fields, where, positions=False)

    def read_with_positions(
        self, fields: Fields | None = None, **where: Collection[str]
    ) -> DataFrame:
        """Like `read`, with extra columns for each row's storage location."""
        return self._read(fields, where, positions=True)

    def file_sizes(self) -> DataFrame:
        """Return the partition columns and size in `bytes` of each data file, without opening the files."""
        partition_fields = {name: self.fields[name] for name in self.partition_by}
        if not self.has_folders():
            return create_empty_df(self.spark, {**partition_fields, "bytes": "bigint"})
        files_df = self._load(self.spark.read.format("binaryFile"), [self.path])
        partition_cols = [
            col(name).cast(data_type) for name, data_type in partition_fields.items()
        ]
        partition_path = sizing.build_partition_path(self.partition_by)
        return files_df.filter(~partition_path.isin(sorted(self.emptied()))).select(
            *partition_cols, col("length").alias("bytes")
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        """Append rows. Truncated partitions are overwritten instead, which removes their marker files."""
        partition_filter = (
            {}
            if self.expected_rows is None
            else {
                self.partition_by[0]: get_top_level_partition_values(self.expected_rows)
            }
        )
        truncated_dirs = self.emptied(**partition_filter)
        if not truncated_dirs:
            return self._write(df, "append")
        in_truncated_partition = sizing.build_partition_path(self.partition_by).isin(
            sorted(truncated_dirs)
        )
        table = replace(self, expected_rows=None)
        return table.overwrite(df.filter(in_truncated_partition)) + table._write(
            df.filter(~in_truncated_partition), "append"
        )

    def replace(self, df: DataFrame, **where: Collection[str]) -> int:
        """Like `overwrite`, but also truncate the selected partitions (all by default) that receive no rows."""
        existing_files = self.data_files(**where)
        rows_written = self.overwrite(df)
        if existing_files:
            # Every write generates new file names, so a remaining name means its partition wasn't overwritten.
            where = {
                **where,
                self.partition_by[0]: get_top_level_partition_values(existing_files),
            }
            stale_files = set(existing_files).intersection(self.data_files(**where))
            self.write_empty(
                *sorted(
                    {name.rpartition("/")[0] for name in stale_files}
                    - self.emptied(**where)
                )
            )
        return rows_written

    def rewrite(self, df: DataFrame, **where: Collection[str]) -> int:
        """Run a journaled `replace`, for rows that were read from this table and may have no other copy."""
        with self.journaled(df, **where) as staged_df:
            return self.replace(staged_df, **where)

    @contextmanager
    def journaled(self, df: DataFrame, **where: Collection[str]) -> Iterator[DataFrame]:
        """Yield a staged copy of `df`, kept in the journal while the caller replaces the selected partitions.

        Spark's overwrite is not atomic across partitions. If the `with` block fails, the copy remains
        and `recover` replays it. Jobs call `recover` before reading a table they intend to modify.
        """
        journal_path = f"{self.path}/{JOURNAL_DIR}/{uuid.uuid4().hex}"
        staged_df = (self._filed if self.by_folder else staged)(
            df, f"{journal_path}/rows"
        )
        partition_filter = {name: sorted(values) for name, values in where.items()}
        plan = {
            "where": partition_filter,
            "partition_by": self.partition_by,
            "schema": df.schema.jsonValue(),
        }
        files.publish_text(self.spark, f"{journal_path}/plan", json.dumps(plan))
        yield staged_df
        # Delete the plan first so that recovery never replays partially deleted data.
        files.delete_owned_path(self.spark, f"{journal_path}/plan")
        files.delete_owned_path(self.spark, journal_path)

    def recover(self) -> None:
        """Complete any interrupted rewrites and purge their staged data.

        A leftover staged copy would retain rows that are later erased from the table. It is therefore overwritten
        with an empty dataset, like a truncated partition, once it has been applied or if it has no plan.
        """
        entries = files.list_matching_paths(
            self.spark, f"{self.path}/{JOURNAL_DIR}", "*/{rows,plan,applied,retired}"
        )
        for rewrite_id in sorted({entry.partition("/")[0] for entry in entries}):
            journal_path = f"{self.path}/{JOURNAL_DIR}/{rewrite_id}"
            if (
                f"{rewrite_id}/plan" in entries
                and f"{rewrite_id}/applied" not in entries
            ):
                plan = json.loads(files.read_text(self.spark, f"{journal_path}/plan"))
                reader = self.spark.read.schema(StructType.fromJson(plan["schema"]))
                target_table = replace(self, partition_by=tuple(plan["partition_by"]))
                target_table.replace(
                    reader.parquet(files.escape_glob(f"{journal_path}/rows")),
                    **plan["where"],
                )
                files.publish_text(self.spark, f"{journal_path}/applied", "")
                logger.warning("Finished an interrupted rewrite of %s", self.path)
            if f"{rewrite_id}/retired" not in entries:
                self.spark.range(0).write.mode("overwrite").parquet(
                    f"{journal_path}/rows"
                )
                files.publish_text(self.spark, f"{journal_path}/retired", "")

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], drop: Column | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the date partitions present in `changes_df`.

        Changes for which `drop` is true are treated as deletes. The operation is idempotent.
        `changes_df` is evaluated more than once, so it should be materialized or cached.
        """
        date_column = self.partition_by[0]
        where = {date_column: collect_distinct_dates(changes_df, date_column)}
        self.recover()
        if where[date_column]:
            unchanged_df = join_null_safe(
                self.read(**where), changes_df.select(*keys), keys, "left_anti"
            )
            upserts_df = changes_df if drop is None else changes_df.filter(~drop)
            write = self.rewrite if self.partitions(**where) else self.replace
            write(
                unchanged_df.unionByName(upserts_df.select(*unchanged_df.columns)),
                **where,
            )

    def write_empty(self, *partition_dirs: str) -> None:
        """Truncate each partition to a single empty file that preserves the schema, and add a marker file."""
        paths = [f"{self.path}/{directory}" for directory in partition_dirs]
        if not paths:
            return
        stored_schema = (
            None
            if self.fixed_schema
            else self.spark.read.format(self.format)
            .load(files.escape_glob(paths[0]))
            .schema
        )
        empty_df = create_empty_df(self.spark, stored_schema or self.fields).drop(
            *self.partition_by
        )

        def truncate_partition(path: str) -> None:
            empty_df.write.format(self.format).mode("overwrite").save(path)
            files.publish_text(self.spark, f"{path}/{EMPTIED_MARKER}", "")

        with settings(self.spark, self._write_settings()), ThreadPoolExecutor(
            footers.MAX_CONCURRENT_JOBS
        ) as pool:
            list(pool.map(truncate_partition, paths))

    def write_as_is(self, df: DataFrame, mode: str) -> None:
        """Write without a shuffle: each task writes one file per table partition in its data."""
        with settings(df.sparkSession, self._write_settings()):
            writer = (
                df.write.format(self.format).mode(mode).partitionBy(*self.partition_by)
            )
            writer.option("partitionOverwriteMode", "dynamic").save(self.path)

    def _read(
        self, fields: Fields | None, where: dict[str, Collection[str]], positions: bool
    ) -> DataFrame:
        fields = fields or (self.fields if self.fixed_schema else None)
        position_fields, add_positions = (
            (POSITION_FIELDS, with_positions) if positions else ({}, lambda df: df)
        )
        if where:
            paths = [f"{self.path}/{directory}" for directory in self.folders(**where)]
        else:
            paths = [self.path] if self.has_folders() else []
        if not paths and self.required:
            self.require()
        if paths and self.fixed_schema:
            scan_df = add_positions(
                self._load(self._reader().schema(to_ddl(fields)), paths)
            )
            return scan_df.selectExpr(*map(quoted, (*fields, *position_fields)))
        dfs = (
            [add_positions(scan_df) for scan_df in self._by_schema(paths, where)]
            if paths
            else []
        )
        if not dfs:
            return create_empty_df(
                self.spark, {**(fields or self.fields), **position_fields}
            )
        required_fields = fields or {
            name: self.fields[name] for name in (*self.always, *self.partition_by)
        }
        declared_schema = StructType.fromDDL(
            to_ddl({**required_fields, **position_fields})
        )
        schema = (
            declared_schema
            if fields
            else common_schema((df.schema for df in dfs), declared_schema)
        )
        return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))

    def _filed(self, df: DataFrame, staging_dir: str) -> DataFrame:
        """Like `staged`, but partition the staged data by the table's partition columns."""
        with settings(df.sparkSession, NO_SHUFFLE_WRITE_CONF):
            df.write.partitionBy(*self.partition_by).parquet(staging_dir)
        return self._load(
            self.spark.read.format("parquet").schema(df.schema), [staging_dir]
        )

    def _write(self, df: DataFrame, mode: str) -> int:
        """Write `df` and return its row count, observed in the post-shuffle write tasks so retries don't double-count."""
        observation = Observation()
        with settings(df.sparkSession, self._write_settings()):
            df, max_records_per_file = self._placed(df)
        df = df.observe(observation, count("*").alias("rows"))
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, self.cluster_by)
        with settings(
            df.sparkSession, {"spark.sql.files.maxRecordsPerFile": max_records_per_file}
        ):
            self.write_as_is(df, mode)
        # When Spark detects an empty result, it optimizes away the whole plan, including the observation.
        return observation.get["rows"] if observation._jo.getRow().size() else 0

    def _placed(self, df: DataFrame) -> sizing.WritePlan:
        """Plan a write that colocates each partition's rows and splits large partitions across tasks."""
        if self.target_file_mb is None:
            return sizing.WritePlan(df.repartition(*self.partition_by))
        if self.cluster_by is None:
            return sizing.WritePlan(df.hint("rebalance", *self.partition_by))
        row_counts = (
            sizing.count_rows_by_partition(df, self.partition_by)
            if self.expected_rows is None
            else self.expected_rows
        )
        file_bytes = self.target_file_mb * MEGABYTE
        return sizing.plan_write(
            df,
            self.partition_by,
            self.cluster_by,
            file_bytes,
            row_counts,
            self.by_folder,
        )

    def _write_settings(self) -> dict[str, object]:
        file_bytes = (self.target_file_mb or DEFAULT_FILE_MB) * MEGABYTE
        task_bytes = max(
            1024, int(file_bytes * SHUFFLE_BYTES_PER_FILE_BYTE[self.format])
        )
        return {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
            # File open overhead dominates for small date partitions, so spread them across cores too.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1024,
            # Otherwise a union of single-partition DataFrames runs as a single task.
            "spark.sql.unionOutputPartitioning": "false",
            # Unlike the default, this type has statistics, so timestamp filters can skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Readers without variant support would reject a file annotated with that logical type.
            "spark.sql.parquet.variant.annotateLogicalType.enabled": "false",
            "spark.sql.variant.writeShredding.enabled": "false",
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            basePath=self.path, lineSep="\n"
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Load `paths` with one file listing task per core instead of Spark's default of one per directory."""
        parallelism = self.spark.sparkContext.defaultParallelism
        with settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.load([files.escape_glob(path) for path in paths])

    def _by_schema(
        self, paths: list[str], where: dict[str, Collection[str]]
    ) -> list[DataFrame]:
        """Load `paths` as one DataFrame if Spark can merge the file schemas, otherwise as one per schema."""
        try:
            return footers.load_with_merged_schema(
                lambda: self._load(self._reader().option("mergeSchema", "true"), paths)
            )
        except footers.TypeConflictError:
            paths_by_schema = footers.group_paths_by_schema(
                self.spark,
                [f"{self.path}/{directory}" for directory in self.folders(**where)],
            )
            logger.info(
                "%s: files of %d schemas are read with wider types",
                self.path,
                len(paths_by_schema),
            )
            return [
                self._load(self._reader().schema(schema), group_paths)
                for schema, group_paths in paths_by_schema.items()
            ]

    def _matching(
        self, where: dict[str, Collection[str]], *suffix_globs: str
    ) -> list[str]:
        unknown_columns = set(where).difference(self.partition_by)
        if unknown_columns:
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(sorted(unknown_columns))}"
            )
        filter_values = {
            name: ",".join(sorted(set(values))) for name, values in where.items()
        }
        if not all(filter_values.values()):
            return []
        partition_globs = [
            (
                f"{name}={{{filter_values[name]}}}"
                if name in filter_values
                else f"{name}=*"
            )
            for name in self.partition_by
        ]
        return files.list_matching_paths(
            self.spark, self.path, "/".join([*partition_globs, *suffix_globs])
        )
