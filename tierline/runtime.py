"""Spark session helpers for shared scratch space, checkpoints and temporary configuration overrides."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import files

_TEMP_SCRATCH_DIR: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Fall back to the SparkContext's checkpoint directory and then, in local mode only, to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tierline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path in the shared scratch space."""
    parent_dir = _TEMP_SCRATCH_DIR.get() or get_shared_dir(spark).rstrip("/")
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a staging directory and delete it on exit."""
    folder = new_scratch_path(spark, prefix)
    files.make_dir(spark, folder)
    try:
        yield folder
    finally:
        files.delete_owned_path(spark, folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staged and checkpointed data on exit. Use only for blocks that return no DataFrame."""
    with staging_folder(spark, "scratch") as folder:
        token = _TEMP_SCRATCH_DIR.set(folder)
        try:
            yield
        finally:
            _TEMP_SCRATCH_DIR.reset(token)


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory so that it survives executor loss."""
    if _TEMP_SCRATCH_DIR.get():
        return staged(df, new_scratch_path(df.sparkSession, "checkpoint"))
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, folder: str, row_group_mb: int = 128) -> DataFrame:
    """Write a DataFrame to a new directory as Parquet and read it back.

    Prefer this to a checkpoint for wide or large results: it allows column pruning
    and gives the planner accurate size statistics.
    """
    df.write.option("parquet.block.size", row_group_mb << 20).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(folder))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration and restore the previous values on exit.

    Configuration is session-wide, so concurrent jobs each need their own `newSession()`.
    """
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
