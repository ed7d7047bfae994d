"""Group Parquet files by schema when type conflicts prevent Spark from merging their schemas."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.sources import files

# Per-directory jobs are too small to keep a cluster busy when run sequentially.
MAX_CONCURRENT_JOBS = 16


class TypeConflictError(Exception):
    """Raised when two files have types for the same column that Spark can't merge."""


def load_with_merged_schema(load: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run a schema-merging load and return `[df]`, or `[]` if there are no files. Unreadable files still raise."""
    try:
        return [load()]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise TypeConflictError from error


def group_paths_by_schema(
    spark: SparkSession, directories: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group directories by schema. If the files within a directory conflict, group them individually."""

    def infer_schemas(path: str) -> list[tuple[StructType, str]]:
        try:
            dfs = load_with_merged_schema(
                lambda: spark.read.option("mergeSchema", "true").parquet(
                    files.escape_glob(path)
                )
            )
            return [(df.schema, path) for df in dfs]
        except TypeConflictError:
            return [
                entry
                for name in files.list_matching_paths(spark, path, "[^._]*")
                for entry in infer_schemas(f"{path}/{name}")
            ]

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for entries in pool.map(infer_schemas, directories):
            for schema, path in entries:
                paths_by_schema[schema].append(path)
    return paths_by_schema
